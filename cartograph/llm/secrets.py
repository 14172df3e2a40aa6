"""Credentials in texts, also those whose parts stand apart.

Assigned secrets, access key ids and long hexadecimal strings are reported
wherever they occur.  A login name, an endpoint or an unnamed random-looking
token is weak evidence alone: it is reported only when complementary parts
occur within its scope, a stretch of text on either side.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from cartograph.llm.arrow import slices

#: Kinds of spans, in the order that spans with one start are listed in.
KINDS = ("assign", "access", "hex", "login", "endpoint", "token")
#: Characters between two parts that still belong together.
SCOPE = 300
SECRET_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LOGIN_WORDS = ("user", "login", "client", "account")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LOGIN = re.compile(r"""(?:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.ASCII | re.IGNORECASE)
ENDPOINT = re.compile(r"""[a-z][a-z0-9+]{1,20}://[^\s"'<>]{4,}""")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

Span = tuple[int, int, int]


def _random_looking(token: str) -> bool:
    """Upper case, lower case and at least three digits."""
    return token.lower() != token != token.upper() and sum(map(str.isdigit, token)) >= 3


class Places:
    """Spans to be asked whether any of them lies near another one, however they overlap."""

    def __init__(self, spans: list[Span]):
        self.starts = sorted(start for start, _, _ in spans)
        self.furthest = list(accumulate((end for _, _, end in sorted(spans)), max))

    def near(self, span: Span, scope: int = SCOPE) -> bool:
        """Is there a span at most ``scope`` characters before or after ``span``?"""
        n = bisect_right(self.starts, span[2] + scope)
        return n > 0 and self.furthest[n - 1] >= span[0] - scope


def base_spans(text: str) -> list[Span]:
    """(start, kind, end) of parts that count by themselves, ascending."""
    low = text.lower()
    found: list[Span] = []
    if any(word in low for word in SECRET_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak parts that complementary ones support, ascending.

    A token needs a login name or access key id in its scope; a login name needs a
    secret (assigned, hexadecimal or such a token); an endpoint needs both.
    """
    low = text.lower()
    logins = [(m.start(), 3, m.end()) for m in LOGIN.finditer(text)] if any(w in low for w in LOGIN_WORDS) else []
    if not (logins or any(s[1] == 1 for s in base)):
        return []
    names, known = Places(logins + [s for s in base if s[1] == 1]), Places(base)
    tokens = [(m.start(), 5, m.end()) for m in TOKEN.finditer(text) if _random_looking(m[0])]
    # A token that shares a character with a part found before is no part of its own.
    tokens = [t for t in tokens if not known.near(t, -1) and names.near(t)]
    secrets = Places(tokens + [s for s in base if s[1] != 1])
    endpoints = [(m.start(), 4, m.end()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    return sorted([*tokens, *(x for x in logins if secrets.near(x)), *(e for e in endpoints if names.near(e) and secrets.near(e))])


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``.

    ``spans`` lists every span as ``kind:start:end`` (code points, end
    exclusive) by start; ``base_sha256`` is the SHA-256 of the same list of the
    first three kinds.  A null text is an empty one.  Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            base = [base_spans(text) for text in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                *(pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in range(3)),
                pa.array([hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base], pa.string()),
                pa.array([listed(sorted(b + linked_spans(t, b))) for t, b in zip(texts, base)], pa.string()),
            ], names=names)

    return docs.select(id_col, text_col).mapInArrow(
        scan, f"`{id_col}` {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
