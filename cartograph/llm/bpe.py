"""Byte-pair encoding and decoding with a public word-level vocabulary.

Text is normalised and split into words as the vocabulary's file says; each
word starts as a doubly linked list of byte symbols, and a priority queue
hands out the neighbouring pair of the lowest merge rank until no pair is
left.  Entries of the queue whose symbols have changed since are skipped.
Decoding joins the vocabulary strings of the ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cartograph.llm.arrow import slices

#: Encodings of words kept during a task, and the longest such word; the memory is emptied when full.
CACHED_WORDS, CACHED_LENGTH = 200_000, 64
#: White space of the Unicode standard (``str.split`` also takes the separators 1C to 1F).
SPACE = r"[\t-\r \x85\xa0  -     　]+"


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others are numbered from U+0100.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Encodings(dict):
    """Ids and vocabulary strings of a word, made on first use."""

    def __init__(self, bpe: BytePairEncoder):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> tuple[bytes, str]:
        ids = self.bpe.merge(word)
        made = (np.array(ids, "<u4").tobytes(), self.bpe.decode(ids))
        if len(word) <= CACHED_LENGTH:
            self[word] = made
        return made


class BytePairEncoder:
    """Encoder and decoder for the JSON text of a tokenizer file (BPE with an end-of-word suffix)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.vocab | self.special).items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        words = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(words["pattern"]["Regex"])
        self.space = regex.compile(SPACE)
        self.symbols = byte_symbols()
        self.known = Encodings(self)

    def merge(self, word: str) -> list[int]:
        """Ids of one word."""
        parts: list[str | None] = [self.symbols[b] for b in word.encode()]
        parts[-1] += self.suffix
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.ranks
        queue = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # stale: one of the two has been merged since
            parts[i], parts[j] = left + right, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := (parts[i], parts[k])) in ranks:
                    heapq.heappush(queue, (ranks[pair], i, *pair))
            if (h := before[i]) >= 0 and (pair := (parts[h], parts[i])) in ranks:
                heapq.heappush(queue, (ranks[pair], h, *pair))
        return [self.vocab[p] for p in parts if p is not None and p in self.vocab]

    def split(self, text: str) -> list[str]:
        """Words of a text without special tokens: composed, lower-cased character by character, spaces dropped."""
        text = self.space.sub(" ", unicodedata.normalize("NFC", text))
        return self.words.findall(text.replace("Σ", "σ").lower())

    def encode_parts(self, text: str | None) -> tuple[bytes, str]:
        """The ids as little-endian 32-bit integers, and the decoded text."""
        ids, strings = [], []
        pieces = self.special_split.split(text or "") if self.special_split else [text or ""]
        for piece in pieces:
            if piece in self.special:
                ids.append(np.array([self.special[piece]], "<u4").tobytes())
                strings.append(piece)
            elif piece:
                found = list(map(self.known.__getitem__, self.split(piece)))
                ids.extend(x[0] for x in found)
                strings.extend(x[1] for x in found)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return b"".join(ids), " ".join(strings)

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(self.encode_parts(text)[0], "<u4").tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """Vocabulary strings of the ids; the file names no decoder, so they are joined by spaces."""
        return " ".join(self.strings[i] for i in ids)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, read by Spark from any store it knows."""
    return spark.read.text(path, wholetext=True).first()[0]


def encode_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Per document its id, ``n_tokens``, digests of ids and decoded text, and the token ids themselves.

    Whole texts are encoded; a null text is an empty one, with no tokens.
    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8.  Other columns are not read.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if with_ids else "")
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made anew for each task, so that the worker is free of it afterwards.
        encoder = BytePairEncoder(shipped.value)
        for batch in slices(batches):
            made = [encoder.encode_parts(text) for text in batch.column(1).to_pylist()]
            columns = [
                batch.column(0), pa.array([len(ids) // 4 for ids, _ in made], pa.int64()),
                pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in made], pa.string()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for _, text in made], pa.string()),
            ]
            if with_ids:
                ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in made)]).astype(np.int32)
                ids = np.frombuffer(b"".join(ids for ids, _ in made), "<i4")
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, *NAMES[: len(columns) - 1]])

    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {id_type}, {schema}")


NAMES = ["n_tokens", "ids_sha256", "decoded_sha256", "ids"]
