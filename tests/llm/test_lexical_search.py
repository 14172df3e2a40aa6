"""Ranked word search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cartograph.llm import lexical_search
from cartograph.llm.lexical_search import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, item_id string, score long", "item_id long, text string, doc_id string"


def words_of(text: str | None) -> list[str]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(folded)


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(d[0], Counter(words_of(d[1]))) for d in docs]
    n_docs = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    spread = Counter(word for _, c in counted for word in c)
    out = []
    for item_id, text, *_ in set(items):
        scored = []
        for doc_id, counts in counted:
            m = 10 + 90 * counts.total() * n_docs // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[w] + 1)))
                        * (10**9 * counts[w] // (1000 * counts[w] + 8 * m)) for w in set(words_of(text)) if counts[w])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def made_up(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Made-up documents with copies, nulls, repeated rows, one long text and odd letters; items drawn from their words."""
    rng = random.Random(seed)
    pool = [f"word{i}" for i in range(300)] + ["Été", "été", "ÉTÉ", "don't", "x_y", "İ", "a b", "\x1f", "K"]
    texts = [" ".join(rng.choices(pool, k=rng.randrange(1, 60))) for _ in range(150)]
    texts += texts[:30] + [texts[0]] * 40 + [None, "", "  .,;", " ".join(rng.choices(pool, k=30_000))]
    docs = [(i, t, None, 1) for i, t in enumerate(texts)]
    docs += [docs[3], docs[3], (None, texts[5], None, None)]
    items = [(i, " ".join(rng.choices(pool, k=12)).upper(), "d") for i in range(20)]
    items += [items[0], (1, "word1 word2", None), (None, "word3 WORD3 word4", None), (90, None, None), (91, "", None), (92, "nowhere", None)]
    return docs, items


@pytest.mark.parametrize("tiles", ["one", "many"])
def test_ranks_match_brute_force(spark, monkeypatch, tiles):
    if tiles == "many":
        monkeypatch.setattr(lexical_search, "ITEM_BLOCK_BYTES", 800)
        monkeypatch.setattr(lexical_search, "ITEMS", 3)
    docs, items = made_up(7)
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS), k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(docs, items, 10)


def test_products_stay_exact_in_narrow_tiles():
    """Sums close to the limit of exact whole numbers in float64 are split over several products."""
    import numpy as np

    tile = lexical_search.Tile(0, [list(range(5))], width=1)
    worth = np.full(5, 2**52 + 1, np.int64)
    assert tile.scores(1, np.zeros(5, np.int64), np.arange(5), worth)[0, 0] == 5 * (2**52 + 1)


def test_empty_tables(spark):
    docs, items = made_up(1)
    nothing = rank_documents(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS))
    assert nothing.count() == 0 and nothing.columns == ["item_id", "rank", "doc_id", "score"]
    assert rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], ITEMS)).count() == 0
