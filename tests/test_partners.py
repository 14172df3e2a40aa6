"""Most frequent partners against counting every pair."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from cartograph.operators import partners
from cartograph.operators.partners import top_partners


def brute_force(rows: list[tuple[int, str]], k: int) -> list[tuple]:
    baskets: dict[int, set] = {}
    for basket, item in rows:
        baskets.setdefault(basket, set()).add(item)
    together = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    alone = Counter(item for items in baskets.values() for item in items)
    out = []
    for item in alone:
        best = sorted((-n, other) for (a, other), n in together.items() if a == item)[:k]
        out += [(item, other, rank, -n, -n / alone[item]) for rank, (n, other) in enumerate(best, 1)]
    return sorted(out)


def baskets(seed: int) -> list[tuple[int, str]]:
    """Many small baskets, some that hold much of the catalog, repeats, and items that are always alone."""
    rng = random.Random(seed)
    catalog = [f"item {i}" for i in range(160)]
    weights = [1 / (i + 1) for i in range(160)]
    rows = [(b, item) for b in range(400) for item in rng.choices(catalog, weights, k=rng.choice([1, 1, 2, 3, 6]))]
    rows += [(1000 + b, item) for b in range(6) for item in rng.sample(catalog, rng.choice([30, 60, 120]))]
    return rows + rows[:50] + [(5000, "hermit"), (5001, "hermit"), (5002, ""), (5002, "é")]


@pytest.mark.parametrize(("small", "part", "leaders"), [(64, 512, 16), (5, 7, 1), (0, 3, 2), (20, 16, 4)])
def test_partners_match_brute_force(spark, monkeypatch, small, part, leaders):
    monkeypatch.setattr(partners, "SMALL", small)
    monkeypatch.setattr(partners, "PART", part)
    monkeypatch.setattr(partners, "LEADERS", leaders)
    rows = baskets(small)
    found = top_partners(spark.createDataFrame(rows, "basket long, item string").repartition(4), 3)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 3)


def test_no_baskets(spark):
    assert top_partners(spark.createDataFrame([], "basket long, item string")).count() == 0
