"""Range joins, lookups, interval merging and overlap pairs against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cartograph.operators.ranges import (
    RangePlan,
    coalesce_ranges,
    overlapping_pairs,
    plan_ranges,
    range_join,
    range_lookup,
)


def _random_ranges(rng, n, space):
    out = []
    for _ in range(n):
        a = rng.randrange(space)
        w = rng.choice([0, 1, 3, 15, 255, 4095, 70000])
        out.append((a, min(a + w, space - 1), f"c{rng.randrange(5)}"))
    out.append((None, 5, "bad"))
    out.append((10, 5, "inverted"))
    return out


@pytest.mark.parametrize("bits,broadcast", [(None, True), (2, True), (8, True), (16, True), (8, False)])
def test_range_join_equals_theta_join(spark, bits, broadcast):
    rng = random.Random(bits or 1)
    space = 1 << 20
    ranges = _random_ranges(rng, 60, space)
    points = [(i, rng.randrange(space)) for i in range(400)] + [(400, None), (401, 0), (402, space - 1)]
    pdf = spark.createDataFrame(points, "pid long, p long")
    rdf = spark.createDataFrame(ranges, "start_ip long, end_ip long, country_name string")
    plan = None if bits is None else RangePlan(bits, 0, broadcast)
    got = sorted(tuple(r) for r in range_join(pdf, rdf, "p", plan=plan).collect())
    want = sorted(
        (pid, p, s, e, c) for pid, p in points for s, e, c in ranges
        if p is not None and s is not None and s <= p <= e
    )
    assert got == want


def test_range_lookup_picks_narrowest(spark):
    ranges = [(0, 100, "wide"), (10, 20, "narrow"), (10, 20, "also"), (15, 25, "later"), (200, 300, "x")]
    points = [(1, 5), (2, 12), (3, 17), (4, 150), (5, None), (6, 17)]
    pdf = spark.createDataFrame(points, "pid long, p long")
    rdf = spark.createDataFrame(ranges, "start_ip long, end_ip long, country_name string")
    got = {r["pid"]: r["country_name"] for r in range_lookup(pdf, rdf, "p", default="none").collect()}
    # Widths: narrow/also 10, later 10; ties go to the larger start, then the smaller name.
    assert got == {1: "wide", 2: "also", 3: "later", 4: "none", 5: "none", 6: "later"}


def test_range_lookup_equals_brute_force(spark):
    rng = random.Random(11)
    space = 1 << 18
    ranges = _random_ranges(rng, 80, space)
    points = [(i, rng.randrange(space)) for i in range(500)] + [(500, None), (501, 0), (502, space - 1)]
    pdf = spark.createDataFrame(points, "pid long, p long")
    rdf = spark.createDataFrame(ranges, "start_ip long, end_ip long, country_name string")
    got = {r["pid"]: r["country_name"] for r in range_lookup(pdf, rdf, "p").collect()}

    def best(p):
        held = [(e - s, -s, c) for s, e, c in ranges if p is not None and s is not None and s <= p <= e]
        return min(held)[2] if held else None

    assert got == {pid: best(p) for pid, p in points}


def test_a_wide_range_leaves_buckets_narrow(spark):
    blocks = spark.range(3000).selectExpr("id * 1024 AS start_ip", "id * 1024 + 255 AS end_ip")
    wide = blocks.unionByName(spark.createDataFrame([(1 << 28, (1 << 29) - 1)], blocks.schema))
    assert plan_ranges(blocks).bucket_bits == 8
    assert plan_ranges(wide).bucket_bits == 10
    assert not plan_ranges(wide, broadcast_max_bytes=1 << 20).broadcast
    assert plan_ranges(blocks.limit(0)).broadcast


@pytest.mark.parametrize("job", ["range_lookup", "unmatched_purchases", "proxy_purchases"])
def test_purchases_are_located_without_a_shuffle(spark, data_root, job):
    from cartograph.plans import jobs

    plan = getattr(jobs, job)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    # Aggregates exchange their few partial sums, after the join.
    below = plan[plan.index("BroadcastHashJoin"):]
    assert "Exchange hashpartitioning" not in below and "SinglePartition" not in below


def test_coalesce_ranges_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(200):
        a = rng.randrange(1 << 18)
        rows.append((f"c{rng.randrange(3)}", a, a + rng.choice([0, 1, 7, 300, 70000])))
    df = spark.createDataFrame(rows, "country_name string, start_ip long, end_ip long")
    got = sorted(tuple(r) for r in coalesce_ranges(df, "country_name", chunk_bits=12).collect())
    want = []
    for name in sorted({r[0] for r in rows}):
        spans = sorted((s, e) for n, s, e in rows if n == name)
        cur = None
        for s, e in spans:
            if cur and s <= cur[1] + 1:
                cur[1] = max(cur[1], e)
            else:
                if cur:
                    want.append((name, cur[0], cur[1]))
                cur = [s, e]
        want.append((name, cur[0], cur[1]))
    assert got == sorted(want)


def test_overlapping_pairs_brute_force(spark):
    rng = random.Random(5)
    rows = list({(a, a + rng.choice([0, 5, 600, 5000]), f"c{rng.randrange(3)}")
                 for a in (rng.randrange(1 << 16) for _ in range(150))})
    df = spark.createDataFrame(rows, "start_ip long, end_ip long, country_name string")
    got = sorted(tuple(r) for r in overlapping_pairs(df, ["start_ip", "end_ip", "country_name"],
                                                      plan=RangePlan(8, 0, True)).collect())
    want = sorted(
        a + b for a in rows for b in rows if a < b and a[0] <= b[1] and b[0] <= a[1]
    )
    assert got == want


def test_join_plan_has_no_nested_loop(spark, data_root):
    from cartograph.plans import jobs

    df = jobs.range_join(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan
    assert df.where(F.col("client_ip_number").isNull()).count() == 0
