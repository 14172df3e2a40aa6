"""Approximate summaries, sampling, synthetic load and model fits on the small tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cartograph.functions import parse_price
from cartograph.operators.fitting import fit_floored_normal, fit_truncated_normal
from cartograph.operators.sampling import bernoulli_sample
from cartograph.operators.sketches import heavy_hitters, price_quantiles
from cartograph.operators.synthetic import sampled_client_ips, synthesize_purchases
from cartograph.sources.tables import shop_tables


def test_heavy_hitters_bounds(spark, data_root):
    # Many rare values besides the stored categories, more than the sketch can hold.
    rare = spark.range(40000).select(F.concat(F.lit("rare_"), "id").alias("product_category"))
    purchases = shop_tables(spark, f"{data_root}/sf0.01").purchases.select("product_category").unionByName(rare).repartition(7)
    truth = {r[0]: r[1] for r in purchases.where(F.col("product_category").isNotNull())
             .groupBy("product_category").count().collect()}
    n = sum(truth.values())
    got = {r[0]: r[1] for r in heavy_hitters(purchases, "product_category").collect()}
    for item, count in truth.items():
        if count >= 0.02 * n:
            assert item in got
        if count < 0.01 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - truth[item]) <= 0.001 * n


def test_price_quantiles_rank_error(spark, data_root):
    purchases = shop_tables(spark, f"{data_root}/sf0.01").purchases
    q = {r[0]: r for r in price_quantiles(purchases).collect()}
    cat = "Category_22"
    prices = sorted(r[0] for r in purchases.where(F.col("product_category") == cat)
                    .select(parse_price("product_price")).collect() if r[0] is not None)
    n = len(prices)
    for value, share in ((q[cat]["p50"], 0.5), (q[cat]["p90"], 0.9), (q[cat]["p99"], 0.99)):
        ranks = [i + 1 for i, p in enumerate(prices) if p == value]
        assert any(abs(r - share * n) <= 0.01 * n + 1 for r in ranks)


def test_sample_is_seeded_and_stratified(spark, data_root):
    purchases = shop_tables(spark, f"{data_root}/sf0.01").purchases
    a = bernoulli_sample(purchases, 0.1, 11)
    b = bernoulli_sample(purchases, 0.1, 11)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    counts = {r[0]: r[1] for r in purchases.groupBy("product_category").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("product_category").count().collect()}
    for cat, n in counts.items():
        assert abs(kept.get(cat, 0) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_synthetic_purchases_are_partition_independent(spark, data_root):
    blocks = shop_tables(spark, f"{data_root}/sf0.001").blocks
    a = synthesize_purchases(spark, 2000, blocks, seed=3)
    b = synthesize_purchases(spark, 2000, blocks.repartition(3), seed=3)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    stats = a.agg(F.min("product_price"), F.max("product_price"), F.avg("product_price")).first()
    assert stats[0] >= 99 and stats[1] <= 9999.99
    hours = a.select(F.hour("purchase_timestamp").alias("h")).agg(F.min("h"), F.max("h")).first()
    assert 0 <= hours[0] and hours[1] <= 23


def test_sampled_ips_fall_in_host_blocks(spark, data_root):
    from cartograph.plans.lookup import cidr_ranges
    from cartograph.functions import ipv4_number

    blocks = shop_tables(spark, f"{data_root}/sf0.001").blocks
    ips = sampled_client_ips(spark, 500, blocks, seed=9).select(ipv4_number("client_ip").alias("n"))
    bounds = cidr_ranges(blocks).where(F.col("start_ip").isNotNull())
    inside = ips.join(bounds, F.col("n").between(F.col("start_ip"), F.col("end_ip")), "left_semi").count()
    assert inside == 500


def test_truncated_normal_fit_recovers_parameters():
    import random

    rng = random.Random(1)
    xs = []
    while len(xs) < 20000:
        x = rng.gauss(5000, 2500)
        if 99 <= x <= 9999.99:
            xs.append(x)
    mu, sigma = fit_truncated_normal(len(xs), sum(xs), sum(x * x for x in xs), 99, 9999.99)
    assert abs(mu - 5000) < 150 and abs(sigma - 2500) < 150


def test_floored_normal_fit_recovers_parameters():
    import random

    rng = random.Random(2)
    counts = {}
    n = 0
    while n < 20000:
        h = math.floor(rng.gauss(12, 6))
        if 0 <= h <= 23:
            counts[h] = counts.get(h, 0) + 1
            n += 1
    mu, sigma = fit_floored_normal(counts, 24)
    assert abs(mu - 12) < 0.3 and abs(sigma - 6) < 0.3


def test_truncated_draws_follow_the_cut_normal(spark):
    from statistics import NormalDist

    from cartograph.operators.synthetic import truncated_floor_normal

    # A usual model, a flat one and one whose centre lies outside.
    for mu, sigma in [(12.0, 6.0), (12.0, 500.0), (-6.0, 8.0)]:
        drawn = spark.range(40_000).select(truncated_floor_normal(3, "hour", mu, sigma, 0, 23, 1).cast("int").alias("h"))
        counts = {r[0]: r[1] for r in drawn.groupBy("h").count().collect()}
        normal = NormalDist(mu, sigma)
        whole = normal.cdf(24) - normal.cdf(0)
        assert set(counts) <= set(range(24))
        for h in range(24):
            assert abs(counts.get(h, 0) / 40_000 - (normal.cdf(h + 1) - normal.cdf(h)) / whole) < 0.01


def test_calibrated_purchases_follow_the_observed_mix(spark, data_root):
    from cartograph.plans import jobs

    data = f"{data_root}/sf0.001"
    made, seen = jobs.calibrated_synthetic_purchases(spark, data), jobs.category_counts(spark, data)
    n = made.count()
    assert n == spark.read.parquet(f"{data}/purchase_events.parquet").count()
    share = {r[0]: r[1] / n for r in made.groupBy("product_category").count().collect()}
    for r in seen.collect():
        assert abs(share.get(r["product_category"], 0) - r["purchase_count"] / n) < 0.03
