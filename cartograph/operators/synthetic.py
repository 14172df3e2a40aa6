"""Load-test purchase tables of any size, generated by Spark itself.

Every random draw is a hash of the row id, the seed and a tag, so a table is
the same whatever the partitioning.  Truncated normals come straight from their
quantiles: a uniform draw picks a place between two neighbours of a fine table.
"""

from __future__ import annotations

import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.config import checkpointed
from cartograph.functions import cidr_end, cidr_start, dotted
from cartograph.operators.ranges import range_join
from cartograph.operators.sampling import uniform_hash
from cartograph.operators.sequence import with_prefix_sum
from cartograph.operators.sizing import bounded_broadcast
from cartograph.schemas import PRICE

#: Steps of the table of quantiles.
QUANTILES = 1024
CANDIDATE_BROADCAST_MAX_ROWS = 2_000_000


def uniform(seed: int, tag: str, id_col: str = "id") -> Column:
    """A uniform value in [0, 1) for this row, seed and tag."""
    return uniform_hash(seed, F.col(id_col), F.lit(tag))


def truncated_quantiles(mu: float, sigma: float, low: float, high: float) -> list[float]:
    """Values below which 0, 1/QUANTILES, ... 1 of a normal cut to [low, high] lie."""
    # Measured in the lower tail, where small chances keep their digits.
    if low + high > 2 * mu:
        return [2 * mu - q for q in reversed(truncated_quantiles(mu, sigma, 2 * mu - high, 2 * mu - low))]
    normal = NormalDist(mu, max(sigma, 1e-9))
    first, last = normal.cdf(low), normal.cdf(high)
    if last <= first:  # all of it lies beyond the upper end
        return [high] * (QUANTILES + 1)
    inner = (first + (last - first) * i / QUANTILES for i in range(1, QUANTILES))
    return [low, *(min(max(normal.inv_cdf(p), low), high) for p in inner), high]


def truncated_floor_normal(seed: int, tag: str, mu: float, sigma: float, low: float, high: float,
                           step: float, id_col: str = "id") -> Column:
    """floor(normal(mu, sigma) / step) * step of a normal cut so that the result lies within [low, high]."""
    table = F.split(F.lit(",".join(map(repr, truncated_quantiles(mu, sigma, low, high + step)))), ",").cast("array<double>")
    place = uniform(seed, tag, id_col) * QUANTILES
    at = F.floor(place).cast("int")
    below, above = F.get(table, at), F.get(table, at + 1)
    value = below + (above - below) * (place - at)
    return F.greatest(F.lit(low), F.least(F.lit(high), F.floor(value / step) * step))


def event_times(seed: int, first_day: datetime.date, days: int, hour_model: tuple[float, float],
                minute_model: tuple[float, float], id_col: str = "id") -> Column:
    """Zone-less event times: a uniform day, floored truncated-normal hour and minute, second 0."""
    day = F.date_add(F.lit(first_day), F.floor(uniform(seed, "day", id_col) * days).cast("int"))
    hour = truncated_floor_normal(seed, "hour", *hour_model, 0, 23, 1, id_col).cast("int")
    minute = truncated_floor_normal(seed, "minute", *minute_model, 0, 59, 1, id_col).cast("int")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, F.lit(0))


def host_candidates(blocks: DataFrame) -> DataFrame:
    """Blocks with hosts (repeats kept as separate candidates), numbered 0..m-1."""
    hosts = blocks.select(
        "network", cidr_start("network", True).alias("start_ip"), cidr_end("network", True).alias("end_ip")
    ).where(F.col("start_ip").isNotNull())
    numbered = with_prefix_sum(hosts, ["network", "start_ip", "end_ip"], None, "_pos")
    return numbered.select((F.col("_pos") - 1).alias("candidate"), "start_ip", "end_ip")


def with_sampled_ip(rows: DataFrame, blocks: DataFrame, seed: int, id_col: str = "id") -> DataFrame:
    """Add ``client_ip``: a uniformly chosen host block, then a uniform host inside it."""
    candidates = checkpointed(host_candidates(blocks))
    m = candidates.count()
    if m == 0:
        return rows.withColumn("client_ip", F.lit(None).cast("string"))
    picked = rows.withColumn("candidate", F.floor(uniform(seed, "block", id_col) * m).cast("bigint"))
    joined = picked.join(bounded_broadcast(candidates, CANDIDATE_BROADCAST_MAX_ROWS), "candidate")
    width = F.col("end_ip") - F.col("start_ip") + 1
    host = F.col("start_ip") + F.floor(uniform(seed, "host", id_col) * width).cast("bigint")
    return joined.withColumn("client_ip", dotted(host)).drop("candidate", "start_ip", "end_ip")


def sampled_client_ips(spark: SparkSession, n: int, blocks: DataFrame, seed: int) -> DataFrame:
    """``row_id`` 0..n-1 with a sampled host address each."""
    rows = spark.range(n).withColumnRenamed("id", "row_id")
    return with_sampled_ip(rows, blocks, seed, "row_id").select("row_id", "client_ip")


def synthesize_purchases(spark: SparkSession, n: int, blocks: DataFrame, seed: int,
                         end_date: datetime.date = datetime.date(2019, 4, 5),
                         price_model: tuple[float, float] = (5000.0, 2500.0),
                         hour_model: tuple[float, float] = (12.0, 6.0),
                         minute_model: tuple[float, float] = (30.0, 20.0)) -> DataFrame:
    """n purchases with the producer's distributions (uniform products and categories)."""
    rows = spark.range(n).select(
        "id",
        F.concat(F.lit("Product_"), F.floor(uniform(seed, "product") * 100).cast("string")).alias("product_name"),
        truncated_floor_normal(seed, "price", *price_model, 99.0, 9999.99, 0.01).cast(PRICE).alias("product_price"),
        event_times(seed, end_date - datetime.timedelta(days=7), 7, hour_model, minute_model).alias(
            "purchase_timestamp"
        ),
        F.concat(F.lit("Category_"), F.floor(uniform(seed, "category") * 20).cast("string")).alias(
            "product_category"
        ),
    )
    return with_sampled_ip(rows, blocks, seed).select(
        "product_name", "product_price", "purchase_timestamp", "product_category", "client_ip"
    )


def calibrated_purchases(spark: SparkSession, n: int, pair_counts: DataFrame, blocks: DataFrame, seed: int,
                         price_model: tuple[float, float], hour_model: tuple[float, float],
                         minute_model: tuple[float, float],
                         first_day: datetime.date = datetime.date(2019, 3, 29), days: int = 7) -> DataFrame:
    """n purchases whose (category, product) pairs follow observed counts and fitted models.

    Pairs get consecutive intervals of a cumulative count; each row draws a
    number below the total and finds its pair with the range join.
    """
    cumulative = with_prefix_sum(pair_counts, ["product_category", "product_name"], "purchase_count", "_hi")
    intervals = checkpointed(cumulative.select(
        "product_category", "product_name",
        (F.col("_hi") - F.col("purchase_count")).alias("start_ip"), (F.col("_hi") - 1).alias("end_ip"),
    ))
    total = intervals.agg(F.max("end_ip")).first()[0]
    if total is None:
        raise ValueError("no observed product pairs to calibrate from")
    rows = spark.range(n).select("id", F.floor(uniform(seed, "pair") * (total + 1)).cast("bigint").alias("_draw"))
    paired = range_join(rows, intervals, "_draw").select("id", "product_category", "product_name")
    priced = paired.select(
        "id", "product_name", "product_category",
        truncated_floor_normal(seed, "price", *price_model, 99.0, 9999.99, 0.01).cast(PRICE).alias("product_price"),
        event_times(seed, first_day, days, hour_model, minute_model).alias("purchase_timestamp"),
    )
    return with_sampled_ip(priced, blocks, seed).select(
        "product_name", "product_price", "purchase_timestamp", "product_category", "client_ip"
    )
