"""Jobs over the block table itself: quality checks, coverage and most specific matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.config import checkpointed
from cartograph.functions import is_named, parse_price
from cartograph.functions.ipv4 import CIDR_PATTERN, with_cidr_bounds, with_ipv4_number
from cartograph.operators.ranges import coalesce_ranges, mark_overlaps, range_answers
from cartograph.plans.enrich import numbered_purchases

BLOCK_COLUMNS = ["network", "geoname_id", "registered_country_geoname_id", "represented_country_geoname_id",
                 "is_anonymous_proxy", "is_satellite_provider"]


def whole_blocks(blocks: DataFrame, *extra: str) -> DataFrame:
    """Valid blocks with whole-block bounds (/31 and /32 included) and prefix length."""
    bounds = with_cidr_bounds(blocks.select("network", *extra), "network", False, prefix="prefix")
    return bounds.select("network", *extra, "prefix", "start_ip", "end_ip").where(F.col("start_ip").isNotNull())


def block_address_counts(whole_ranges: DataFrame) -> DataFrame:
    """Per country: distinct (start, end) ranges and distinct addresses in their union."""
    blocks = whole_ranges.select("country_name", "start_ip", "end_ip").distinct().groupBy("country_name").agg(
        F.count(F.lit(1)).alias("blocks")
    )
    covered = coalesce_ranges(whole_ranges, "country_name").groupBy("country_name").agg(
        F.sum(F.col("end_ip") - F.col("start_ip") + 1).alias("addresses")
    )
    return blocks.join(covered, "country_name").select("country_name", "blocks", "addresses")


def block_quality_report(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Count block rows in each of seven defect classes; every class is listed."""
    # Broadcast by the planner from file statistics, as for the lookup.
    locs = locations.select("geoname_id", is_named("country_name").alias("_named"))
    valid = F.col("start_ip").isNotNull()
    in_overlap = mark_overlaps(whole_blocks(blocks)).where("overlaps").withColumnRenamed("overlaps", "_overlaps")
    bounded = with_cidr_bounds(blocks.select(*BLOCK_COLUMNS), "network", False)
    addressed = with_ipv4_number(
        bounded.withColumn("_addr", F.regexp_extract("network", CIDR_PATTERN, 1)), "_addr", "_addr_num"
    )
    rows = (
        addressed.withColumn("_host_bits", F.col("start_ip").isNotNull() & (F.col("_addr_num") != F.col("start_ip")))
        .join(locs, "geoname_id", "left")
        .join(in_overlap, ["start_ip", "end_ip"], "left")
    )
    per_row = rows.agg(
        F.count(F.when(~valid, 1)).alias("invalid_network"),
        F.count(F.when(F.col("_host_bits"), 1)).alias("host_bits_set"),
        F.count(F.when(F.col("geoname_id").isNull(), 1)).alias("null_location"),
        F.count(F.when(F.col("geoname_id").isNotNull() & F.col("_named").isNull(), 1)).alias("unknown_location"),
        F.count(F.when(F.col("_named") == F.lit(False), 1)).alias("blank_country"),
        F.count(F.when(F.col("_overlaps"), 1)).alias("overlapping"),
    )
    repeats = blocks.groupBy(*BLOCK_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("_extra")).agg(
        F.coalesce(F.sum("_extra"), F.lit(0)).alias("repeated_row")
    )
    order = ["invalid_network", "host_bits_set", "null_location", "unknown_location", "blank_country",
             "repeated_row", "overlapping"]
    # Both sides are one-row aggregates; joining them on a constant keeps it one row.
    both = per_row.withColumn("_k", F.lit(1)).join(repeats.withColumn("_k", F.lit(1)), "_k")
    stacked = ", ".join(f"'{p}', CAST({p} AS BIGINT)" for p in order)
    return both.selectExpr(f"stack({len(order)}, {stacked}) AS (problem, blocks)")


def most_specific_block(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """For each distinct address number, the containing block with the longest prefix.

    Ties: smallest geoname_id (null last), then smallest network text.  Addresses
    in no block get nulls.
    """
    numbers = (
        with_ipv4_number(purchases.select("client_ip"), "client_ip", "client_ip_number")
        .select("client_ip_number")
        .where(F.col("client_ip_number").isNotNull())
        .distinct()
    )
    # Checkpointed: the block ranges are measured once and then joined.
    ranges = checkpointed(whole_blocks(blocks, "geoname_id", "is_anonymous_proxy"))
    best = F.min(
        F.struct(
            (-F.col("prefix")).alias("p"),
            F.col("geoname_id").isNull().alias("g_null"),
            F.col("geoname_id").alias("geoname_id"),
            F.col("network").alias("network"),
            F.col("is_anonymous_proxy").alias("is_anonymous_proxy"),
        )
    )
    return range_answers(numbers, ranges, "client_ip_number", [best.alias("_b")]).select(
        "client_ip_number", "_b.network", "_b.geoname_id", "_b.is_anonymous_proxy"
    )


def proxy_purchases(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Rows and spend of purchases inside anonymous-proxy or satellite blocks; both kinds listed."""
    pts = numbered_purchases(purchases, ["product_price", "client_ip"])
    flagged = checkpointed(whole_blocks(blocks, "is_anonymous_proxy", "is_satellite_provider").where(
        (F.col("is_anonymous_proxy") == 1) | (F.col("is_satellite_provider") == 1)
    ))
    kinds = [F.max(F.col("is_anonymous_proxy") == 1).alias("_proxy"),
             F.max(F.col("is_satellite_provider") == 1).alias("_satellite")]
    joined = range_answers(pts, flagged, "client_ip_number", kinds, how="inner").select(
        "_proxy", "_satellite", parse_price("product_price").alias("price"))
    totals = joined.agg(
        F.count(F.when(F.col("_proxy"), 1)).alias("p_n"),
        F.sum(F.when(F.col("_proxy"), F.col("price"))).alias("p_s"),
        F.count(F.when(F.col("_satellite"), 1)).alias("s_n"),
        F.sum(F.when(F.col("_satellite"), F.col("price"))).alias("s_s"),
    )
    return totals.selectExpr(
        "stack(2, 'anonymous_proxy', CAST(p_n AS BIGINT), p_s, 'satellite_provider', CAST(s_n AS BIGINT), s_s) "
        "AS (kind, purchase_count, money_spending)"
    )
