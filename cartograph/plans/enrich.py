"""Locating purchases: client address to number, number to country, and spend by place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions import parse_price
from cartograph.functions.money import cents, mean_of_cents, round_money
from cartograph.functions.ipv4 import with_ipv4_number
from cartograph.operators.ranges import RangePlan, range_answers, range_join, range_lookup
from cartograph.operators.ranking import top_k, top_k_per_group
from cartograph.schemas import PURCHASE_FIELDS


def purchases_with_ip_number(purchases: DataFrame) -> DataFrame:
    """All purchase columns plus ``client_ip_number`` (null unless a clean IPv4 address)."""
    return with_ipv4_number(purchases, "client_ip", "client_ip_number")


def numbered_purchases(purchases: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Purchases with the address number computed once, behind a filter barrier."""
    cols = columns or purchases.columns
    return with_ipv4_number(purchases.select(*cols), "client_ip", "client_ip_number")


def located_purchases(purchases: DataFrame, ranges: DataFrame, columns: list[str] | None = None,
                      plan: RangePlan | None = None) -> DataFrame:
    """One row per (purchase, containing range): purchase columns, number, range columns."""
    pts = numbered_purchases(purchases, columns)
    return range_join(pts, ranges, "client_ip_number", plan=plan)


def range_join_report(purchases: DataFrame, ranges: DataFrame) -> DataFrame:
    """Purchase text fields, the address number and the bounds and country of each containing range."""
    out = located_purchases(purchases, ranges, PURCHASE_FIELDS)
    return out.select(*PURCHASE_FIELDS, "client_ip_number", "start_ip", "end_ip", "country_name")


def purchases_with_country(purchases: DataFrame, ranges: DataFrame) -> DataFrame:
    """The five event fields plus the country of each containing range; unmatched rows drop out."""
    out = located_purchases(purchases, ranges, PURCHASE_FIELDS)
    return out.select(*PURCHASE_FIELDS, "country_name")


def purchases_with_one_country(purchases: DataFrame, ranges: DataFrame, default=None) -> DataFrame:
    """Every purchase once, with the country of the narrowest range holding its address."""
    pts = with_ipv4_number(purchases.select(*PURCHASE_FIELDS), "client_ip", "client_ip_number")
    return range_lookup(pts, ranges, "client_ip_number", "country_name", default=default)


def unmatched_purchases(purchases: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows and spend of purchases without a country, by reason: invalid_ip or no_range."""
    pts = numbered_purchases(purchases, ["product_price", "client_ip"])
    located = range_answers(pts, ranges.select("start_ip", "end_ip"), "client_ip_number", [F.count("*").alias("ranges")])
    reason = F.when(F.col("client_ip_number").isNull(), "invalid_ip").when(F.col("ranges").isNull(), "no_range")
    return (
        located.select(reason.alias("reason"), parse_price("product_price").alias("price"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("purchase_rows"), F.sum("price").alias("spend"))
    )


def country_spend(enriched: DataFrame) -> DataFrame:
    """Exact spend and row count per country over enriched purchases (text prices)."""
    return enriched.groupBy("country_name").agg(
        F.sum(parse_price("product_price")).alias("money_spending"),
        F.count(F.lit(1)).alias("purchase_count"),
    )


def top_countries_by_spend(spend: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the largest rounded spend; ties by name, null sums last."""
    rounded = spend.select("country_name", round_money("money_spending", "half_up").alias("money_spending"))
    return top_k(rounded, [F.col("money_spending").desc_nulls_last(), F.col("country_name").asc()], k)


def money_rounding(enriched: DataFrame) -> DataFrame:
    """Per country: priced rows and the mean price rounded half up and floored to cents."""
    priced = enriched.select("country_name", parse_price("product_price").alias("price"))
    agg = priced.groupBy("country_name").agg(
        F.count("price").alias("price_rows"), F.sum(cents("price")).alias("_cents")
    )
    return agg.select(
        "country_name",
        "price_rows",
        mean_of_cents("_cents", "price_rows", "half_up").alias("mean_half_up"),
        mean_of_cents("_cents", "price_rows", "floor").alias("mean_floor"),
    )


def daily_country_spend(located: DataFrame) -> DataFrame:
    """Rows and exact spend per (purchase_date, country_name) of located purchases."""
    return located.groupBy("purchase_date", "country_name").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum(parse_price("product_price")).alias("money_spending"),
    )


def spend_by_continent(purchases: DataFrame, location_ranges: DataFrame) -> DataFrame:
    """Rows, spend and EU spend per continent; a purchase counts once per containing range."""
    located = located_purchases(purchases, location_ranges, ["product_price", "client_ip"])
    price = parse_price("product_price")
    return located.groupBy("continent_code").agg(
        F.max("continent_name").alias("continent_name"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum(price).alias("money_spending"),
        F.sum(F.when(F.col("is_in_european_union") == 1, price)).alias("eu_spending"),
    )


def top_products_per_country(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The k most purchased products of each country, ties by product name."""
    counts = (
        enriched.where(F.col("product_name").isNotNull())
        .groupBy("country_name", "product_name")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    return top_k_per_group(
        counts, ["country_name"], [F.col("purchase_count").desc(), F.col("product_name").asc()], k
    ).select("country_name", "product_name", "purchase_count")


def distinct_clients_per_country(enriched_numbers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct client address numbers per country from mergeable HLL sketches.

    ``lg_k`` 14 gives a relative standard error near 0.8%; small sets are kept
    as exact coupon lists by the sketch, so small counts come out exact.
    """
    return enriched_numbers.groupBy("country_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_ip_number", lg_k)).alias("distinct_clients")
    )


def top_client_ips(purchases: DataFrame, k: int = 20) -> DataFrame:
    """The k addresses with most purchases (spellings merged), with products and spend."""
    pts = with_ipv4_number(purchases.select("product_name", "product_price", "client_ip"), "client_ip",
                           "client_ip_number")
    per_ip = pts.where(F.col("client_ip_number").isNotNull()).groupBy("client_ip_number").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.count_distinct("product_name").alias("distinct_products"),
        F.sum(parse_price("product_price")).alias("money_spending"),
    )
    return top_k(per_ip, [F.col("purchase_count").desc(), F.col("client_ip_number").asc()], k)
