"""Count reports over the landed purchases: categories and products.

Labels are compared as stored (case, spaces and Unicode form matter); every
row counts, repeats and rows with bad prices, times or addresses included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions import parse_price, parse_timestamp
from cartograph.operators.ranking import rank_within, top_k, top_k_per_group



def _product_order():
    return [F.col("purchase_count").desc(), F.col("product_name").asc()]


def category_counts(purchases: DataFrame) -> DataFrame:
    """Rows per non-null category."""
    return (
        purchases.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )


def top_categories(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with most rows; ties by category name."""
    return top_of_counts(category_counts(purchases), k)


def top_of_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the largest ``purchase_count``; ties by category name."""
    return top_k(counts, [F.col("purchase_count").desc(), F.col("product_category").asc()], k)


def product_counts(purchases: DataFrame, count_col: str | None = None) -> DataFrame:
    """Rows per (category, product), both non-null.

    With ``count_col`` only rows where that column is not null count, and pairs
    counting zero still appear.
    """
    counted = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    return (
        purchases.where(F.col("product_category").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_category", "product_name")
        .agg(counted.alias("purchase_count"))
    )


def product_ranks(counts: DataFrame) -> DataFrame:
    """Each product's 1-based position in its category by count, then name."""
    return rank_within(counts, ["product_category"], _product_order(), "product_rank")


def top_products_per_category(counts: DataFrame, k: int = 2, keep_rank: bool = False) -> DataFrame:
    """The k most purchased products of every category; ties never add rows."""
    top = top_k_per_group(counts, ["product_category"], _product_order(), k, "product_rank")
    cols = ["product_category", "product_name", "purchase_count"] + (["product_rank"] if keep_rank else [])
    return top.select(*cols)


def top_product_lists(counts: DataFrame, k: int = 2) -> DataFrame:
    """One row per category with its top products as an ordered list of at most k pairs.

    Only the k kept rows of each category are gathered, so lists stay bounded.
    """
    top = top_products_per_category(counts, k, keep_rank=True)
    lists = top.groupBy("product_category").agg(
        F.sort_array(F.collect_list(F.struct("product_rank", "product_name", "purchase_count"))).alias("_l")
    )
    pairs = F.transform(
        "_l", lambda e: F.struct(e["product_name"].alias("product_name"), e["purchase_count"].alias("purchase_count"))
    )
    return lists.select("product_category", pairs.alias("top_products"))


def daily_purchase_counts(purchases: DataFrame) -> DataFrame:
    """Rows and exact spend per landed day, the null day included."""
    return purchases.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("purchase_count"), F.sum(parse_price("product_price")).alias("spend")
    )


def category_price_stats(purchases: DataFrame) -> DataFrame:
    """Per category: rows, rows with a usable price, and min, max and mean of those prices."""
    priced = purchases.where(F.col("product_category").isNotNull()).select(
        "product_category", parse_price("product_price").alias("price")
    )
    return priced.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.count("price").alias("priced_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
    )


def hourly_purchase_profile(purchases: DataFrame) -> DataFrame:
    """Rows per hour of day of parsed event times, and each hour's share of them."""
    hours = purchases.select(F.hour(parse_timestamp("purchase_timestamp")).alias("hour")).where(
        F.col("hour").isNotNull()
    )
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("purchase_count"))
    # At most 24 rows reach this window.
    total = F.sum("purchase_count").over(Window.partitionBy())
    return counts.select("hour", "purchase_count", (F.col("purchase_count") / total).alias("share"))


def top_categories_for_days(purchases: DataFrame, first_day: str = "2019-03-29",
                            last_day: str = "2019-04-04", k: int = 10) -> DataFrame:
    """Top categories over the days first_day to last_day; undated rows fall outside.

    Of a table partitioned by ``purchase_date`` only those days are read.
    """
    days = purchases.where(F.col("purchase_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return top_categories(days, k)
