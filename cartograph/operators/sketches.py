"""Small-memory summaries: heavy hitters and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions import parse_price


def heavy_hitters(df: DataFrame, column: str, tracked: int = 10000, report_share: float = 0.015) -> DataFrame:
    """Items whose estimated count reaches ``report_share`` of the non-null rows.

    Spark's frequent-items sketch keeps ``tracked`` counters at most; an
    estimate is off by less than 1 / 2000 of the rows with 10,000 counters, so
    every item with at least 2% of the rows is reported and none under 1% is.
    """
    most = int(1 / report_share) + 1
    top = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    items = top.select(F.explode("top").alias("top"), "n")
    return items.where(F.col("top.count") >= report_share * F.col("n")).select(
        F.col("top.item").alias(column), F.col("top.count").cast("bigint").alias("estimated_count"))


def price_quantiles(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of valid prices per category (rank error about 1/accuracy)."""
    priced = purchases.where(F.col("product_category").isNotNull()).select(
        "product_category", parse_price("product_price").alias("price")
    ).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return priced.groupBy("product_category").agg(q.alias("_q")).select(
        "product_category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
