"""Small summaries of purchases that fill the shop's reports and add up.

A summary counts purchases by category and product, and sums their money by
country.  Summaries of separate sets of purchases merge into that of all of
them, so reports can be kept up to date, or outlive the purchases themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions import parse_price
from cartograph.operators.ranges import RangePlan
from cartograph.plans import enrich, reports
from cartograph.plans.publish import stacked

VALUES = ["purchase_count", "money_spending"]
SUMMARY = ("part string, purchase_date date, product_category string, product_name string, country_name string, "
           "purchase_count long, money_spending decimal(22,2)")


def summarize(purchases: DataFrame, ranges: DataFrame, plan: RangePlan | None = None) -> DataFrame:
    """Summary of ``purchases`` by ``purchase_date``, in the columns of ``SUMMARY``.

    Part ``products`` counts every purchase once, null labels being values of
    their own.  Part ``countries`` counts a purchase in each range of
    ``ranges`` that holds its address.
    """
    products = purchases.groupBy("purchase_date", "product_category", "product_name").agg(F.count("*").alias("purchase_count"))
    located = enrich.located_purchases(purchases, ranges, ["purchase_date", "product_price", "client_ip"], plan)
    countries = located.groupBy("purchase_date", "country_name").agg(
        F.count("*").alias("purchase_count"), F.sum(parse_price("product_price")).alias("money_spending"))
    both = products.withColumn("part", F.lit("products")).unionByName(countries.withColumn("part", F.lit("countries")), allowMissingColumns=True)
    return _typed(both)


def _typed(summary: DataFrame) -> DataFrame:
    fields = [column.split() for column in SUMMARY.split(", ")]
    return summary.select(*(F.col(name).cast(kind).alias(name) for name, kind in fields))


def merged(summary: DataFrame) -> DataFrame:
    """One row for each key of summaries that were put one below the other."""
    keys = [c for c in summary.columns if c not in VALUES]
    return _typed(summary.groupBy(*keys).agg(*(F.sum(v).alias(v) for v in VALUES)))


def reports_of(summary: DataFrame) -> DataFrame:
    """The three reports over all summarized purchases, in one table."""
    products = summary.where("part = 'products' AND product_category IS NOT NULL")
    named = products.where("product_name IS NOT NULL").groupBy("product_category", "product_name")
    countries = summary.where("part = 'countries'").groupBy("country_name")
    return stacked(summary.sparkSession, {
        "categories": reports.top_of_counts(products.groupBy("product_category").agg(F.sum("purchase_count").alias("purchase_count"))),
        "products": reports.top_products_per_category(named.agg(F.sum("purchase_count").alias("purchase_count"))),
        "countries": enrich.top_countries_by_spend(countries.agg(F.sum("money_spending").cast("decimal(22,2)").alias("money_spending"))),
    })
