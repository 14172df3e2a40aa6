"""Running ``shop_reports.sql``, for teams that keep their reports in SQL."""

from __future__ import annotations

import re
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession

from cartograph.functions import register_sql_functions
from cartograph.functions.parsing import PRICE_PATTERN
from cartograph.plans.publish import stacked
from cartograph.sinks.files import read_report

#: Columns of each report's folder.
REPORTS = {
    "categories": "product_category string, purchase_count long",
    "products": "product_category string, product_name string, purchase_count long",
    "countries": "country_name string, money_spending decimal(22,2)",
}
CSV = "quote '\"', escape '\"', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false'"


def run_statements(spark: SparkSession, script: str, **names: str) -> None:
    """Run the statements of a SQL script in turn, with ``names`` in place of ``${name}``."""
    filled = Template(re.sub(r"(?m)^--.*\n", "", script)).substitute(names)
    for statement in re.split(r";[ \t]*(?:\n|\Z)", filled):
        if statement.strip():
            spark.sql(statement)


def run_sql_reports(spark: SparkSession, database: str, purchases: str, blocks: str, locations: str, out: str,
                    first_day: str = "2019-03-29", last_day: str = "2019-04-04") -> DataFrame:
    """Write the three reports of the days asked below ``out``, beside the range lookup, and return them in one table.

    ``purchases`` holds Parquet files in folders ``purchase_date=yyyy-MM-dd``,
    ``blocks`` and ``locations`` are Parquet tables.  The database keeps
    pointing at these paths for later runs.
    """
    register_sql_functions(spark)
    run_statements(
        spark, files("cartograph.plans").joinpath("shop_reports.sql").read_text(), database=database, purchases=purchases, blocks=blocks,
        locations=locations, out=out.rstrip("/"), first_day=first_day, last_day=last_day, price=PRICE_PATTERN, csv=CSV, stretch_bits="12")
    return stacked(spark, {name: read_report(spark, f"{out}/{name}", columns) for name, columns in REPORTS.items()})
