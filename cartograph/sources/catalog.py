"""Catalog tables over files that already exist: nothing is copied.

The purchase table is external and partitioned by ``purchase_date``; dropping
it leaves the files.  Day partitions are found from ``purchase_date=...``
folders, or attached one by one from the legacy ``yyyy/MM/dd`` layout, where
only attached days are visible.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

PURCHASE_COLUMNS_DDL = (
    "product_name STRING, product_price STRING, purchase_timestamp STRING, "
    "product_category STRING, client_ip STRING, purchase_date DATE"
)
CSV_OPTIONS = (
    "header 'false', quote '\"', escape '\"', ignoreLeadingWhiteSpace 'false', "
    "ignoreTrailingWhiteSpace 'false'"
)

LEGACY_WEEK = [datetime.date(2019, 3, 29) + datetime.timedelta(days=i) for i in range(7)]


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


def register_purchase_table(spark: SparkSession, database: str, table: str, root: str,
                            database_location: str | None = None) -> DataFrame:
    """Declare the database and an external day-partitioned CSV table over ``root``.

    Re-running changes nothing; partitions are re-discovered from the folders.
    """
    where = f" LOCATION '{_quote(database_location)}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.{table} ({PURCHASE_COLUMNS_DDL}) USING csv "
        f"OPTIONS ({CSV_OPTIONS}) PARTITIONED BY (purchase_date) LOCATION '{_quote(root)}'"
    )
    spark.sql(f"ALTER TABLE {database}.{table} RECOVER PARTITIONS")
    return spark.table(f"{database}.{table}")


def attach_day_partitions(spark: SparkSession, table: str, root: str, table_location: str,
                          days: list[datetime.date] | None = None) -> DataFrame:
    """Attach ``root/yyyy/MM/dd`` folders as partitions of an external table; returns the table.

    The table is created if missing.  A day already attached is skipped, and a
    day without a folder adds nothing.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({PURCHASE_COLUMNS_DDL}) USING csv "
        f"OPTIONS ({CSV_OPTIONS}) PARTITIONED BY (purchase_date) LOCATION '{_quote(table_location)}'"
    )
    for day in days or LEGACY_WEEK:
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (purchase_date = DATE '{day:%Y-%m-%d}') "
            f"LOCATION '{_quote(root.rstrip('/'))}/{day:%Y/%m/%d}'"
        )
    return spark.table(table)
