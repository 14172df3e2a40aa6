"""Catalog tables: saving intermediates and dropping staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def store_table(df: DataFrame, table: str, path: str, mode: str = "overwrite") -> None:
    """Save ``df`` as Parquet table ``table`` at ``path``.

    ``overwrite`` replaces it, ``ignore`` leaves an existing table alone and
    ``append`` adds the rows.
    """
    if mode not in ("overwrite", "ignore", "append"):
        raise ValueError(f"unknown save mode {mode!r}")
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(table)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a staging table if it exists; a missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
