"""The shop's inputs: stored Parquet tables (one folder or file each), or landed text and CSV files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartograph.sources.files import read_date_tree, read_ip_blocks, read_locations


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class ShopTables:
    """The landed purchases, the raw feed and the two location dimensions, each opened on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    @cached_property
    def purchases(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "purchase_events")

    @cached_property
    def feed(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "event_feed")

    @cached_property
    def blocks(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "ip_blocks")

    @cached_property
    def locations(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "locations")


class ShopFiles:
    """Landed purchase text (a ``yyyy/MM/dd`` tree), block CSV and location CSV, each opened on first use."""

    def __init__(self, spark: SparkSession, purchases: str, blocks: str, locations: str):
        self._spark, self._paths = spark, (purchases, blocks, locations)

    @cached_property
    def purchases(self) -> DataFrame:
        return read_date_tree(self._spark, self._paths[0])

    @cached_property
    def blocks(self) -> DataFrame:
        return read_ip_blocks(self._spark, self._paths[1])

    @cached_property
    def locations(self) -> DataFrame:
        return read_locations(self._spark, self._paths[2])


def shop_tables(spark: SparkSession, data_dir: str) -> ShopTables:
    """The tables under ``data_dir``; a job needs only those that it uses."""
    return ShopTables(spark, data_dir)
