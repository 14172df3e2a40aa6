"""Maintaining stored day-partitioned tables: compaction, backfill and idempotent merges."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartograph.config import checkpointed
from cartograph.functions import parse_price
from cartograph.functions.ipv4 import with_ipv4_number
from cartograph.operators.ranges import range_lookup
from cartograph.sources.versions import DayTable, latest_version, publish_version

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def compact_days(table: DayTable, target_bytes: int = DEFAULT_TARGET_BYTES) -> None:
    """Rewrite every landed day into files of about ``target_bytes``, at most one smaller."""
    table.compact(max(1, int(target_bytes / max(table.bytes_per_row(), 1.0))))


def write_day_partitions(df: DataFrame, path: str, days_only: bool = False) -> None:
    """Write ``df`` partitioned by ``purchase_date``.

    With ``days_only`` only the partitions present in ``df`` are replaced
    (dynamic overwrite); other days' files are left untouched.
    """
    # Rebalance lets adaptive execution merge small days into one file and split a hot day.
    writer = df.hint("rebalance", "purchase_date").write.mode("overwrite").partitionBy("purchase_date")
    if days_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def backfill_day(daily: DataFrame, path: str, day: datetime.date) -> None:
    """Recompute one stored day: overwrite only that day's partition, also when the day has no rows any more."""
    write_day(daily.where(F.col("purchase_date") == F.lit(day)), path, day)


def write_day(rows: DataFrame, path: str, day: datetime.date | None) -> None:
    """Replace the files of one day's partition, also by none."""
    name = "__HIVE_DEFAULT_PARTITION__" if day is None else day
    rows.drop("purchase_date").write.mode("overwrite").parquet(f"{path}/purchase_date={name}")


def erase_clients(spark: SparkSession, path: str, schema: StructType, clients: list[str]) -> DataFrame:
    """Erase all purchases of the addresses ``clients`` from a day-partitioned table; returns what is left.

    Addresses are compared by number, outer spaces aside.  Only days that hold
    such a row are rewritten; their remaining rows are checkpointed first, so
    a lost run can be repeated.
    """
    stored = spark.read.schema(schema).parquet(path)
    asked = with_ipv4_number(spark.createDataFrame([(client,) for client in clients], "asked string").select(F.trim("asked").alias("asked")),
                             "asked", "number").select("number").where("number is not null").distinct()
    numbered = with_ipv4_number(stored.withColumn("_address", F.trim("client_ip")), "_address", "_number")
    marked = numbered.join(F.broadcast(asked.withColumn("_erased", F.lit(True))), F.col("_number") == F.col("number"), "left")
    hit = [r[0] for r in marked.where("_erased").select("purchase_date").distinct().collect()]
    if hit:
        dated = F.col("purchase_date").isin([day for day in hit if day is not None])
        touched = F.coalesce(dated, F.lit(None in hit))
        left = checkpointed(marked.where(touched & F.col("_erased").isNull()).select(*stored.columns))
        write_day_partitions(left, path, days_only=True)
        for day in set(hit) - {r[0] for r in left.select("purchase_date").distinct().collect()}:
            write_day(left.limit(0), path, day)
    return spark.read.schema(schema).parquet(path)


def move_to_release(spark: SparkSession, path: str, schema: StructType, ranges: DataFrame) -> DataFrame:
    """Give stored purchases (``client_ip_number``, ``country_name``) the countries of a new lookup.

    Days in which a purchase moved are rewritten.  Returns per old and new
    country the purchases that moved and their money.
    """
    stored = spark.read.schema(schema).parquet(path).withColumnRenamed("country_name", "old_country")
    located = checkpointed(range_lookup(stored, ranges, "client_ip_number"))
    moved = located.where(~F.col("old_country").eqNullSafe(F.col("country_name")))
    # One row a day: purchases are not dealt out by their day, which would bring a busy one to a single task.
    days = F.broadcast(moved.select(F.col("purchase_date").alias("day")).distinct())
    changed = located.join(days, F.col("purchase_date").eqNullSafe(F.col("day")), "left_semi")
    write_day_partitions(changed.select(*schema.names), path, days_only=True)
    return moved.groupBy("old_country", F.col("country_name").alias("new_country")).agg(
        F.count("*").alias("purchase_count"), F.sum(parse_price("product_price")).alias("money_spending"))


PAIR = ["product_category", "product_name"]


def _totals(spark: SparkSession, store: str) -> DataFrame:
    version, schema = latest_version(spark, store), "product_category string, product_name string, purchase_count long, last_date date"
    return spark.read.schema(schema).parquet(f"{store}/version-{version}/totals") if version else spark.createDataFrame([], schema)


def merged_days(spark: SparkSession, store: str) -> DataFrame:
    """``purchase_date`` of every merged day, those without purchases included, and the ``folder`` of its share."""
    version, schema = latest_version(spark, store), "purchase_date date, folder string"
    return spark.read.schema(schema).parquet(f"{store}/version-{version}/days") if version else spark.createDataFrame([], schema)


def _shares(spark: SparkSession, days: list[Row]) -> DataFrame:
    schema = "product_category string, product_name string, purchase_date date, purchase_count long"
    if not days:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(*sorted({day["folder"] for day in days})).withColumn(
        "folder", F.regexp_extract("_metadata.file_path", r"/(shares-[0-9a-f]+)/", 1))
    # A folder may also hold days that were merged again since.
    current = spark.createDataFrame([(d["purchase_date"], d["folder"].rsplit("/", 1)[1]) for d in days], "purchase_date date, folder string")
    return stored.join(F.broadcast(current), ["purchase_date", "folder"], "left_semi").drop("folder")


def merge_day_counts(purchases: DataFrame, store: str, days: list[datetime.date]) -> None:
    """Merge the product counts of ``days`` into the running totals in ``store``.

    Totals are updated by what changed: a day merged again gives its new share
    and takes back its old one, also when it has no purchases any more.  Totals
    and the list of merged days change together, by one rename.
    """
    spark, version, run = purchases.sparkSession, latest_version(purchases.sparkSession, store), uuid.uuid4().hex
    in_days = F.col("purchase_date").isin(days)
    folder = f"{store}/shares-{run}"
    (purchases.where(in_days & F.col("product_category").isNotNull() & F.col("product_name").isNotNull())
     .groupBy(*PAIR, "purchase_date").agg(F.count("*").alias("purchase_count")).write.parquet(folder))
    new = spark.read.parquet(folder)
    logged = merged_days(spark, store).collect()  # one row a day
    old = _shares(spark, [day for day in logged if day["purchase_date"] in days])

    before = _totals(spark, store)
    # Where the latest day of a pair lost its purchases, an earlier one takes its place.
    latest = before.join(new.withColumnRenamed("purchase_date", "last_date"), [*PAIR, "last_date"], "left_anti").where(F.col("last_date").isin(days))
    lost = checkpointed(latest.select(*PAIR))
    changes = before.join(lost.withColumn("lost", F.lit(True)), PAIR, "left").select(
        *PAIR, "purchase_count", F.when(F.col("lost").isNull(), F.col("last_date")).alias("last_date")).union(
        old.select(*PAIR, -F.col("purchase_count"), F.lit(None).cast("date"))).union(new.select(*PAIR, "purchase_count", "purchase_date"))
    if not lost.isEmpty():
        earlier = _shares(spark, [day for day in logged if day["purchase_date"] not in days])
        changes = changes.union(earlier.join(lost, PAIR, "left_semi").select(*PAIR, F.lit(0).cast("long"), "purchase_date"))
    staged = f"{store}/staged-{run}"
    changes.groupBy(*PAIR).agg(F.sum("purchase_count").alias("purchase_count"), F.max("last_date").alias("last_date")).write.parquet(f"{staged}/totals")
    kept = [(day["purchase_date"], day["folder"]) for day in logged if day["purchase_date"] not in days]
    spark.createDataFrame(kept + [(day, folder) for day in days], "purchase_date date, folder string").write.parquet(f"{staged}/days")
    publish_version(spark, staged, store, version + 1)


def running_totals(spark: SparkSession, store: str) -> DataFrame:
    """Per (category, product) with purchases: their number over all merged days, and the latest such day."""
    return _totals(spark, store).where("purchase_count > 0")
