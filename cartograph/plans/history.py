"""The three reports of every night, each brought up to date from the lines of its day alone."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.functions import event_date_columns
from cartograph.plans.maintenance import write_day_partitions
from cartograph.plans.publish import STACKED
from cartograph.plans.summaries import SUMMARY, merged, reports_of, summarize
from cartograph.sources.files import UNFINISHED_SUFFIX, existing_paths, purchase_text_fields
from cartograph.sources.versions import latest_version, publish_version


def arrival_date(arrived_at: str = "arrived_at") -> F.Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(arrived_at) / 86400).cast("int"))


def _number(night: datetime.date) -> int:
    return night.year * 10000 + night.month * 100 + night.day


def existing_nights(spark: SparkSession, arrived: str, nights: list[datetime.date]) -> list[datetime.date]:
    """Those of ``nights`` that have lines in the summary ``arrived``."""
    found = set(existing_paths(spark, [f"{arrived}/purchase_date={night}" for night in nights]))
    return [night for night in nights if f"{arrived}/purchase_date={night}" in found]


def run_nights(feed: DataFrame, ranges: DataFrame, store: str) -> None:
    """Report every night of ``feed`` that ``store`` does not hold yet, in order.

    ``feed`` has ``value``, ``sink_file`` and ``arrival_date``; partitioned by
    the latter, only new dates are read.  The lines of all new nights are
    summarized together, so they meet the ranges once.  A night adds the summary
    of its lines to that of the night before.  It appears by one rename and never changes
    again, so run it when the files of its date are closed.  Lines without a
    date of their own and files still being written are left out.
    """
    spark, last = feed.sparkSession, latest_version(feed.sparkSession, store)
    finished = feed.where(~F.col("sink_file").endswith(UNFINISHED_SUFFIX))
    # Compared as a date, so that the filter reaches the partitions.
    new = F.col("arrival_date") > F.lit(datetime.date(last // 10000, last // 100 % 100, last % 100)) if last else F.lit(True)
    nights = sorted(r[0] for r in finished.where(new).select("arrival_date").distinct().collect())
    if not nights:
        return
    lines = finished.where(F.col("arrival_date").isin(nights)).where(event_date_columns("value")[0].isNotNull())
    texts, _ = purchase_text_fields(lines)
    arrived = f"{store}/arrived-{uuid.uuid4().hex}"
    write_day_partitions(summarize(lines.select(*texts, F.col("arrival_date").alias("purchase_date")), ranges), arrived)
    for night in existing_nights(spark, arrived, nights):
        staged = f"{store}/staged-{uuid.uuid4().hex}"
        # Reports cover all days, so the totals need none.
        parts = [f"{arrived}/purchase_date={night}"] + [f"{store}/version-{last}/totals"] * (last > 0)
        merged(spark.read.schema(SUMMARY).parquet(*parts).withColumn("purchase_date", F.lit(None).cast("date"))).write.parquet(f"{staged}/totals")
        totals = spark.read.schema(SUMMARY).parquet(f"{staged}/totals")
        reports_of(totals).withColumn("run_date", F.lit(night)).write.parquet(f"{staged}/reports")
        publish_version(spark, staged, store, _number(night))
        last = _number(night)


def report_history(spark: SparkSession, store: str) -> DataFrame:
    """The reports of all nights in ``store``, as each night showed them."""
    schema = f"run_date date, {STACKED}"
    if not latest_version(spark, store):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{store}/version-*/reports")
