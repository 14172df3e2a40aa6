"""Replacing old landed days by a summary that still fills the reports."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from cartograph.plans.summaries import SUMMARY, merged, reports_of, summarize
from cartograph.sources.versions import DayTable


def archive_days(table: DayTable, ranges: DataFrame, keep_from: datetime.date) -> None:
    """Take the days before ``keep_from`` out of ``table`` and add their summary to its archive.

    Both happen by one rename: a run that stops earlier changes nothing, and
    rows that land in an archived day later are visible until the next run adds
    them.  Only files of old days are read, and no other file is touched.  The
    files taken out are listed by ``table.replaced_files()``; whoever owns the
    storage can remove them once no reader uses them.
    """
    version, old = table.version(), table.files(before=keep_from)
    if any(old.values()):
        table.take_out(version, old, {"archive": summarize(table.read(old), ranges)})


def archived(table: DayTable) -> DataFrame:
    """The summary of all archived rows: counts by day, category and product, and money by day and country."""
    parts = table.stored_beside("archive")
    return merged(table.spark.read.schema(SUMMARY).parquet(*parts)) if parts else table.spark.createDataFrame([], SUMMARY)


def reports_with_archive(table: DayTable, ranges: DataFrame) -> DataFrame:
    """The three reports over archived and landed purchases together."""
    return reports_of(archived(table).union(summarize(table.read(), ranges)))
