"""Landing the lines of agent files that were never closed.

The feed stream skips files still being written.  When an agent dies, its last
file keeps that name for ever.  Recovery takes the lines that no finished file
delivered and hands them to the stream in a finished file of its own, so they
land through the same checkpoint as all others.  A recovered line then stands
in a finished file: another run, also after a broken one, finds nothing to add.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.config import checkpointed
from cartograph.functions.parsing import event_date
from cartograph.streaming.feed import UNFINISHED_SUFFIX, json_lines

#: Lines in a file of recovered lines, which is read whole like an agent's.
LINES_PER_FILE = 100_000


def unfinished_lines(spark: SparkSession, spool: str) -> DataFrame:
    """Each distinct line that only unfinished files hold: ``value`` and its earliest ``arrived_at``.

    Lines are compared exactly.  A last line that was cut while it was written holds no value and is left out.
    """
    lines = json_lines(spark.read.format("binaryFile").load(spool)).where("value is not null").select(
        "value", "arrived_at", F.col("file_name").endswith(UNFINISHED_SUFFIX).alias("open"))
    # One row a value: a line delivered a thousand times travels once from each task.
    seen = lines.groupBy("value").agg(F.min("arrived_at").alias("arrived_at"), F.bool_and("open").alias("open"))
    return seen.where("open").select("value", "arrived_at")


def hand_over(spark: SparkSession, spool: str, staging: str) -> DataFrame:
    """Put the lines of unfinished files into finished ones; returns them with ``purchase_date``, the day they land in.

    ``staging`` is a folder that does not exist yet, in the same store as ``spool``.
    """
    lines = checkpointed(unfinished_lines(spark, spool))
    lines.select("value", F.date_format("arrived_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("arrived_at")).write.option(
        "maxRecordsPerFile", LINES_PER_FILE).json(staging)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = path(spool).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    run = uuid.uuid4().hex
    for i, found in enumerate(store.globStatus(path(f"{staging}/part-*")) or []):
        target = path(f"{spool}/events.recovered-{run}-{i}.log")
        if found.getLen() and not store.rename(found.getPath(), target):
            raise OSError(f"cannot move {found.getPath()} to {target}")
    return lines.select("value", "arrived_at", event_date("value").alias("purchase_date"))
