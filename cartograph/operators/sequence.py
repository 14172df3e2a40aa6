"""Positions and running totals in a total order, without a one-task window.

Rows are range-partitioned on the order and sorted; the partitioning is fixed
with a reliable checkpoint; one small aggregate gives each partition's count
or weight, whose prefix sums (one row per partition) are the offsets; a
window inside each partition finishes the numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.config import checkpointed


def with_prefix_sum(df: DataFrame, order: list[str], weight: str | None = None,
                    name: str = "position") -> DataFrame:
    """Add ``name``: the running total of ``weight`` (or the 1-based row position) in ``order``.

    Ties in ``order`` are numbered in an arbitrary but fixed way; callers pass
    an order that is unique or whose tied rows are interchangeable.
    """
    w = F.col(weight) if weight else F.lit(1)
    sorted_ = checkpointed(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
    )
    sums = sorted_.groupBy("_pid").agg(F.sum(w).alias("_n"))
    # One row per partition reaches this window.
    offsets = sums.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sorted_.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.sum(w).over(within)).cast("bigint"))
        .drop("_pid", "_offset")
    )
