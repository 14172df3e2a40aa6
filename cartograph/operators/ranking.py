"""Top-k overall and per group.

``top_k`` plans as ``TakeOrderedAndProject``: each task keeps its k best rows
and only those reach the final merge.  ``top_k_per_group`` filters on
``row_number``, which Spark turns into a partial ``WindowGroupLimit`` before
the shuffle, so a hot group ships at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of ``df`` in ``order`` (a global order, not per partition)."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add a gap-free 1-based position within each group; ties are broken by ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "_rank") -> DataFrame:
    """The first k rows of each group; ties never add rows."""
    return rank_within(df, group, order, rank_name).where(F.col(rank_name) <= k)
