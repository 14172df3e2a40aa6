"""Collapsing exact repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal to nulls) with how often it occurs.

    A hash aggregate with partial counts per task, so a much-repeated row costs
    one partial row per task before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
