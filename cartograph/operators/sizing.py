"""Size-checked broadcasting.

A side is broadcast only after its row count has been measured and found
under a limit; above it the plan is left to the shuffle join (and to adaptive
execution, which may still broadcast once real sizes are known).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
