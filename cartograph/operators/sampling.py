"""Seeded row sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform_hash(seed: int, *cols) -> F.Column:
    """A value in [0, 1) derived from the row's content and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.call_function("shiftright", h, F.lit(11)).bitwiseAND(F.lit(_MANTISSA)) / float(1 << 53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``; a seed gives the same rows of the same stored table."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
