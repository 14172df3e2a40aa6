"""Label and line helpers as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_named(name) -> Column:
    """True when a name is not null and keeps a character after removing leading spaces.

    Only U+0020 counts as a space here: a name made of a tab is kept.
    """
    name = _col(name)
    return name.isNotNull() & (F.length(F.ltrim(name)) > 0)


def strip_quotes(name) -> Column:
    """Remove double quotes, apostrophes and vertical bars; nothing else changes."""
    return F.translate(_col(name), "\"'|", "")


def csv_field(text) -> Column:
    """One CSV output field: quoted when it holds a comma, quote or line break; null is empty."""
    text = _col(text)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def iso_timestamp(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.fraction`` without trailing zeros when not zero.

    A time without zone is written as it stands, whatever the session's time zone.
    """
    return F.translate(_col(ts).cast("string"), " ", "T")
