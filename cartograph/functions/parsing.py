"""Parsing of raw purchase lines and their fields, as native column expressions.

The same expressions serve batch scans and streams.  A line is CSV: fields
split on commas, a field that starts with a double quote may hold commas and
doubled quotes, and an unclosed quote runs to the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartograph.schemas import PRICE

# One field, applied to the line with a comma put in front: the comma, then
# either a quoted field (doubled quotes inside, closing quote or end of line)
# or a run of non-commas.  Possessive quantifiers keep long fields from
# exhausting the regex engine's stack.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"|\z)|[^,]*+)'

# Content of a quoted field: drop the opening quote and a closing quote.
QUOTED_CONTENT_PATTERN = r'^"((?:[^"]++|"")*+)"?\z'

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; surrounding white space is ignored.
PRICE_PATTERN = r"^\s*+[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*+\z"

# yyyy-MM-dd, T or one space, HH:mm, optional :ss with an optional fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\z"

# Three maximal digit runs separated by single characters, then at least one
# more character: the date parts a timestamp text starts with.
DATE_PARTS_PATTERN = r"^([0-9]+)[^0-9]([0-9]+)[^0-9]([0-9]+)[^0-9]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_fields(line) -> Column:
    """Raw fields of a CSV line, quotes still on; an empty line has one empty field."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD_PATTERN), 1)


def field_text(raw) -> Column:
    """Text of one raw field: quotes removed and undoubled; empty or missing is null."""
    raw = _col(raw)
    content = F.when(
        raw.startswith('"'),
        F.regexp_replace(F.regexp_extract(raw, QUOTED_CONTENT_PATTERN, 1), '""', '"'),
    ).otherwise(raw)
    return F.when(content != "", content)


def _line_fields(raw: Column) -> Column:
    texts = [field_text(F.get(raw, i)).alias(f"text{i}") for i in range(5)]
    return F.struct(F.size(raw).alias("count"), *texts)


def with_csv_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the number of fields of ``value`` and the first five texts, for all the columns read from them."""
    # Spark copies a plain column into each use of it, but not one that an explode gives.
    split = lines.select("*", F.explode(F.array(csv_fields("value"))).alias("_raw"))
    return split.select(*lines.columns, F.explode(F.array(_line_fields(F.col("_raw")))).alias("fields"))


def parse_price(text) -> Column:
    """A price text as DECIMAL(12,2), rounded half up; null unless a clean number.

    Values needing more than ten integer digits are null.
    """
    text = _col(text)
    # The pattern admits exactly the numbers wanted; the cast trims the white space itself.
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(PRICE))


def parse_timestamp(text) -> Column:
    """A zone-less event time, or null unless the text names a real calendar time."""
    text = _col(text)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def calendar_date(year, month, day) -> Column:
    """The date of three digit texts, or null when they name no calendar day."""
    y, m, d = (_col(c).try_cast("int") for c in (year, month, day))
    month_ok = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(month_ok, F.when(d <= days_in_month, F.make_date(y, m, d)))


def date_parts(timestamp_text) -> list[Column]:
    """Year, month and day digit texts at the start of a timestamp text, else nulls."""
    text = _col(timestamp_text)
    matched = text.rlike(DATE_PARTS_PATTERN)
    return [F.when(matched, F.regexp_extract(text, DATE_PARTS_PATTERN, i)) for i in (1, 2, 3)]


def parse_purchase_line(line, fields=None) -> list[Column]:
    """The five typed purchase fields of a raw line and its ``_corrupt_record``.

    ``fields`` is the column of ``with_csv_fields`` when the line is split already.

    ``_corrupt_record`` holds the line when it has other than five fields or a
    present price or timestamp does not parse; bad fields are null.
    """
    line = _col(line)
    fields = _line_fields(csv_fields(line)) if fields is None else _col(fields)
    texts = [fields[f"text{i}"] for i in range(5)]
    price = parse_price(texts[1])
    ts = parse_timestamp(texts[2])
    corrupt = (
        (fields["count"] != 5)
        | (texts[1].isNotNull() & price.isNull())
        | (texts[2].isNotNull() & ts.isNull())
    )
    return [
        texts[0].alias("product_name"),
        price.alias("product_price"),
        ts.alias("purchase_timestamp"),
        texts[3].alias("product_category"),
        texts[4].alias("client_ip"),
        F.when(corrupt, line).alias("_corrupt_record"),
    ]



def with_event_date(split: DataFrame) -> DataFrame:
    """Add ``purchase_date``, the ``event_date`` of lines with the ``fields`` of ``with_csv_fields``."""
    parts = split.select("*", F.explode(F.array(F.array(*date_parts("fields.text2")))).alias("_parts"))
    return parts.select(*split.columns, calendar_date(*[F.get("_parts", F.lit(i)) for i in range(3)]).alias("purchase_date"))


def event_date(line) -> Column:
    """The calendar date named by the start of a raw line's third field, or null."""
    y, m, d = date_parts(field_text(F.get(csv_fields(line), 2)))
    return calendar_date(y, m, d)


def event_date_columns(line) -> list[Column]:
    """``event_year``, ``event_month``, ``event_day`` and ``purchase_date`` of a raw line.

    The parts come from the third CSV field; the line need not be otherwise valid.
    """
    third = field_text(F.get(csv_fields(line), 2))
    y, m, d = date_parts(third)
    return [
        y.alias("event_year"),
        m.alias("event_month"),
        d.alias("event_day"),
        calendar_date(y, m, d).alias("purchase_date"),
    ]


# The same rules for DuckDB (RE2 has no possessive quantifiers; its matching
# does not backtrack).  ``{x}`` is the column.
PRICE_DUCKDB = (
    "(CASE WHEN regexp_matches({x}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')"
    " THEN TRY_CAST(trim({x}, ' \t\n\r\f') AS DECIMAL(12,2)) END)"
)
TIMESTAMP_DUCKDB = (
    "(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?$')"
    " AND TRY_CAST(substr({x}, 12, 2) AS INT) <= 23 AND TRY_CAST(substr({x}, 15, 2) AS INT) <= 59"
    " AND coalesce(TRY_CAST(substr({x}, 18, 2) AS INT), 0) <= 59"
    " THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)"
)
CSV_FIELDS_DUCKDB = "regexp_extract_all(',' || {x}, ',(\"(?:[^\"]|\"\")*(?:\"|$)|[^,]*)', 1)"
FIELD_TEXT_DUCKDB = (
    "NULLIF(CASE WHEN starts_with({x}, '\"') THEN replace(regexp_extract({x}, '^\"((?:[^\"]|\"\")*)\"?$', 1), '\"\"', '\"')"
    " ELSE {x} END, '')"
)
DATE_PARTS_DUCKDB = "regexp_extract({x}, '^([0-9]+)[^0-9]([0-9]+)[^0-9]([0-9]+)[^0-9]', {i})"
