"""Column expressions: IPv4 and CIDR conversions, line parsing, money and text."""

from cartograph.functions.ipv4 import (
    cidr_end,
    cidr_prefix,
    cidr_start,
    dotted,
    ipv4_number,
    register_sql_functions,
)
from cartograph.functions.parsing import (
    csv_fields,
    event_date_columns,
    field_text,
    parse_price,
    parse_purchase_line,
    parse_timestamp,
)
from cartograph.functions.text import csv_field, is_named, iso_timestamp, strip_quotes

__all__ = [
    "cidr_end", "cidr_prefix", "cidr_start", "dotted", "ipv4_number",
    "register_sql_functions", "csv_fields", "event_date_columns",
    "field_text", "parse_price", "parse_purchase_line", "parse_timestamp", "csv_field", "is_named",
    "iso_timestamp", "strip_quotes",
]
