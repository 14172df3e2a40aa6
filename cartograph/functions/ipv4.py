"""IPv4 addresses and CIDR blocks as native column expressions.

Spark has no ``inet_aton``; the conversions below are built from ``rlike``,
``split`` and integer arithmetic so they run inside whole-stage codegen, and
the same rules are registered as SQL functions for SQL jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Four dot-separated groups of one to three ASCII digits, nothing else.
# ``\z`` is the true end of input (``$`` would accept a trailing newline).
IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

# An IPv4 address, a slash and a prefix of one or two digits.
CIDR_PATTERN = r"^([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})/([0-9]{1,2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_number(ip) -> Column:
    """Numeric value of a dotted IPv4 address, or null unless it is clean.

    Clean means exactly four groups of 1-3 decimal digits, each at most 255;
    leading zeros are allowed (``011.002.003.004`` is 11.2.3.4).  White space,
    signs, letters, IPv6 and any other shape give null.
    """
    ip = _col(ip)
    octets = F.split(ip, r"\.")
    parts = [F.get(octets, i).try_cast("bigint") for i in range(4)]
    in_range = parts[0] <= 255
    for p in parts[1:]:
        in_range = in_range & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ip.rlike(IPV4_PATTERN) & in_range, value)


def _cidr_parts(network):
    network = _col(network)
    address = F.regexp_extract(network, CIDR_PATTERN, 1)
    prefix = F.regexp_extract(network, CIDR_PATTERN, 2).try_cast("int")
    number = ipv4_number(address)
    valid = network.rlike(CIDR_PATTERN) & number.isNotNull() & prefix.between(0, 32)
    size = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(32) - prefix)
    net = number - F.pmod(number, size)
    return valid, prefix, net, size


def cidr_prefix(network) -> Column:
    """Prefix length of a valid CIDR text, else null."""
    valid, prefix, _, _ = _cidr_parts(network)
    return F.when(valid, prefix)


def cidr_start(network, hosts_only: bool = True) -> Column:
    """First address of a CIDR block; host bits in the address are ignored.

    With ``hosts_only`` the network address is excluded and /31 and /32 blocks,
    which have no hosts, give null.
    """
    valid, prefix, net, _ = _cidr_parts(network)
    if hosts_only:
        return F.when(valid & (prefix <= 30), net + 1)
    return F.when(valid, net)


def cidr_end(network, hosts_only: bool = True) -> Column:
    """Last address of a CIDR block; the broadcast address is excluded with ``hosts_only``."""
    valid, prefix, net, size = _cidr_parts(network)
    if hosts_only:
        return F.when(valid & (prefix <= 30), net + size - 2)
    return F.when(valid, net + size - 1)



def dotted(number) -> Column:
    """Dotted-quad text of a numeric IPv4 address, without leading zeros."""
    n = _col(number)
    return F.concat_ws(
        ".",
        *[(F.call_function("shiftright", n, F.lit(s)) % 256).cast("string") for s in (24, 16, 8, 0)],
    )


# SQL bodies of the same rules, for ``CREATE TEMPORARY FUNCTION``.  The raw
# string literals (r'...') keep the backslashes of the patterns intact.
IPV4_NUMBER_SQL_BODY = r"""
CASE WHEN ip RLIKE r'^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z'
      AND try_cast(get(split(ip, r'\.'), 0) AS BIGINT) <= 255
      AND try_cast(get(split(ip, r'\.'), 1) AS BIGINT) <= 255
      AND try_cast(get(split(ip, r'\.'), 2) AS BIGINT) <= 255
      AND try_cast(get(split(ip, r'\.'), 3) AS BIGINT) <= 255
     THEN try_cast(get(split(ip, r'\.'), 0) AS BIGINT) * 16777216
        + try_cast(get(split(ip, r'\.'), 1) AS BIGINT) * 65536
        + try_cast(get(split(ip, r'\.'), 2) AS BIGINT) * 256
        + try_cast(get(split(ip, r'\.'), 3) AS BIGINT)
END
"""

CIDR_BOUNDS_SQL_BODY = r"""
CASE WHEN network RLIKE r'^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/[0-9]{1,2}\z'
      AND ipv4_number(split_part(network, '/', 1)) IS NOT NULL
      AND try_cast(split_part(network, '/', 2) AS INT) <= 30
     THEN array(
        ipv4_number(split_part(network, '/', 1))
          - pmod(ipv4_number(split_part(network, '/', 1)),
                 shiftleft(1L, 32 - try_cast(split_part(network, '/', 2) AS INT))) + 1,
        ipv4_number(split_part(network, '/', 1))
          - pmod(ipv4_number(split_part(network, '/', 1)),
                 shiftleft(1L, 32 - try_cast(split_part(network, '/', 2) AS INT)))
          + shiftleft(1L, 32 - try_cast(split_part(network, '/', 2) AS INT)) - 2)
END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``ipv4_number(text) -> BIGINT`` and ``cidr_bounds(text) -> ARRAY<BIGINT>``.

    They are SQL functions, so calls stay JVM-side with no Python worker;
    ``cidr_bounds`` gives the hosts-only ``[start, end]`` or null.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION ipv4_number(ip STRING) RETURNS BIGINT RETURN "
        + IPV4_NUMBER_SQL_BODY
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION cidr_bounds(network STRING) RETURNS ARRAY<BIGINT> RETURN "
        + CIDR_BOUNDS_SQL_BODY
    )


# The same rules for DuckDB, used by reference SQL in tests.  ``{x}`` is the
# column; TRY_CAST keeps rows that fail the pattern from raising.
IPV4_NUMBER_DUCKDB = (
    "(CASE WHEN regexp_matches({x}, '^[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}$')"
    " AND TRY_CAST(split_part({x}, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part({x}, '.', 2) AS BIGINT) <= 255"
    " AND TRY_CAST(split_part({x}, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part({x}, '.', 4) AS BIGINT) <= 255"
    " THEN TRY_CAST(split_part({x}, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part({x}, '.', 2) AS BIGINT) * 65536"
    " + TRY_CAST(split_part({x}, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part({x}, '.', 4) AS BIGINT) END)"
)

_CIDR_OK_DUCKDB = (
    "(regexp_matches({x}, '^[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}/[0-9]{{1,2}}$')"
    " AND " + IPV4_NUMBER_DUCKDB.replace("{x}", "split_part({x}, '/', 1)") + " IS NOT NULL"
    " AND TRY_CAST(split_part({x}, '/', 2) AS INT) <= 32)"
)
_CIDR_NET_DUCKDB = (
    "(" + IPV4_NUMBER_DUCKDB.replace("{x}", "split_part({x}, '/', 1)")
    + " - " + IPV4_NUMBER_DUCKDB.replace("{x}", "split_part({x}, '/', 1)")
    + " % (1::BIGINT << (32 - TRY_CAST(split_part({x}, '/', 2) AS INT))))"
)
_CIDR_SIZE_DUCKDB = "(1::BIGINT << (32 - TRY_CAST(split_part({x}, '/', 2) AS INT)))"
CIDR_PREFIX_DUCKDB = "(CASE WHEN " + _CIDR_OK_DUCKDB + " THEN TRY_CAST(split_part({x}, '/', 2) AS INT) END)"
CIDR_START_DUCKDB = "(CASE WHEN " + _CIDR_OK_DUCKDB + " THEN " + _CIDR_NET_DUCKDB + " END)"
CIDR_END_DUCKDB = "(CASE WHEN " + _CIDR_OK_DUCKDB + " THEN " + _CIDR_NET_DUCKDB + " + " + _CIDR_SIZE_DUCKDB + " - 1 END)"
CIDR_HOSTS_START_DUCKDB = (
    "(CASE WHEN " + _CIDR_OK_DUCKDB + " AND TRY_CAST(split_part({x}, '/', 2) AS INT) <= 30 THEN "
    + _CIDR_NET_DUCKDB + " + 1 END)"
)
CIDR_HOSTS_END_DUCKDB = (
    "(CASE WHEN " + _CIDR_OK_DUCKDB + " AND TRY_CAST(split_part({x}, '/', 2) AS INT) <= 30 THEN "
    + _CIDR_NET_DUCKDB + " + " + _CIDR_SIZE_DUCKDB + " - 2 END)"
)


def fenced(df, names: list[str]):
    """Pass computed columns through a one-element ``explode``.

    Catalyst pushes filters (including the not-null filters it infers from
    join keys) below projections by inlining the projected expressions; for a
    parse that is used several times this repeats the whole parse.  A filter
    on a generated column cannot move below the generator, so the columns are
    computed once, above which any filter may sit.
    """
    keep = [c for c in df.columns if c not in names]
    packed = df.select(*keep, F.explode(F.array(F.struct(*names))).alias("_fenced"))
    return packed.select(*keep, *[F.col(f"_fenced.{n}").alias(n) for n in names])


def with_ipv4_number(df, source: str, name: str):
    """Add column ``name``, the number of the address in ``source`` (see ``ipv4_number``).

    The octets are split once in their own projection (Catalyst keeps it
    separate because its result is used eight times) and the result is fenced
    so that later filters do not re-inline the parse.
    """
    octets = f"_{name}_octets"
    staged = df.withColumn(octets, F.split(F.col(source), r"\."))
    parts = [F.get(F.col(octets), i).try_cast("bigint") for i in range(4)]
    in_range = (parts[0] <= 255) & (parts[1] <= 255) & (parts[2] <= 255) & (parts[3] <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    numbered = staged.withColumn(name, F.when(F.col(source).rlike(IPV4_PATTERN) & in_range, value)).drop(octets)
    return fenced(numbered, [name])


def with_cidr_bounds(df, network: str = "network", hosts_only: bool = True, start: str = "start_ip",
                     end: str = "end_ip", prefix: str | None = None):
    """Add the numeric first and last address (and optionally the prefix) of a CIDR column.

    Same rules as ``cidr_start`` and ``cidr_end``, computed in stages so the
    address is parsed once per row.
    """
    tmp = f"_{start}_cidr"
    staged = df.withColumn(f"{tmp}_addr", F.regexp_extract(F.col(network), CIDR_PATTERN, 1)).withColumn(
        f"{tmp}_len", F.regexp_extract(F.col(network), CIDR_PATTERN, 2).try_cast("int")
    )
    staged = with_ipv4_number(staged, f"{tmp}_addr", f"{tmp}_num")
    length = F.col(f"{tmp}_len")
    valid = F.col(f"{tmp}_num").isNotNull() & length.between(0, 32)
    staged = staged.withColumn(
        f"{tmp}_size", F.when(valid, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(32) - length))
    )
    size = F.col(f"{tmp}_size")
    staged = staged.withColumn(f"{tmp}_net", F.col(f"{tmp}_num") - F.pmod(F.col(f"{tmp}_num"), size))
    net = F.col(f"{tmp}_net")
    if hosts_only:
        has_hosts = size.isNotNull() & (length <= 30)
        staged = staged.withColumn(start, F.when(has_hosts, net + 1)).withColumn(end, F.when(has_hosts, net + size - 2))
    else:
        staged = staged.withColumn(start, net).withColumn(end, net + size - 1)
    if prefix:
        staged = staged.withColumn(prefix, F.when(size.isNotNull(), length))
    staged = staged.drop(f"{tmp}_addr", f"{tmp}_len", f"{tmp}_num", f"{tmp}_size", f"{tmp}_net")
    return fenced(staged, [start, end] + ([prefix] if prefix else []))
