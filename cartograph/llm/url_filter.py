"""Judging URLs by lists of host and path rules, in DataFrame operations only.

Every URL is expanded into the expressions a rule could have: each suffix of
its host with each folder prefix of its path.  Expressions meet the rules in
an equi-join on the first bytes of their SHA-256 digests; a match counts when
the whole digests agree and the URL's path starts with the rule's path.  Of
the rules that fit, the longest wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hexadecimal digits of a digest that the join compares.
PREFIX_DIGITS = 8


def host_and_path(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def _folder(path: F.Column) -> F.Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"^(?s).*/", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Per page its id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains when the URL's path starts with
    the rule's.  The longest fitting rule decides; equally long ones by host
    length, then ``block`` before ``allow``.  Without a fitting rule, ``rule``
    is null and the verdict is ``default``.  Rows keep their number, also
    repeated ones and those with null ids or URLs.
    """
    host, path = host_and_path(url_col)
    parsed = pages.select(F.col(id_col), F.col(url_col)).select(F.col(id_col), host.alias("host"), path.alias("path"))
    key = lambda host, folder: F.sha2(F.concat(host, F.lit("\n"), folder), 256)
    keyed = rules.select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
    ).withColumn("rule_digest", key(F.col("rule_host"), _folder(F.col("rule_path")))).withColumn(
        "prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    # Deeper hosts and paths than any rule's cannot be a rule's expression.
    depth = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    labels, folders = depth[0] or 1, depth[1] or 0

    hosts = F.split("host", r"\.")
    suffix = lambda n: F.array_join(F.slice(hosts, -n, n), ".")
    parts = F.split("path", "/")
    prefix = lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    expressions = F.flatten(F.transform(
        F.transform(F.sequence(F.lit(1), F.least(F.size(hosts), F.lit(labels))), suffix),
        lambda h: F.transform(F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(folders))), prefix),
                              lambda p: key(h, p)),
    ))
    # Pages of one host and path are judged once.
    addresses = parsed.groupBy("host", "path").count().drop("count")
    expanded = addresses.withColumn("digest", F.explode(expressions)).withColumn(
        "prefix", F.substring("digest", 1, PREFIX_DIGITS))
    rule = F.concat("rule_host", "rule_path")
    order = F.struct(F.length(rule), F.length("rule_host"), F.col("rule_verdict") == "block", rule, "rule_verdict")
    found = (
        expanded.join(keyed, "prefix")
        .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
        .groupBy("host", "path").agg(F.max_by(F.struct(rule.alias("rule"), "rule_verdict"), order).alias("best"))
    )
    return parsed.join(found, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )
