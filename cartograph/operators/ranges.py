"""Range joins over numeric address intervals.

Spark plans a bare ``BETWEEN`` join as a nested loop.  Here each range is
exploded into the fixed-width buckets it touches (``start >> bits`` to
``end >> bits``) and each point gets its one bucket, so the join becomes an
equi-join on the bucket plus the range test.  A point has exactly one bucket,
so no pair is produced twice.

The bucket width is chosen from the ranges themselves: the smallest width that
keeps the exploded lookup within a small multiple of the range count, a few
very wide ranges aside, which may take up a fixed number of rows.  The
exploded side is broadcast only when its measured size is under a limit;
otherwise the join is a sort-merge join and adaptive execution splits hot
buckets.

Where each point needs one answer rather than every range, the ranges are
first cut into disjoint ones.  A point then meets one of them at most, so the
points keep their number and need no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartograph.config import checkpointed

BUCKET_BIT_CHOICES = (4, 6, 8, 10, 12, 14, 16, 18, 20, 24, 32)
BROADCAST_MAX_BYTES = 256 << 20
MAX_EXPLOSION = 2.0
#: Buckets that a single range adds to the choice of the width, at most.
WIDE = 16
#: Rows that wide ranges may add to the exploded lookup.
WIDE_ROWS = 1_000_000


@dataclass(frozen=True)
class RangePlan:
    """Bucket width and join strategy chosen for one lookup table."""

    bucket_bits: int
    bucket_rows: int
    broadcast: bool


def _shr(c: Column, bits: int) -> Column:
    return F.call_function("shiftright", c, F.lit(bits))


def plan_ranges(ranges: DataFrame, start: str = "start_ip", end: str = "end_ip",
                broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> RangePlan:
    """Measure the lookup once (one aggregate) and choose bucket width and strategy."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in ranges.schema if f.dataType.typeName() == "string"]
    row_bytes = sum(texts, F.lit(16 + 8 * len(ranges.columns)))
    aggs = [F.count(F.lit(1)).alias("n")]
    for b in BUCKET_BIT_CHOICES:
        touched = _shr(F.col(end), b) - _shr(F.col(start), b) + 1
        aggs += [F.sum(x).alias(f"{name}{b}") for name, x in (
            ("rows", touched), ("usual", F.least(touched, F.lit(WIDE))), ("bytes", touched * row_bytes))]
    stats = _proper(ranges, start, end).agg(*aggs).first()
    n = stats["n"]
    if not n:
        return RangePlan(BUCKET_BIT_CHOICES[0], 0, True)
    chosen = next((b for b in BUCKET_BIT_CHOICES if stats[f"usual{b}"] <= MAX_EXPLOSION * n
                   and stats[f"rows{b}"] <= max(MAX_EXPLOSION * n, WIDE_ROWS)), BUCKET_BIT_CHOICES[-1])
    return RangePlan(chosen, stats[f"rows{chosen}"], stats[f"bytes{chosen}"] <= broadcast_max_bytes)


def _proper(ranges: DataFrame, start: str, end: str) -> DataFrame:
    return ranges.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))


def bucketed_ranges(ranges: DataFrame, plan: RangePlan, start: str = "start_ip",
                    end: str = "end_ip") -> DataFrame:
    """The lookup with one row per (range, bucket it touches); bad ranges dropped."""
    b = plan.bucket_bits
    return _proper(ranges, start, end).withColumn(
        "_bucket", F.explode(F.sequence(_shr(F.col(start), b), _shr(F.col(end), b)))
    )


def range_join(points: DataFrame, ranges: DataFrame, point: str, start: str = "start_ip",
               end: str = "end_ip", how: str = "inner", plan: RangePlan | None = None) -> DataFrame:
    """Pair each point with every range holding it, bounds inclusive.

    ``how`` is ``inner`` (points in no range drop out) or ``left`` (kept once
    with null range columns).  Output: the point columns, then the range columns.
    """
    plan = plan or plan_ranges(ranges, start, end)
    exploded = bucketed_ranges(ranges, plan, start, end)
    if plan.broadcast:
        exploded = F.broadcast(exploded)
    pts = points.withColumn("_bucket", _shr(F.col(point), plan.bucket_bits))
    p, r = pts.alias("_p"), exploded.alias("_r")
    cond = (F.col("_p._bucket") == F.col("_r._bucket")) & F.col(f"_p.{point}").between(
        F.col(f"_r.{start}"), F.col(f"_r.{end}")
    )
    joined = p.join(r, cond, how)
    cols = [F.col(f"_p.`{c}`") for c in points.columns] + [
        F.col(f"_r.`{c}`") for c in ranges.columns
    ]
    return joined.select(*cols)


def disjoint_ranges(ranges: DataFrame, answers: list[Column], plan: RangePlan, start: str = "start_ip",
                    end: str = "end_ip") -> DataFrame:
    """Disjoint ranges covering the same numbers, each with ``answers`` aggregated over the ranges that hold it.

    Every bucket is cut where a range begins or has ended, so the same ranges
    hold all numbers between two cuts.
    """
    exploded = bucketed_ranges(ranges, plan, start, end)
    last = F.call_function("shiftleft", F.col("_bucket") + 1, F.lit(plan.bucket_bits)) - 1
    first = F.call_function("shiftleft", F.col("_bucket"), F.lit(plan.bucket_bits))
    cuts = exploded.select("_bucket", last.alias("_last"), F.explode(
        F.array(F.greatest(F.col(start), first), F.col(end) + 1)).alias("_from")).where("_from <= _last").distinct()
    following = F.lead("_from").over(Window.partitionBy("_bucket").orderBy("_from"))
    pieces = cuts.select("_bucket", "_from", F.coalesce(following - 1, "_last").alias("_to"))
    held = pieces.join(exploded, "_bucket").where(F.col("_from").between(F.col(start), F.col(end)))
    return held.groupBy("_from", "_to").agg(*answers).withColumnsRenamed({"_from": start, "_to": end})


def narrowest(value: Column, start: str = "start_ip", end: str = "end_ip") -> Column:
    """Aggregate: ``value`` of the narrowest range; ties to the largest start, then the smallest value."""
    return F.min(F.struct(F.col(end) - F.col(start), -F.col(start), value.alias("value"))).getField("value")


def range_answers(points: DataFrame, ranges: DataFrame, point: str, answers: list[Column], start: str = "start_ip",
                  end: str = "end_ip", how: str = "left") -> DataFrame:
    """Each row of ``points`` once, with ``answers`` aggregated over all ranges that hold its ``point``.

    Rows in no range get nulls, or drop out when ``how`` is ``inner``.
    ``ranges`` is read several times: pass it stored or checkpointed.
    """
    plan = plan_ranges(ranges, start, end)
    pieces = checkpointed(disjoint_ranges(ranges, answers, plan, start, end))
    found = range_join(points, pieces.withColumnsRenamed({start: "_start", end: "_end"}), point, "_start", "_end", how, plan)
    return found.drop("_start", "_end")


def range_lookup(points: DataFrame, ranges: DataFrame, point: str, value: str = "country_name",
                 start: str = "start_ip", end: str = "end_ip", default=None) -> DataFrame:
    """Keep every point row and attach at most one range value: that of the narrowest range.

    Unmatched points, and null ones, get ``default``.
    """
    out = range_answers(points, ranges, point, [narrowest(F.col(value), start, end).alias(value)], start, end)
    return out if default is None else out.withColumn(value, F.coalesce(value, F.lit(default)))


def overlapping_pairs(ranges: DataFrame, key: list[str], start: str = "start_ip",
                      end: str = "end_ip", plan: RangePlan | None = None) -> DataFrame:
    """Every unordered pair of distinct rows whose closed intervals share an address.

    ``key`` orders rows (start, end, then the rest); ``a`` is the first of the
    pair.  Each pair is produced once, in the bucket of its first shared address.
    """
    plan = plan or plan_ranges(ranges, start, end)
    rows = ranges.select(*key).distinct()
    exploded = bucketed_ranges(rows, plan, start, end)
    a, b = exploded.alias("a"), exploded.alias("b")
    a_key = F.struct(*[F.col(f"a.{k}") for k in key])
    b_key = F.struct(*[F.col(f"b.{k}") for k in key])
    first_shared = F.greatest(F.col(f"a.{start}"), F.col(f"b.{start}"))
    cond = (
        (F.col("a._bucket") == F.col("b._bucket"))
        & (F.col(f"a.{start}") <= F.col(f"b.{end}"))
        & (F.col(f"b.{start}") <= F.col(f"a.{end}"))
        & (a_key < b_key)
        & (_shr(first_shared, plan.bucket_bits) == F.col("a._bucket"))
    )
    return a.join(b, cond).select(
        *[F.col(f"a.{k}").alias(f"a_{k}") for k in key], *[F.col(f"b.{k}").alias(f"b_{k}") for k in key]
    )


def mark_overlaps(ranges: DataFrame, start: str = "start_ip", end: str = "end_ip") -> DataFrame:
    """The distinct (start, end) of ``ranges`` with ``overlaps``: does another one share a number with it?

    In the order of starts a range overlaps an earlier one if any of them ends
    behind its start, and a later one if the next starts before its end.  One
    row of each partition carries the furthest end and the next start across.
    """
    order = [start, end]
    ordered = checkpointed(_proper(ranges, start, end).select(*order).distinct().repartitionByRange(*order).withColumn(
        "_part", F.spark_partition_id()))
    across = Window.orderBy("_part")
    edges = ordered.groupBy("_part").agg(F.max(end).alias("_end"), F.min(start).alias("_start")).select(
        "_part", F.max("_end").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_reached"), F.lead("_start").over(across).alias("_next"))
    within = Window.partitionBy("_part").orderBy(*order)
    reached = F.greatest("_reached", F.max(end).over(within.rowsBetween(Window.unboundedPreceding, -1)))
    following = F.coalesce(F.lead(start).over(within), "_next")
    # One row for each partition.
    return ordered.join(F.broadcast(edges), "_part").select(
        *order, F.coalesce((reached >= F.col(start)) | (following <= F.col(end)), reached >= F.col(start), following <= F.col(end), F.lit(False)).alias("overlaps"))


def one_value_ranges(ranges: DataFrame, value: str = "country_name", start: str = "start_ip", end: str = "end_ip") -> DataFrame:
    """Disjoint ranges that give every number the value which ``range_lookup`` finds for it, as few as possible.

    ``ranges`` is read several times: pass it stored or checkpointed.
    """
    pieces = disjoint_ranges(ranges, [narrowest(F.col(value), start, end).alias(value)], plan_ranges(ranges, start, end), start, end)
    return coalesce_ranges(checkpointed(pieces), value, start, end).select(start, end, value)


def coalesce_ranges(ranges: DataFrame, group: str, start: str = "start_ip", end: str = "end_ip",
                    chunk_bits: int = 16) -> DataFrame:
    """Merge touching or overlapping ranges of each group into maximal runs.

    To keep a large group from landing in one task, ranges are first cut at
    ``2**chunk_bits`` boundaries and merged within (group, chunk); only runs
    that touch a chunk edge are merged again across chunks, per group.
    """
    size = 1 << chunk_bits
    pieces = (
        _proper(ranges, start, end).select(group, start, end)
        .withColumn("_chunk", F.explode(F.sequence(_shr(F.col(start), chunk_bits), _shr(F.col(end), chunk_bits))))
        .select(
            group,
            "_chunk",
            F.greatest(F.col(start), F.col("_chunk") * size).alias(start),
            F.least(F.col(end), F.col("_chunk") * size + (size - 1)).alias(end),
        )
    )
    local = _islands(pieces, [group, "_chunk"], start, end)
    chunk_lo = F.col("_chunk") * size
    chunk_hi = chunk_lo + (size - 1)
    edge = (F.col(start) == chunk_lo) | (F.col(end) == chunk_hi)
    interior = local.where(~edge).select(group, start, end)
    merged_edges = _islands(local.where(edge).select(group, start, end), [group], start, end)
    return interior.unionByName(merged_edges.select(group, start, end))


def _islands(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Gaps-and-islands within each key: a new run starts past the running max end + 1."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    prior = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = df.withColumn("_prev_end", F.max(end).over(prior)).withColumn(
        "_new", F.when(F.col("_prev_end").isNull() | (F.col(start) > F.col("_prev_end") + 1), 1).otherwise(0)
    )
    numbered = flagged.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_run")
