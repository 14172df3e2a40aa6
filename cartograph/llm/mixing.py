"""Mixing sources of documents to target weights.

Every source is given its weighted share of a word budget.  A source whose
share passes its limit of epochs is clamped there and the excess goes to the
others by weight, until none is above its limit.  A target of 1.4 times a
source's size then takes each of its documents once and a seeded draw of them,
with 0.4 of the source's words, a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.config import checkpointed
from cartograph.operators.sequence import with_prefix_sum
from cartograph.operators.sizing import bounded_broadcast

#: A source's documents are dealt over this many bins; a fraction of a source is taken as whole bins.
BINS = 4096
#: Bins that one number marks, a bit for each.
BITS = 64
MAX_BROADCAST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> F.Column:
    """Words between white space (space, tab to carriage return); 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """``sources`` with ``weight``: the given weights, repeated over the sources by code point, null last."""
    placed = with_prefix_sum(sources.withColumn("_null", F.col(source_col).isNull()), ["_null", source_col])
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return placed.withColumn("weight", F.get(cycle, ((F.col("position") - 1) % len(weights)).cast("int"))).drop(
        "_null", "position")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (``size``, ``weight``) with ``target``, which is ``max_epochs * size`` at most.

    Only totals reach the driver.  Each pass clamps every source that the
    current level puts above its limit, so the loop ends when none is left.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        # A source whose limit lies under the level stays clamped: the level only rises.
        full = cap <= F.col("weight") * F.lit(level)
        totals = sources.agg(
            F.sum(F.when(full, cap)).alias("clamped"), F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if not totals["open"]:
            return sources.withColumn("target", cap)
        risen = (budget - (totals["clamped"] or 0.0)) / totals["open"]
        if risen <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = risen


def _again(bins: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the bins taken once more for the fraction of its target, as the bits of ``again``.

    Each bin in turn is taken if it fits into what is still missing.  The
    smallest bin left out is taken as well where that comes nearer to the target.
    """
    dealt = bins.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("bin", "bin_size"))).alias("bins"))
    start = F.struct(
        F.col("rest").cast("double").alias("missing"), F.array().cast("array<int>").alias("taken"),
        F.lit(None).cast("struct<size: bigint, bin: int>").alias("left"))

    def step(seen, this):
        taken = F.struct((seen["missing"] - this["bin_size"]).alias("missing"),
                         F.concat(seen["taken"], F.array(this["bin"])).alias("taken"), seen["left"].alias("left"))
        left = F.least(seen["left"], F.struct(this["bin_size"].alias("size"), this["bin"].alias("bin")))
        return F.when(this["bin_size"] <= seen["missing"], taken).otherwise(
            F.struct(seen["missing"].alias("missing"), seen["taken"].alias("taken"), left.alias("left")))

    def nearest(end):
        closer = end["left"]["size"] - end["missing"] < end["missing"]
        return F.when(closer, F.concat(end["taken"], F.array(end["left"]["bin"]))).otherwise(end["taken"])

    def marks(taken):
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // BITS - 1)), lambda number: F.aggregate(
            F.filter(taken, lambda b: F.floor(b / BITS) == number), F.lit(0).cast("long"),
            lambda bits, b: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b % BITS))))

    # The array of one element has the bins walked once, not for each number.
    taken = F.array(F.aggregate("bins", start, step, nearest))
    return dealt.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "source_size", "target", "whole", F.transform(taken, marks)[0].alias("again"))


def mix(docs: DataFrame, weights: list[float], budget_ratio: float = 1.5, max_epochs: float = 2.0, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        keep: list[str] | None = None) -> DataFrame:
    """Per document ``size``, ``source_size``, ``target`` (of its source), ``epochs`` and ``taken`` words.

    ``epochs`` is how often the mix takes the document, ``taken`` that times
    its size.  Draws depend on the seed, the id and the text alone, so reruns
    agree.  A null source is a source of its own; sources without words have
    target 0 and epochs 0.  ``keep`` names columns to return as well, in the struct ``row``.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(BINS)).cast("int")
    sized = docs.select(
        F.col(id_col).alias("id"), F.struct(*(keep or [id_col])).alias("row"), F.col(source_col).alias("source"),
        word_count(text_col).alias("size"), draw.alias("bin"),
    )
    if not keep:
        sized = checkpointed(sized)
    bins = checkpointed(sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")))
    sources = checkpointed(cycled_weights(bins.groupBy("source").agg(F.sum("bin_size").alias("size")), weights))
    total = sources.agg(F.sum("size")).first()[0] or 0
    epochs = F.coalesce(F.try_divide("target", "size"), F.lit(0.0))
    targets = water_fill(sources, budget_ratio * total, max_epochs).withColumn("whole", F.floor(epochs).cast("int")).select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target", "whole",
        (F.col("target") - F.col("whole") * F.col("size")).alias("rest"))
    plan = bounded_broadcast(checkpointed(_again(bins, targets)), MAX_BROADCAST_SOURCES)

    again = F.getbit(F.get("again", F.floor(F.col("bin") / BITS).cast("int")), F.col("bin") % BITS)
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "epochs", F.when(F.col("size") > 0, F.col("whole") + again).otherwise(0))
    return placed.select(
        F.col("id").alias(id_col), *(["row"] if keep else []), "size", "source_size", "target", "epochs",
        (F.col("epochs") * F.col("size")).cast("long").alias("taken"),
    )
