"""Conversations as training texts: windows of whole turns within a token budget.

Running sums of turn tokens place each turn in a window, so turns are never
cut.  A window after the first starts with the conversation's system turn and
the last turns of the window before it, as far as the history budget reaches.
Only assistant texts that are new in a window are marked as targets, so each
is learned once.

A conversation's turns are dealt out in stretches by their number, together
with the turns before a stretch that its first window may repeat.  All steps
run inside a stretch: the texts are shuffled once, and a conversation of any
length is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET, HISTORY = 1024, 256
#: Turn numbers of a conversation that one group of rows holds.
STRETCH = 256
#: Tokens of a turn besides its text: its marks and its role.
MARKS = 4
SYSTEM, TARGET = "system", "assistant"
#: A turn is written as ``<|turn role|>``, a line break, its text and the mark of its end.
HEAD, HEAD_END, END = "<|turn ", "|>\n", "<|end|>\n"
WORD_OR_SIGN = r"[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]"


def count_tokens(text: Column) -> Column:
    """Words and single signs, a stand-in for a tokenizer's count."""
    return F.regexp_count(text, F.lit(WORD_OR_SIGN))


def escape(text: Column) -> Column:
    r"""Texts that cannot hold a mark: ``\`` is doubled, and one parts each ``<|`` and ``|>``."""
    return F.regexp_replace(text, r"\\|(?<=<)\||(?<=\|)>", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|>])", "$1")


def _dealt(turns: DataFrame, history: int) -> DataFrame:
    """Turns by stretch (``new``), with copies of earlier turns that a stretch's windows may repeat."""
    number = F.floor(F.col("turn") / STRETCH)
    own = F.coalesce(number, F.lit(-(1 << 62))).alias("stretch")
    # Every turn has marks, so the history budget holds only so many turns.
    near = F.col("turn") - number * STRETCH >= STRETCH - history // MARKS
    to = F.array_compact(F.array(
        F.struct(own, F.lit(True).alias("new")), F.when(near, F.struct((number + 1).alias("stretch"), F.lit(False).alias("new")))))
    dealt = turns.select("*", F.explode(to).alias("_to")).select(*turns.columns, "_to.*")
    # The system turn of a long conversation goes to all its further stretches, marked by a null.
    long = turns.groupBy("conv_id").agg(F.collect_set(own).alias("_stretches")).where(F.size("_stretches") > 1)
    first = turns.where(F.col("role") == SYSTEM).join(long, "conv_id").groupBy("conv_id").agg(
        F.min(F.struct("turn", "role", "text", "tokens", own)).alias("_turn"), F.first("_stretches").alias("_stretches"))
    copies = first.select("conv_id", "_turn.turn", "_turn.role", "_turn.text", "_turn.tokens", F.explode(
        F.filter("_stretches", lambda s: s > F.col("_turn.stretch"))).alias("stretch"), F.lit(None).cast("boolean").alias("new"))
    return dealt.unionByName(copies)


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: Column | None = None) -> DataFrame:
    """Windows of each conversation (``conv_id``, ``turn``, ``role``, ``text``), one row each.

    ``stretch`` and ``begins`` order a conversation's windows, ``formatted`` is
    the text, ``repeated`` counts the leading turns known from earlier
    windows, and ``targets`` gives start (from 0) and length, in code points of
    ``formatted``, of every text to learn.

    Turns are numbered without large gaps and go by number, null first, ties
    by role and text; equal rows are turns of their own.  Null roles and texts are empty.  Rows without a
    ``conv_id`` belong to no conversation and are left out.  A window passes
    the budget only where a single turn does, or where the system turn takes
    more than half of it.  Other columns are not read; ``tokens`` may name a
    better count than words and signs.
    """
    if not 0 <= history <= budget // 2 or history // MARKS > STRETCH:
        raise ValueError(f"history must be at most half the budget and {STRETCH * MARKS} tokens")
    text = F.coalesce("text", F.lit(""))
    counted = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        (F.coalesce(count_tokens(text) if tokens is None else tokens, F.lit(0)) + MARKS).cast("long").alias("tokens"))

    stretch = Window.partitionBy("conv_id", "stretch")
    in_order = stretch.orderBy(F.asc_nulls_first("turn"), "role", "text", "new").rowsBetween(Window.unboundedPreceding, 0)
    new = F.coalesce("new", F.lit(False))
    copied = F.col("new").isNull()
    # A copied system turn takes no room between the others.
    summed = _dealt(counted, history).withColumn("end", F.sum(F.when(copied, 0).otherwise(F.col("tokens"))).over(in_order)).withColumns({
        "start": F.col("end") - F.when(copied, 0).otherwise(F.col("tokens")), "place": F.row_number().over(in_order)})
    system = F.min(F.when(F.col("role") == SYSTEM, F.struct("place", "turn", "role", "text", "tokens"))).over(stretch)
    measured = summed.withColumns({
        "system": system, "base": F.min(F.when(new, F.col("start"))).over(stretch), "total": F.max("end").over(stretch),
        "longest": F.max(F.when(new, F.col("tokens"))).over(stretch)}).where("base is not null")

    # Turns that start in the same slot share a window; one that would pass its end gets its own.
    kept = F.coalesce("system.tokens", F.lit(0))
    fresh = F.greatest(F.lit(budget - history) - kept, kept)
    placed = measured.withColumn("fresh", fresh).withColumn("slot", F.col("fresh") - F.least("longest", F.floor(F.col("fresh") / 2)))
    at = F.floor((F.col("start") - F.col("base")) / F.col("slot"))
    placed = placed.withColumn("at", F.when(new, at)).withColumn(
        "alone", F.col("end") - F.col("base") > F.col("at") * F.col("slot") + F.col("fresh"))
    window = Window.partitionBy("conv_id", "stretch", "at", "alone")
    bounded = placed.withColumns({
        "begins": F.when(new, F.min("start").over(window)), "stops": F.when(new, F.max("end").over(window)).otherwise(F.col("base"))})

    is_system = F.struct("turn", "role", "text").eqNullSafe(F.struct("system.turn", "system.role", "system.text"))
    known = (F.col("stops") < F.col("total")) & (F.col("stops") - F.col("start") <= history) & ~copied & ~is_system
    windows = bounded.select("conv_id", "stretch", "system", "place", "role", "text", F.explode(F.array_compact(F.array(
        F.when(new, F.struct(F.col("begins").alias("begins"), F.lit(False).alias("again"))),
        F.when(known, F.struct(F.col("stops").alias("begins"), F.lit(True).alias("again")))))).alias("in")).groupBy(
        "conv_id", "stretch", "in.begins").agg(
        F.sort_array(F.collect_list(F.struct("place", "in.again", "role", "text"))).alias("turns"), F.first("system").alias("system"))
    earlier = F.col("system.place") < F.element_at(F.filter("turns", lambda t: ~t["again"]), 1)["place"]
    kept_turn = F.struct("system.place", F.lit(True).alias("again"), "system.role", "system.text")
    return _written(windows.withColumn("turns", F.when(earlier, F.concat(F.array(kept_turn), "turns")).otherwise(F.col("turns"))))


def _written(windows: DataFrame) -> DataFrame:
    """``turns`` as text, with the places of its targets."""
    pieces = windows.withColumn("pieces", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(HEAD), escape(t["role"]), F.lit(HEAD_END)).alias("head"), escape(t["text"]).alias("body"),
        (~t["again"] & (t["role"] == TARGET)).alias("learn"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("targets"))

    def step(seen, piece):
        start, length = seen["at"] + F.length(piece["head"]), F.length(piece["body"])
        target = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(END)).alias("at"),
                        F.when(piece["learn"], F.concat(seen["targets"], target)).otherwise(seen["targets"]).alias("targets"))

    return pieces.select(
        "conv_id", "stretch", "begins",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["again"])).alias("repeated"),
        F.aggregate("pieces", begin, step, lambda seen: seen["targets"]).alias("targets"))


def read_windows(windows: DataFrame) -> DataFrame:
    """The turns that are new in each window, as ``turns`` (``role``, ``text``), and the texts to learn, as ``learned``."""
    written = F.split("formatted", r"(?<=<\|end\|>\n)")
    new = F.filter(F.transform(written, lambda turn, i: F.struct(i.alias("i"), turn.alias("turn"))),
                   lambda x: (x["i"] >= F.col("repeated")) & (x["turn"] != ""))
    head = r"(?s)^<\|turn (.*?)\|>\n"
    turns = F.transform(new, lambda x: F.struct(
        unescape(F.regexp_extract(x["turn"], head, 1)).alias("role"),
        unescape(F.regexp_replace(x["turn"], head + r"|<\|end\|>\n\z", "")).alias("text")))
    learned = F.transform("targets", lambda t: unescape(F.substring("formatted", t["start"] + 1, t["length"])))
    return windows.withColumns({"turns": turns, "learned": learned})
