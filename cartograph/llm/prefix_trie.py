"""The tree of shared beginnings in a set of conversations, without comparing any two of them.

Every turn becomes a fingerprint of its beginning: all turns up to it, in
order.  Identical conversations collapse into one weighted sequence with the
list of those that end there.  Sequences that are proper beginnings of others
are told apart by an anti-join, which leaves the leaves, and weights summed by
fingerprint give the nodes.

Texts are hashed where they are read; only numbers are shuffled.  Two different
beginnings are taken for one with a chance of about pairs / 2**128.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.config import checkpointed

#: Turn numbers, or ids of a list, that one group of rows holds.
STRETCH, LISTED = 256, 4096
NODE = ["depth", "high", "low"]


def _running(turns: DataFrame, order: list[str], totals: dict) -> DataFrame:
    """Replace the columns ``totals`` by their running totals over each ``conv_id``, its own row included.

    A total is a sum or a bitwise XOR, named with the way to join two.  Totals
    run within stretches of the first column of ``order``; one row of each
    stretch carries them on, so no task walks a whole conversation.
    """
    dealt = turns.withColumn("_stretch", F.coalesce(F.floor(F.col(order[0]) / STRETCH), F.lit(-(1 << 62))))
    own = Window.partitionBy("conv_id", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy("conv_id", "_stretch").agg(*(total(c).alias(c) for c, (total, _) in totals.items())).select(
        "conv_id", "_stretch", *(F.coalesce(total(c).over(before), F.lit(0)).alias(f"_{c}") for c, (total, _) in totals.items()))
    return dealt.withColumns({c: total(c).over(own) for c, (total, _) in totals.items()}).join(
        carried, ["conv_id", "_stretch"]).withColumns(
        {c: both(F.col(c), F.col(f"_{c}")) for c, (_, both) in totals.items()}).drop("_stretch", *(f"_{c}" for c in totals))


def _beginnings(turns: DataFrame) -> DataFrame:
    """Per turn its ``depth``, the fingerprint of the turns up to it and to the one before, and its text's length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
        F.length(text).cast("long").alias("chars"), F.lit(1).cast("long").alias("depth"))
    placed = _running(hashed, ["turn", "a", "b"], {"depth": (F.sum, lambda x, y: x + y)})
    # The XOR of hashes that include the depth depends on the order of turns, and one turn can be taken off again.
    marked = placed.select("conv_id", "depth", "chars", F.xxhash64("depth", "a", "b").alias("own_high"),
                           F.xxhash64("b", "a", "depth").alias("own_low")).withColumns({"high": F.col("own_high"), "low": F.col("own_low")})
    xor = (F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    return _running(marked, ["depth"], {"high": xor, "low": xor}).select(
        "conv_id", *NODE, F.col("high").bitwiseXOR(F.col("own_high")).alias("up_high"),
        F.col("low").bitwiseXOR(F.col("own_low")).alias("up_low"), "chars")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the tree, and the lists of conversations that end at them.

    A node is a distinct sequence of the first ``depth`` turns (role and text)
    of some conversation; the root has none.  Per node: ``conv_id``, the
    smallest of its ``n_convs`` members, which with ``depth`` names the node;
    ``parent_conv_id`` (null for the root), ``n_children``, ``n_leaves``
    (childless nodes below it or itself) and ``saved_chars``: summed over the
    node and all below it, the characters of the last text that storing it
    once for all members saves.  Lists have ``conv_id`` and ``depth`` of their
    node and ascending ``ids``, in parts numbered by ``part``.

    ``turns`` has ``conv_id`` (a number), ``turn``, ``role`` and ``text``.
    Turns go by number, null first, ties in a fixed order; null roles and
    texts are empty.  Rows without a ``conv_id`` are left out.
    ``conversations`` may list the ids, those without turns included.  An empty
    table has no nodes.
    """
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    rows = checkpointed(_beginnings(turns))
    root = {"depth": F.lit(0).cast("long"), "high": F.lit(0).cast("long"), "low": F.lit(0).cast("long")}
    last = rows.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"))
    ends = checkpointed(ids.where("conv_id is not null").distinct().join(last, "conv_id", "left").select(
        "conv_id", *(F.coalesce(f"end.{c}", root[c]).alias(c) for c in NODE)))

    # One conversation stands for all identical ones.
    sequences = ends.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    steps = rows.join(sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id")
    inner = steps.where("depth < length").select(*NODE).distinct()
    leaves = sequences.where("depth > 0").join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    steps = checkpointed(steps.join(leaves, "conv_id", "left").withColumn("leaf", F.coalesce("leaf", F.lit(0))))

    # A node's own saving is booked on the first leaf below it, which every node above shares.
    weighed = checkpointed(steps.groupBy(*NODE, "up_high", "up_low", "chars").agg(
        F.min("conv_id").alias("first"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.min(F.when(F.col("leaf") == 1, F.col("conv_id"))).alias("booked")).withColumn(
        "saves", (F.col("n_convs") - 1) * F.col("chars")))
    booked = weighed.groupBy("booked").agg(F.sum("saves").alias("saves")).withColumnRenamed("booked", "conv_id")
    below = steps.where("leaf = 1").select("conv_id", *NODE).join(booked, "conv_id").groupBy(*NODE).agg(F.sum("saves").alias("under"))
    # What that leaf has from nodes further up is not saved here.
    above = _running(weighed.select(F.col("booked").alias("conv_id"), *NODE, "saves", F.col("saves").alias("own")), ["depth"],
                     {"saves": (F.sum, lambda x, y: x + y)}).select(*NODE, (F.col("saves") - F.col("own")).alias("above"))
    children = weighed.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_high").alias("high"), F.col("up_low").alias("low")).agg(
        F.count("*").alias("n_children"))
    nodes = checkpointed(weighed.join(below, NODE).join(above, NODE).join(children, NODE, "left").select(
        F.col("first").alias("conv_id"), *NODE, "up_high", "up_low", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", (F.col("under") - F.col("above")).alias("saved_chars")))

    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    totals = weighed.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.coalesce(F.sum("saves"), F.lit(0)).alias("saved_chars"))
    n_leaves = leaves.agg(F.greatest(F.count("*"), F.lit(1)).alias("n_leaves"))
    # One row each.
    tree_root = top.join(F.broadcast(totals)).join(F.broadcast(n_leaves)).select(
        "conv_id", *(c.alias(n) for n, c in root.items()), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_chars")

    parents = nodes.where("n_children > 0").select(
        F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), F.col("high").alias("up_high"), F.col("low").alias("up_low"))
    parents = parents.unionByName(tree_root.select(
        F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("depth"), F.col("high").alias("up_high"), F.col("low").alias("up_low")))
    tree = checkpointed(nodes.join(parents, ["depth", "up_high", "up_low"]).select(*tree_root.columns).unionByName(tree_root))

    lists = ends.groupBy(*NODE, F.floor(F.col("conv_id") / LISTED).alias("part")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    named = lists.join(tree.select(*NODE, "conv_id"), NODE).select("conv_id", "depth", "part", "ids")
    return tree.drop("high", "low"), named
