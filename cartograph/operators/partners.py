"""The items that share most baskets with each item, without listing every pair of a large basket.

Small baskets list their pairs; sums of them are exact.  Large baskets, such as
those of a gateway that buys half the catalog, are first paired only with a
few leading items.  The k-th best partner found so far is a limit for each
item: another pair is counted only if the number of large baskets that either
item is in could still lift it past that limit.  What is skipped can never be
among the k best, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartograph.config import checkpointed
from cartograph.operators.ranking import top_k_per_group
from cartograph.operators.sequence import with_prefix_sum
from cartograph.operators.sizing import bounded_broadcast

#: Items of the largest basket whose pairs are all listed, and items of a larger one that a task pairs at a time.
SMALL, PART = 64, 512
#: Leading items for each doubling of the number of large baskets they are in.
LEADERS = 16
MAX_BROADCAST_ROWS = 1_000_000


def _beats(count: Column, other: Column) -> Column:
    """Whether a pair of that ``count`` could stand before the item's k-th best; ties go to the smaller item."""
    return F.coalesce((count > F.col("least")) | ((count == F.col("least")) & (other < F.col("last"))), count > 0)


def _small_pairs(members: DataFrame) -> DataFrame:
    """``item``, ``other`` and ``small``, the number of these baskets that hold both."""
    lists = members.groupBy("basket").agg(F.collect_list("item").alias("items")).where(F.size("items") > 1)
    pairs = lists.select("items", F.explode("items").alias("item")).select("item", F.explode("items").alias("other"))
    return pairs.where("item != other").groupBy("item", "other").agg(F.count("*").alias("small"))


def _leaders(held: DataFrame) -> DataFrame:
    """Items to pair first: for each doubling of ``held`` baskets, those in most of them and the smallest ones."""
    levels = held.select("item", "held", F.explode(F.sequence(F.lit(0), F.floor(F.log2("held")))).alias("level"))
    smallest = top_k_per_group(levels, ["level"], [F.col("item")], LEADERS).select("item")
    return smallest.union(held.orderBy(F.desc("held"), "item").limit(LEADERS).select("item")).distinct()


def _paired(members: DataFrame, others: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every member with every one of ``others`` in its basket, a basket being spread over as many tasks as it needs."""
    parts = F.ceil(F.col("size") / PART)
    sized = bounded_broadcast(sizes, MAX_BROADCAST_ROWS)
    left = members.join(sized, "basket").withColumn("part", F.pmod("item", parts)).drop("size")
    right = others.join(sized, "basket").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("size")
    return left.join(right, ["basket", "part"]).where("item != other")


def _numbered_partners(members: DataFrame, k: int) -> DataFrame:
    """``item``, ``other``, ``baskets`` of the k best partners, for members with numbers as items."""
    sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    large = checkpointed(sizes.where(F.col("size") > SMALL))
    is_large = bounded_broadcast(large.select("basket"), MAX_BROADCAST_ROWS)
    small = checkpointed(_small_pairs(members.join(is_large, "basket", "left_anti")))
    rest = checkpointed(members.join(is_large, "basket", "left_semi"))
    held = checkpointed(rest.groupBy("item").agg(F.count("*").alias("held")))

    leaders = F.broadcast(checkpointed(_leaders(held)))  # some for each doubling
    first = _paired(rest, rest.join(leaders, "item").withColumnRenamed("item", "other"), large).groupBy("item", "other").agg(
        F.count("*").alias("large"))
    led = small.join(leaders.withColumnRenamed("item", "other"), "other", "left_semi")
    known = checkpointed(first.join(led, ["item", "other"], "full").select(
        "item", "other", (F.coalesce("large", F.lit(0)) + F.coalesce("small", F.lit(0))).alias("baskets")))
    order = [F.desc("baskets"), F.col("other")]
    limits = top_k_per_group(known, ["item"], order, k, "rank").where(F.col("rank") == k).select(
        "item", F.col("baskets").alias("least"), F.col("other").alias("last"))

    # Pairs that no small basket has: at most as many baskets as the rarer of the two.
    open_ = checkpointed(held.join(limits, "item", "left"))
    items = rest.join(open_, "item")
    others = rest.join(leaders, "item", "left_anti").join(held.withColumnRenamed("held", "other_held"), "item").withColumnRenamed("item", "other")
    likely = _paired(items, others, large).where(_beats(F.least("held", "other_held"), F.col("other"))).groupBy("item", "other").agg(
        F.count("*").alias("large"))
    # Pairs of small baskets get their large ones where these could matter.
    more = small.join(leaders.withColumnRenamed("item", "other"), "other", "left_anti").join(limits, "item", "left").join(
        held, "item", "left").join(held.select(F.col("item").alias("other"), F.col("held").alias("other_held")), "other", "left")
    both = F.when(F.col("held").isNotNull() & F.col("other_held").isNotNull(), F.least("held", "other_held")).otherwise(0)
    more = checkpointed(more.where(_beats(F.col("small") + both, F.col("other"))).select("item", "other", "small", both.alias("both")))
    shared = more.where("both > 0").join(rest, "item").join(rest.withColumnRenamed("item", "other"), ["basket", "other"]).groupBy(
        "item", "other").agg(F.count("*").alias("large"))
    added = more.join(shared, ["item", "other"], "left").select(
        "item", "other", (F.col("small") + F.coalesce("large", F.lit(0))).alias("baskets"))
    alone = likely.join(small, ["item", "other"], "left_anti").select("item", "other", F.col("large").alias("baskets"))
    return top_k_per_group(known.unionByName(added).unionByName(alone), ["item"], order, k, "pair_rank")


def top_partners(baskets: DataFrame, k: int = 5) -> DataFrame:
    """``item``, ``other``, ``pair_rank``, ``baskets`` and ``share`` of each item's k most frequent partners.

    ``baskets`` has a row for each ``basket`` and ``item`` in it, without
    nulls; repeats count once.  ``baskets`` in the result is the number of
    baskets that hold both items, ``share`` that number over all baskets of
    ``item``.  Ties go to the smaller ``other``; an item that is always alone
    has no row.
    """
    members = checkpointed(baskets.select("basket", "item").distinct())
    names = checkpointed(with_prefix_sum(members.groupBy("item").agg(F.count("*").alias("n")), ["item"], None, "number"))
    known = bounded_broadcast(names, MAX_BROADCAST_ROWS)
    numbered = checkpointed(members.join(known, "item").select("basket", F.col("number").alias("item")))
    found = _numbered_partners(numbered, k).withColumnsRenamed({"item": "_item", "other": "_other"})
    return found.join(known.select(F.col("number").alias("_item"), "item", "n"), "_item").join(
        known.select(F.col("number").alias("_other"), F.col("item").alias("other")), "_other").select(
        "item", "other", "pair_rank", "baskets", (F.col("baskets") / F.col("n")).alias("share"))
