"""Ranked search of whole texts for the words of many items at once.

Items are taken in blocks of bounded text.  One pass over the documents keeps
the words that a block's items use; a second multiplies dense tiles: which of
a tile's words an item holds, times what each word is worth in a document.
Values are whole numbers in float64, and a product covers only so many words
that its sums stay below 2**53, so scores are exact.  Each task keeps its own
best documents of every item, ties going to the smaller id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartograph.config import checkpointed, scratch_dir
from cartograph.llm.arrow import slices
from cartograph.operators.ranking import top_k_per_group
from cartograph.operators.sequence import with_prefix_sum

#: Bytes of item texts that one pass over the documents serves; an item longer than that has a pass of its own.
ITEM_BLOCK_BYTES = 4 << 20
ITEMS, DOCUMENTS, WORDS = 128, 1024, 4096
#: Sums of whole numbers are exact in float64 below this.
EXACT = 2**53
#: What a word is worth at most in a document, as a multiple of its weight.
MOST = 1_000_000
#: Bytes of words: digits, lower-cased letters and everything beyond ASCII; other bytes become spaces.
FOLDED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(128)).lower() + bytes(range(128, 256)))


def split_words(text: bytes | None) -> list[bytes]:
    """Words of a text in UTF-8, A-Z lower-cased."""
    return text.translate(FOLDED).split() if text else []


def _count_words(vocabulary: dict[bytes, int]):
    """Per document: its id, number of words, and numbers and counts of those in the vocabulary."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, ends, numbers, counts = [], [0], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = split_words(text)
                found = Counter(filter(vocabulary.__contains__, words))
                sizes.append(len(words))
                numbers.extend(map(vocabulary.__getitem__, found))
                counts.extend(found.values())
                ends.append(len(numbers))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (numbers, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists],
                                             names=["id", "size", "words", "counts"])

    return count


class Tile:
    """Up to ``ITEMS`` items over the words they hold, as dense 0/1 matrices of ``width`` words each."""

    def __init__(self, first: int, items: list[list[int]], width: int):
        self.first, self.n = first, len(items)
        vocabulary = np.unique(np.concatenate([np.array(words, np.int64) for words in items]))
        self.parts = []
        for start in range(0, len(vocabulary), width):
            words = vocabulary[start: start + width]
            held = np.zeros((len(items), len(words)))
            for i, own in enumerate(items):
                held[i, np.flatnonzero(np.isin(words, own))] = 1
            self.parts.append((words, held))

    def scores(self, n_docs: int, row: np.ndarray, word: np.ndarray, worth: np.ndarray) -> np.ndarray:
        """Items by documents; ``worth`` of each ``word`` in the document of each ``row``."""
        total = np.zeros((self.n, n_docs), np.int64)
        for words, held in self.parts:
            at = np.minimum(np.searchsorted(words, word), len(words) - 1)
            own = words[at] == word
            worths = np.zeros((len(words), n_docs))
            worths[at[own], row[own]] = worth[own]
            total += (held @ worths).astype(np.int64)
        return total


def _best(found: pa.Table, k: int) -> pa.Table:
    """The k rows of each item with the highest score, ties by id."""
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
    item = found["item"].to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def _rank(tiles: list[Tile], weights: np.ndarray, n_docs: int, n_words: int, k: int):
    """The k best documents of each item among those of one task."""
    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in (b.slice(at, DOCUMENTS) for b in batches for at in range(0, b.num_rows, DOCUMENTS)):
            batch = batch.take(pa.compute.sort_indices(batch, [("id", "ascending")]))
            size, words, counts = (batch.column(i) for i in (1, 2, 3))
            row = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
            word, count = words.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            damping = 10 + 90 * size.to_numpy() * n_docs // n_words
            worth = weights[word] * (1_000_000_000 * count // (1000 * count + 8 * damping[row]))
            found = []
            for tile in tiles:
                scores = tile.scores(len(words), row, word, worth)
                # Rows are in the order of ids, so a stable sort settles ties.
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                top_scores = np.take_along_axis(scores, top, 1)
                item, at = np.nonzero(top_scores > 0)
                found.append(pa.table({"item": pa.array(tile.first + item, pa.int32()), "id": batch.column(0).take(pa.array(top[item, at])),
                                       "score": pa.array(top_scores[item, at], pa.int64())}))
            best = _best(pa.concat_tables([*([best] if best else []), *found]), k)
        if best:
            yield from best.to_batches()

    return rank


def _search_block(docs: DataFrame, items: list[Row], item_type: str, k: int) -> DataFrame:
    spark = docs.sparkSession
    held = [set(split_words(item["text"])) for item in items]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*held)))}
    id_type = docs.schema["id"].dataType.simpleString()
    stored = scratch_dir(spark, "word_counts")
    docs.mapInArrow(_count_words(vocabulary), f"id {id_type}, size long, words array<int>, counts array<int>").write.parquet(stored)
    counted = spark.read.parquet(stored)

    n_docs, n_words = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    # One row for each word of the block.
    spread = counted.select(F.explode("words").alias("word")).groupBy("word").count().toPandas()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[spread["word"].to_numpy(np.int64)] = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in spread["count"].tolist()]

    width = max(1, min(WORDS, EXACT // (MOST * max(1, int(weights.max(initial=0))))))
    numbered = [[vocabulary[word] for word in words] for words in held]
    tiles = [Tile(i, numbered[i: i + ITEMS], width) for i in range(0, len(items), ITEMS)]
    local = counted.where(F.size("words") > 0).mapInArrow(
        _rank(tiles, weights, n_docs, n_words, k), f"item int, id {id_type}, score long")
    names = spark.createDataFrame([(i, item["item"]) for i, item in enumerate(items)],
                                  f"item int, item_id {item_type}")
    # One row for each item of the block.
    return top_k_per_group(local, ["item"], [F.desc("score"), F.asc_nulls_last("id")], k, "rank").join(F.broadcast(names), "item")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", item_col: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the k best documents of each item.

    A score sums, over the item's distinct words, the word's weight (rare words
    weigh more) times its damped count in the document (long documents are
    damped more).  Documents that share no word with an item, null and empty
    texts among them, are not ranked for it.  Equal scores go by ascending id,
    null ids last.  Rows of documents that repeat an id are ranked each; equal
    rows of items count once, and different texts of one item id are ranked
    each.  Other columns are not read.
    """
    texts = items.select(F.col(item_col).alias("item"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).distinct()
    placed = checkpointed(with_prefix_sum(texts.withColumn("bytes", F.octet_length("text")), ["item", "text"], "bytes", "end").withColumn(
        "block", F.floor((F.col("end") - F.col("bytes")) / ITEM_BLOCK_BYTES)))
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_type, id_type = items.schema[item_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    ranked = docs.sparkSession.createDataFrame([], f"{item_col} {item_type}, rank int, {id_col} {id_type}, score long")
    for block in placed.select("block").distinct().orderBy("block").toLocalIterator():
        rows = placed.where(F.col("block") == block[0]).select("item", "text").collect()
        found = _search_block(read, rows, item_type, k)
        ranked = ranked.unionByName(found.select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
    return ranked
