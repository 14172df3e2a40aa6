"""Joining documents whose word n-grams overlap, by Jaccard similarity.

Documents meet when a band of their MinHash values agrees.  A pair's values
are then compared a few at a time, and the pair is dropped as soon as the
posterior probability that its similarity reaches the threshold falls below a
tolerance.  What remains is verified on the n-gram sets themselves.

Texts with the same n-grams form one class and are compared once.  Meeting
places with many classes are cut into blocks; each pair of blocks is compared
within a task, which returns per class its number of links and one link that
holds its component together, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.config import checkpointed
from cartograph.llm.arrow import runs, slices
from cartograph.llm.components import connected_components
from cartograph.operators.sizing import bounded_broadcast

WORDS = 5
SIMILARITY = 0.8
#: Two documents of similarity 0.8 agree in one of 24 bands of 5 values but for a chance of 7 in 100,000.
BANDS, BAND_ROWS = 24, 5
VALUES = BANDS * BAND_ROWS
#: MinHash values compared before each look at the posterior.
STEP = 20
TOLERANCE = 1e-6
#: Classes in a block, and n-grams of all of them, about; a task compares two blocks at most.
BLOCK, BLOCK_GRAMS = 512, 4_000_000
#: Keys that are sent to every task; beyond, rows are joined by a shuffle.
MAX_BROADCAST_ROWS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Ascending hashes of the distinct runs of ``words`` lower-cased words; a shorter text is one run."""
    found = (text or "").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = max(1, len(found) - words + 1)
    run = hashes[:n].copy()
    for k in range(1, min(words, len(found))):
        run = (run ^ (run >> np.uint64(29))) * MIX + hashes[k: n + k]
    return np.unique(run * MIX)


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``VALUES`` MinHash values for each set; sets must not be empty."""
    rng = np.random.default_rng(1)
    factors = rng.integers(1, 1 << 63, VALUES, np.uint64) | np.uint64(1)
    masks = rng.integers(1, 1 << 63, VALUES, np.uint64)
    out = np.empty((len(sets), VALUES), np.uint64)
    joined, starts = np.concatenate(sets), np.cumsum([0, *(len(s) for s in sets[:-1])])
    for k in range(VALUES):
        out[:, k] = np.minimum.reduceat((joined ^ masks[k]) * factors[k], starts)
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """Per document and band one key: the band's number above 56 bits that hash its values."""
    bands = values.reshape(len(values), BANDS, BAND_ROWS)
    keys = bands[:, :, 0].copy()
    for k in range(1, BAND_ROWS):
        keys = (keys ^ (keys >> np.uint64(31))) * MIX + bands[:, :, k]
    keys = (keys ^ (keys >> np.uint64(31))) * MIX >> np.uint64(8)
    return (keys | np.arange(BANDS, dtype=np.uint64) << np.uint64(56)).astype(np.int64)


def fewest_matches(similarity: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """By number of values compared, the fewest agreeing ones that keep a pair alive.

    With every similarity equally likely beforehand, m of n agreeing values
    give the posterior Beta(m + 1, n - m + 1); its part above the threshold
    equals the chance of at most m successes in n + 1 draws at the threshold.
    """
    def above(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * similarity**i * (1 - similarity) ** (n + 1 - i) for i in range(m + 1))

    return {n: next(m for m in range(n + 1) if above(m, n) >= tolerance or m == n)
            for n in range(STEP, VALUES + 1, STEP)}


def _sketches(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per row its id, the digest of its text, its class (the digest of its n-gram set) and its band keys."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 18):
            sets = [shingles(text, words) for text in batch.column(2).to_pylist()]
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(minhashes(full)).tolist() if full else [])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                pa.array([len(s) for s in sets], pa.int64()),
            ], names=["id", "text_key", "class", "bands", "grams"])

    return docs.select(F.col(id_col).alias("id"), _text_key(text_col).alias("text_key"), F.col(text_col)).mapInArrow(
        sketch, f"id {id_type}, text_key binary, class binary, bands array<long>, grams long")


def _text_key(text_col: str) -> F.Column:
    return F.unhex(F.md5(F.coalesce(text_col, F.lit(""))))


def _meetings(classes: DataFrame) -> DataFrame:
    """``class``, ``bucket`` and the number of the bucket's ``blocks`` for the band keys that several classes share.

    Of buckets with the same members, which near copies have in most bands, only the first band's is kept.
    """
    entries = classes.select("class", "grams", F.explode("bands").alias("bucket"))
    members = F.expr("bit_xor(xxhash64(class))"), F.expr("bit_xor(xxhash64(class, 1))")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("grams") / BLOCK_GRAMS)).cast("int")
    shared = entries.groupBy("bucket").agg(
        F.count("*").alias("n"), blocks.alias("blocks"), members[0].alias("x"), members[1].alias("y")).where("n > 1")
    first = shared.groupBy("n", "blocks", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", "blocks")
    return entries.drop("grams").join(first, "bucket")


def _compare(similarity: float):
    """Links within each group of two blocks: per class its partners and one edge towards its component."""
    fewest = fewest_matches(similarity)

    def links_of(group: list[dict]) -> Iterator[tuple]:
        n = len(group)
        sets = [np.frombuffer(g["grams"], np.uint64) for g in group]
        values = np.stack([np.frombuffer(g["minhashes"], np.uint16) for g in group])
        bands = np.stack([np.frombuffer(g["bands"], np.int64) for g in group])
        side = np.array([g["block"] == g["high"] for g in group])
        across = group[0]["low"] != group[0]["high"]
        band = group[0]["bucket"] >> 56
        sizes, weights = np.array([len(s) for s in sets]), np.array([g["copies"] for g in group])
        names, local = np.unique(np.concatenate(sets), return_inverse=True)
        local = np.split(local, np.cumsum(sizes)[:-1])
        marked = np.zeros(len(names), bool)
        root, partners, texts = list(range(n)), np.zeros(n, np.int64), np.zeros(n, np.int64)

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i in range(n - 1):
            others = np.arange(i + 1, n)
            if across:
                others = others[side[others] != side[i]]
            # No more than this can be shared by sets of such different sizes.
            others = others[np.minimum(sizes[others], sizes[i]) >= similarity * np.maximum(sizes[others], sizes[i])]
            # A pair belongs to the first band in which it agrees, by the keys that it meets by.
            if band and len(others):
                others = others[~(bands[others, :band] == bands[i, :band]).any(1)]
            agreed = np.zeros(len(others), np.int64)
            for seen, least in fewest.items():
                if not len(others):
                    break
                agreed += (values[others, seen - STEP: seen] == values[i, seen - STEP: seen]).sum(1)
                alive = agreed >= least
                others, agreed = others[alive], agreed[alive]
            if not len(others):
                continue
            marked[local[i]] = True
            shared = np.add.reduceat(marked[np.concatenate([local[j] for j in others])],
                                     np.cumsum([0, *sizes[others[:-1]]]), dtype=np.int64)
            marked[local[i]] = False
            linked = others[shared >= similarity * (sizes[others] + sizes[i] - shared) - 1e-9]
            partners[linked] += weights[i]
            texts[linked] += 1
            partners[i] += weights[linked].sum()
            texts[i] += len(linked)
            for j in linked.tolist():
                root[top(j)] = top(i)
        for i in np.flatnonzero(texts).tolist():
            yield group[i]["class"], group[top(i)]["class"], int(partners[i]), int(texts[i])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("class", pa.binary()), ("to", pa.binary()), ("links", pa.int64()), ("texts", pa.int64())])
        found: list[tuple] = []
        for group in runs(batches, ["bucket", "low", "high"]):
            found.extend(links_of(group))
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*found), schema)], schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*found), schema)], schema=schema)

    return compare


def _payload(words: int):
    """The n-gram set, the MinHash values (16 bits of each) and the band keys of each text."""
    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 18):
            sets = [shingles(text, words) for text in batch.column(2).to_pylist()]
            values = minhashes(sets)
            # The least of many hashes is small: its upper bits tell values apart only once they are mixed.
            short = ((values ^ (values >> np.uint64(29))) * MIX >> np.uint64(48)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array([s.tobytes() for s in sets], pa.binary()),
                pa.array([v.tobytes() for v in short], pa.binary()),
                pa.array([k.tobytes() for k in band_keys(values)], pa.binary()),
            ], names=["class", "copies", "grams", "minhashes", "bands"])

    return load


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                      similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: id, ``class_id``, ``links``, ``text_links``, ``text_key`` and ``group_key``.

    Documents belong together when linked through documents of at least the
    given similarity; ``class_id`` is the smallest id among them.  ``links``
    counts the documents that a document is similar to, copies included,
    ``text_links`` the different n-gram sets among them.  Null texts and texts
    without words are similar to nothing; their class is their own id.
    ``text_key`` is the MD5 digest of the text.  ``group_key`` tells groups
    apart even where ids repeat; it is null for texts without words.  Other
    columns are not read.
    """
    sketches = checkpointed(_sketches(docs, id_col, text_col, words))
    classes = sketches.where("class is not null").groupBy("class").agg(
        F.min("text_key").alias("text_key"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("grams").alias("grams"))
    classes = checkpointed(classes)
    meetings = checkpointed(_meetings(classes))

    wanted = checkpointed(meetings.select("class").distinct().join(classes.drop("bands", "grams"), "class"))
    # Texts that met no other one stay where they are.
    met = docs.select(_text_key(text_col).alias("text_key"), F.col(text_col).alias("text")).join(
        bounded_broadcast(wanted.select("text_key"), MAX_BROADCAST_ROWS), "text_key", "left_semi")
    texts = met.groupBy("text_key").agg(F.first("text").alias("text"))
    loaded = wanted.join(texts, "text_key").select("class", "copies", "text").mapInArrow(
        _payload(words), "class binary, copies long, grams binary, minhashes binary, bands binary")

    placed = meetings.withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "class", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    group = ["bucket", "low", "high"]
    found = checkpointed(
        placed.join(loaded, "class").repartition(*group).sortWithinPartitions(*group)
        .mapInArrow(_compare(similarity), "class binary, to binary, links long, texts long"))

    roots = connected_components(found.select(F.col("class").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("class").agg(F.sum("links").alias("links"), F.sum("texts").alias("texts"))
    named = classes.select("class", "copies").join(counts, "class", "left").join(
        roots.withColumnRenamed("node", "class"), "class", "left").select(
        "class", F.coalesce("root", "class").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("texts", F.lit(0)).alias("texts"))
    # Most documents stand alone; only what is known of the others is joined, so a large group is no hot key.
    told = bounded_broadcast(checkpointed(named.where("links > 0")), MAX_BROADCAST_ROWS)
    rows = checkpointed(sketches.drop("bands", "grams").join(told, "class", "left").withColumn("root", F.coalesce("root", "class")))
    smallest = checkpointed(rows.where("links > 0").groupBy("root").agg(F.min("id").alias("class_id")))
    return rows.join(bounded_broadcast(smallest, MAX_BROADCAST_ROWS), "root", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("texts", F.lit(0)).alias("text_links"), "text_key",
        F.col("root").alias("group_key"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                     similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of ``similar_documents``, every column unchanged.

    The document with the smallest id stays; of rows with equal texts, one
    does, also when the texts hold no words.
    """
    marks = similar_documents(docs, id_col, text_col, words, similarity)
    first = F.struct(F.col(id_col).isNull(), id_col, "text_key")
    grouped = F.struct("group_key", F.when(F.col("group_key").isNull(), F.col("text_key")))
    stay = marks.groupBy(grouped.alias("group")).agg(F.min(first)["text_key"].alias("stay_key")).select("stay_key").distinct()
    whole = docs.select(_text_key(text_col).alias("text_key"), F.struct(*docs.columns).alias("row"))
    # Repeated texts collapse before and after the shuffle; the join needs no other one.
    one = whole.groupBy("text_key").agg(F.min_by("row", F.struct(F.col(f"row.{id_col}").isNull(), f"row.{id_col}")).alias("row"))
    return one.join(stay, F.col("text_key") == F.col("stay_key"), "left_semi").select("row.*")
