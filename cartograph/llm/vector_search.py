"""Exact search for the vectors of highest inner product, with a table of distances to pivots.

The triangle inequality bounds the distance of a query and a candidate from
below by the difference of their distances to any pivot; the largest of these
bounds caps their inner product from above.  Candidates are evaluated in the
order of that cap until it falls below the k-th best score found.

Queries and candidates meet block by block: each task holds one block of
candidates and one of queries and returns its own k best for each query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.config import checkpointed
from cartograph.llm.arrow import slices

PIVOTS = 24
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
#: Candidates evaluated at a time, in the order of their caps.
CHUNK = 64
#: Levels per unit that a component is turned into.
LEVELS = 256


def pivots(dimensions: int) -> np.ndarray:
    """Seeded directions, scaled like typical quantised vectors of norm one."""
    rows = np.random.default_rng(dimensions).normal(size=(PIVOTS, dimensions))
    return rows * LEVELS / np.linalg.norm(rows, axis=1, keepdims=True)


def to_pivots(vectors: np.ndarray) -> np.ndarray:
    """The pivot table: distance of each vector to each pivot."""
    to = pivots(vectors.shape[1])
    squares = (vectors**2).sum(1)[:, None] + (to**2).sum(1) - 2 * vectors @ to.T
    return np.sqrt(np.maximum(squares, 0))


def best_of_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  k: int) -> Iterator[tuple[int, int, int]]:
    """(query, candidate, score) of the k best candidates of each query; ties to smaller ids.

    ``own`` and ``rows`` are row numbers: no query meets its own row.
    """
    floats, asked = vectors.astype(np.float64), queries.astype(np.float64)
    table, norms = to_pivots(floats), (floats**2).sum(1)
    for q, (query, distances) in enumerate(zip(asked, to_pivots(asked))):
        apart = np.abs(table[:, 0] - distances[0])
        for p in range(1, PIVOTS):
            np.maximum(apart, np.abs(table[:, p] - distances[p]), out=apart)
        # A little slack covers the rounding of square roots.
        cap = (norms + query @ query - np.maximum(apart - 1e-6 * (1 + distances.max()), 0) ** 2) / 2
        cap[rows == own[q]] = -np.inf
        order, best = np.argsort(-cap), np.zeros((0, 3), np.int64)
        for start in range(0, len(order), CHUNK):
            at = order[start: start + CHUNK]
            if len(best) == k and cap[at[0]] < best[-1, 0] - 1e-6 * abs(best[-1, 0]):
                break
            at = at[cap[at] > -np.inf]
            found = np.stack([vectors[at] @ queries[q], ids[at], at], axis=1)
            best = np.concatenate([best, found])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
        for score, _, at in best.tolist():
            yield q, at, score


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows numbered, with components as floor(256 x); rows with null or non-finite components are left out."""
    x = F.col(vector_col)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(x.isNotNull() & ~odd & (F.size(x) > 0)).select(
        F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row_no"), F.size(x).alias("dimensions"),
        F.transform(x, lambda v: F.floor(v.cast("double") * LEVELS).cast("long")).alias("vector"))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` packed into blocks of about ``size`` vectors of equal length."""
    n = rows.count()
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("row_no"), F.lit(max(1, -(-n // size)))).cast("int"))
    return dealt.groupBy("dimensions", "block").agg(
        F.collect_list("id").alias("ids"), F.collect_list("row_no").alias("rows"), F.flatten(F.collect_list("vector")).alias("vectors"))


def _search(k: int):
    """Each row joins a block of candidates with a block of queries; null ids sort last."""
    last = np.iinfo(np.int64).max

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            ids, rows, flat, query_ids, query_rows, query_flat = (
                np.array([last if x is None else x for x in column[0].as_py()], np.int64) if i % 3 == 0
                else column[0].values.to_numpy() for i, column in enumerate(batch.columns))
            vectors, queries = flat.reshape(len(ids), -1), query_flat.reshape(len(query_ids), -1)
            found = list(best_of_block(queries, query_rows, vectors, ids, rows, k))
            yield pa.RecordBatch.from_arrays([
                pa.array([query_ids[q] for q, _, _ in found], pa.int64()), pa.array([query_rows[q] for q, _, _ in found], pa.int64()),
                pa.array([None if ids[at] == last else ids[at] for _, at, _ in found], pa.int64()),
                pa.array([score for _, _, score in found], pa.int64()),
            ], names=["query_id", "query_row", "vec_id", "score"])

    return search


def top_matches(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best among all other rows.

    ``is_query`` is a condition on the column ``id``.  Scores are inner
    products of the components' floor(256 x), exact while they fit 64 bits.
    Vectors that are null, empty or hold null or non-finite components take no
    part; vectors of another length than the query's are no candidates.  Rows
    that repeat an id are rows of their own, as queries and as candidates;
    null ids are candidates after all others.
    """
    usable = checkpointed(_usable(vectors, id_col, vector_col))
    queries = checkpointed(_blocks(usable.where(is_query), QUERY_BLOCK))
    counts = queries.groupBy("dimensions").agg(F.collect_list("block").alias("asking"))
    # Every block of candidates is sent once to each block of queries.
    met = _blocks(usable, CANDIDATE_BLOCK).drop("block").join(counts, "dimensions").withColumn("block", F.explode("asking")).drop(
        "asking").join(queries.select("dimensions", "block", *(F.col(c).alias(f"query_{c}") for c in ("ids", "rows", "vectors"))),
                       ["dimensions", "block"])

    names = ["ids", "rows", "vectors", "query_ids", "query_rows", "query_vectors"]
    # Blocks are few bytes but much work, so every meeting is a task of its own.
    meetings = max(1, queries.count() * -(-usable.count() // CANDIDATE_BLOCK))
    local = met.select(*names).repartition(meetings).mapInArrow(_search(k), "query_id long, query_row long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
