"""Exact copies of texts, found by exchanging compressed fingerprints instead of texts.

Texts are hashed to short fingerprints where they are read.  Each sender sorts
its fingerprints and sends every owner of a fingerprint range the Golomb-coded
gaps of its share.  Owners answer with one bit per fingerprint: does any other
row have it?  Only texts whose bit is set are then compared with each other,
byte by byte; a fingerprint shared by chance costs one needless comparison,
never a row.

Texts stay in the JVM; Python tasks handle fingerprints alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartograph.config import checkpointed
from cartograph.operators.sizing import bounded_broadcast

FINGERPRINT_BITS = 48
#: Fingerprints that one owner compares, and that one sender sends, about; more rows get more of both.
OWNED_FINGERPRINTS, SENT_FINGERPRINTS = 1_000_000, 4_000_000
#: Fingerprints of suspects, or texts with copies, that are sent to every task; beyond, rows are joined by a shuffle.
MAX_BROADCAST_ROWS = 2_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PACKET = pa.schema([("owner", pa.int32()), ("codes", pa.binary()), ("repeated", pa.binary())])


def golomb_encode(values: np.ndarray) -> bytes:
    """Ascending unsigned integers as Rice codes of their gaps (Golomb codes whose divisor is a power of two)."""
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    k = max(0, int(np.log2(max(1.0, 0.69 * float(values[-1]) / n))))
    ends = np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1) - 1
    unary = np.zeros(ends[-1] + 1, np.uint8)
    unary[ends] = 1
    low = np.empty((n, k), np.uint8)
    for bit in range(k):
        low[:, bit] = (gaps >> np.uint64(bit)) & np.uint64(1)
    head = np.array([n, k], "<u4").tobytes()
    return head + np.packbits(low).tobytes() + np.packbits(unary).tobytes()


def golomb_decode(data: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    if not data:
        return np.zeros(0, np.uint64)
    n, k = (int(x) for x in np.frombuffer(data, "<u4", 2))
    split = 8 + (n * k + 7) // 8
    low = np.unpackbits(np.frombuffer(data[8:split], np.uint8), count=n * k).reshape(n, k)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(data[split:], np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(k)
    for bit in range(k):
        gaps |= low[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def normal_text(text: str) -> Column:
    """What is compared: the text with A-Z lower-cased; a null text is an empty one."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _range_starts(owners: int) -> np.ndarray:
    """First fingerprint of each owner's range, and the end of the last."""
    return np.array([(i << FINGERPRINT_BITS) // owners for i in range(owners + 1)], np.uint64)


def _send(owners: int):
    """Packets of one sender: an owner, coded fingerprints, and the bits of those the sender has twice."""
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = [batch.column(0).to_numpy() for batch in batches]
        if prints:
            values, counts = np.unique(np.concatenate(prints).astype(np.uint64), return_counts=True)
            starts = _range_starts(owners)
            cuts = np.searchsorted(values, starts)
            shares = [(owner, slice(cuts[owner], cuts[owner + 1])) for owner in range(owners) if cuts[owner] < cuts[owner + 1]]
            yield from pa.Table.from_pylist([
                {"owner": owner, "codes": golomb_encode(values[own] - starts[owner]), "repeated": np.packbits(counts[own] > 1).tobytes()}
                for owner, own in shares], PACKET).to_batches()

    return send


def _answer(packets: pa.Table) -> pa.Table:
    """An owner's answer: each sender's packet with the bits of the fingerprints that occur more than once."""
    lists = [golomb_decode(codes) for codes in packets["codes"].to_pylist()]
    _, where, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(counts[where] > 1, np.cumsum([len(x) for x in lists])[:-1])
    own = [np.unpackbits(np.frombuffer(bits, np.uint8), count=len(x)).astype(bool)
           for bits, x in zip(packets["repeated"].to_pylist(), lists)]
    answers = pa.array([np.packbits(a | b).tobytes() for a, b in zip(shared, own)], pa.binary())
    return packets.set_column(2, "repeated", answers)


def _marked_prints(owners: int):
    """The fingerprints whose bits are set."""
    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = _range_starts(owners)
        for batch in batches:
            for packet in batch.to_pylist():
                values = golomb_decode(packet["codes"]) + starts[packet["owner"]]
                found = values[np.unpackbits(np.frombuffer(packet["repeated"], np.uint8), count=len(values)) == 1]
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], names=["suspect"])

    return expand


def with_suspects(docs: DataFrame, text_col: str = "text", owners: int | None = None) -> DataFrame:
    """``docs`` with ``_normal``, the compared text of rows whose fingerprint another row has too, else null."""
    normal = normal_text(text_col)
    print_ = F.shiftrightunsigned(F.xxhash64(normal), 64 - FINGERPRINT_BITS)
    spark = docs.sparkSession
    prints = checkpointed(docs.select(print_.alias("print")))
    n = prints.count()
    owners = owners or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // OWNED_FINGERPRINTS))
    senders = max(spark.sparkContext.defaultParallelism, -(-n // SENT_FINGERPRINTS))
    packet = "owner int, codes binary, repeated binary"
    answers = prints.coalesce(senders).mapInArrow(_send(owners), packet).groupBy("owner").applyInArrow(_answer, packet)
    suspects = checkpointed(answers.mapInArrow(_marked_prints(owners), "suspect long").distinct())
    found = docs.withColumn("_print", print_).join(
        bounded_broadcast(suspects, MAX_BROADCAST_ROWS), F.col("_print") == F.col("suspect"), "left")
    return found.withColumn("_normal", F.when(F.col("suspect").isNotNull(), normal)).drop("_print", "suspect")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                owners: int | None = None) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null equals empty.
    The row with the largest id stays (a null id is smallest); of rows that
    also share the id, exactly one is ``kept``.  Other columns are not read.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examined = checkpointed(with_suspects(read, "text", owners).select(
        "id", F.monotonically_increasing_id().alias("row_no"), F.sha2(normal_text("text"), 256).alias("text_sha256"), "_normal"))
    copies = checkpointed(
        examined.where("_normal is not null").groupBy("_normal")
        .agg(F.max(F.struct("id", "row_no")).alias("stays"), F.count("*").alias("n"), F.first("text_sha256").alias("text_sha256"))
        .where("n > 1").drop("_normal"))
    alone = F.col("n").isNull()
    return examined.drop("_normal").join(bounded_broadcast(copies, MAX_BROADCAST_ROWS), "text_sha256", "left").select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("stays.row_no") == F.col("row_no"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                owners: int | None = None) -> DataFrame:
    """``docs`` with one row of each group of equal texts, every column unchanged: the one with the largest id."""
    found = with_suspects(docs.select(F.struct(*docs.columns).alias("row")), f"row.`{text_col}`", owners)
    stay = found.where("_normal is not null").groupBy("_normal").agg(F.max_by("row", F.struct(f"row.`{id_col}`")).alias("row"))
    return found.where("_normal is null").select("row.*").unionByName(stay.select("row.*"))
