"""Language of texts by the nearest centroid.

A text becomes a normalised vector of its byte trigrams, weighted by inverse
document frequency.  Each language has several centroids, found by clustering
its training texts, so that differing kinds of text keep centres of their own.
The nearest centroid by cosine names the language; a text farther from it than
nearly all training texts were is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.llm.arrow import slices

#: Texts that the centroids are learned from, over all languages, at most in expectation.
TRAINING_TEXTS = 4000
FEATURES = 4096
CENTROIDS, ROUNDS = 4, 12
#: Share of a language's training texts that lie beyond its distance of rejection.
REJECTED_SHARE = 0.005
UNKNOWN = "und"
#: Lower-case ASCII letters and the bytes of other letters stand for themselves, the rest for a space.
WORD_BYTES = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
PLAIN_LETTER = re.compile("[A-Za-z]")


def trigram_counts(text: str) -> np.ndarray:
    """Log-scaled counts of ``FEATURES`` groups of byte trigrams of the lower-cased words; other ASCII signs part words."""
    data = WORD_BYTES[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    data = data[(data != 32) | (np.append(data[1:], 0) != 32)].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(FEATURES, np.float32)
    code = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1)
    return np.log1p(np.bincount(code >> np.uint32(20), minlength=FEATURES)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return bool(text) and (PLAIN_LETTER.search(text) is not None or any(map(str.isalpha, text)))


@dataclass
class Languages:
    """What is learned: a weight per feature, the centroids, their languages and least similarities."""

    weights: np.ndarray
    centroids: np.ndarray
    names: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = counts * self.weights
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and cosine of the nearest centroid of each row of counts."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(1)
        return best, cosines[np.arange(len(best)), best]


def learn(counts: np.ndarray, names: list[str], seed: int = 0) -> Languages:
    """Centroids by spherical k-means within each language."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    model = Languages(weights.astype(np.float32), np.zeros((0, FEATURES), np.float32), [], np.zeros(0))
    vectors, rng, centres, least = model.vectors(counts), np.random.default_rng(seed), [], []
    for name in sorted(set(names)):
        own = vectors[np.array([n == name for n in names])]
        centre = own[rng.choice(len(own), min(CENTROIDS, len(own)), replace=False)]
        for _ in range(ROUNDS):
            member = (own @ centre.T).argmax(1)
            sums = np.stack([own[member == k].sum(0) if (member == k).any() else centre[k] for k in range(len(centre))])
            centre = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        centres.append(centre)
        least.extend([np.quantile((own @ centre.T).max(1), REJECTED_SHARE)] * len(centre))
        model.names.extend([name] * len(centre))
    if centres:
        model.centroids, model.least = np.concatenate(centres).astype(np.float32), np.array(least)
    return model


def training_counts(docs: DataFrame, text_col: str, lang_col: str, most: int) -> tuple[np.ndarray, list[str]]:
    """Trigram counts and languages of a seeded draw with equally many texts of each language, repeated ones once."""
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text", 0.01).alias("n"))
    share = F.lit(most / max(1, sizes.count())) / F.col("n")
    drawn = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).select("text", "lang").distinct()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(trigram_counts(t).tobytes(), lang)
                    for t, lang in zip(*(c.to_pylist() for c in batch.columns)) if has_letter(t)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["counts", "lang"])

    rows = drawn.mapInArrow(count, "counts binary, lang string").toPandas().sort_values(["lang", "counts"])
    return np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, FEATURES), rows["lang"].tolist()


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", most: int = TRAINING_TEXTS) -> DataFrame:
    """Per document its id, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Texts and languages of ``labelled`` are learned from.  A null text, one
    without letters, and every text when nothing was learned get ``und``,
    score 0 and are rejected.  Other columns are not read.
    """
    model = learn(*training_counts(labelled, text_col, lang_col, most))
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    names = [id_col, "lang_pred", "score", "rejected"]

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        for batch in slices(batches, 1 << 20):
            texts = batch.column(1).to_pylist()
            known = [i for i, text in enumerate(texts) if model.names and has_letter(text)]
            langs, scores, rejected = [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
            if known:
                best, cosine = model.nearest(np.stack([trigram_counts(texts[i]) for i in known]))
                for i, k, c in zip(known, best.tolist(), cosine.tolist()):
                    langs[i], scores[i], rejected[i] = model.names[k], min(1.0, max(0.0, c)), c < model.least[k]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], names=names)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        identify, f"`{id_col}` {id_type}, lang_pred string, score double, rejected boolean")
