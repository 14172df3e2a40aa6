"""From raw documents to training tokens: each stage stores its result as Parquet, and the next one reads it.

A stage takes the session, the documents that the stage before kept and the
folder of the source tables.  All but the last return documents with the same
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.config import scratch_dir
from cartograph.llm.bpe import encode_documents, read_tokenizer
from cartograph.llm.exact_dedup import drop_copies
from cartograph.llm.mixing import mix
from cartograph.llm.near_duplicates import drop_near_copies
from cartograph.llm.queries import SOURCE_WEIGHTS, tokenizer_path
from cartograph.llm.toxicity import score_toxicity
from cartograph.sources.tables import read_table

TOXIC = 0.5


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network, taught by all labels, does not reject."""
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels"), keep=docs.columns)
    return scored.where(F.col("toxicity") < TOXIC).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those it does not take are left out."""
    taken = mix(docs, SOURCE_WEIGHTS, keep=docs.columns).where("epochs > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("epochs"))).alias("again")).select("row.*")


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the digests that show the decoded text."""
    return encode_documents(docs, read_tokenizer(spark, tokenizer_path()))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{scratch_dir(spark, 'corpus')}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
