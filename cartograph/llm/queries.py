"""The corpus jobs over a folder of stored tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.bpe import encode_documents, read_tokenizer
from cartograph.llm.exact_dedup import mark_copies
from cartograph.llm.html_text import extract_text
from cartograph.llm.language import identify_languages
from cartograph.llm.lexical_search import rank_documents
from cartograph.llm.mixing import mix
from cartograph.llm.near_duplicates import similar_documents
from cartograph.llm.secrets import find_secrets
from cartograph.llm.toxicity import score_toxicity
from cartograph.llm.url_filter import judge_urls
from cartograph.llm.vector_search import top_matches
from cartograph.sources.tables import read_table

#: Vocabulary file in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words a source is given of every six, repeating over the sources.
SOURCE_WEIGHTS = [3, 1, 2]
#: Host, path and verdict of the site rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(id_col: str, parts: int, part: int) -> F.Column:
    """Whether a row belongs to the part kept from learning; rows without an id do not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents joined by overlapping word 5-grams: class and number of links of each."""
    return similar_documents(read_table(spark, data_dir, "documents")).drop("text_key", "group_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0))
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("row.doc_id", held_out("row.doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the site rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    apart = held_out("doc_id", 4, 2)
    found = identify_languages(docs, docs.where(~apart))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies, and which copy of each text stays."""
    return mark_copies(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    return encode_documents(read_table(spark, data_dir, "documents"), read_tokenizer(spark, tokenizer_path()), with_ids=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches(read_table(spark, data_dir, "embeddings"), "id % 50 = 0")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, rare words counting more."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
