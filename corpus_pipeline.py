"""Prepare a document corpus for language-model training, stage by stage.

Every stage takes the session, the documents that the stage before kept, and the folder of the
source tables.  Its result is written as Parquet and read again as the next stage's documents.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.llm import byte_tokens, decontamination, line_quality, near_duplicates, personal_data
from patentlake.runtime import work_dir

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3
#: Benchmark passages with fewer words occur in ordinary text and reject no document.
LEAST_LEAK_WORDS = 5
#: With a word changed, passages with fewer words occur in ordinary text too.
LEAST_EDITED_LEAK_WORDS = 8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents whose lines are mostly bad; documents without text go too."""
    field = line_quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.withColumn("__quality", line_quality.quality_score("text", field))
    return scored.where(F.col("__quality") >= LEAST_QUALITY).drop("__quality")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates.

    Near-duplicates share at least 80 % of their runs of five words.
    """
    found = near_duplicates.near_duplicates(docs, shingle_words=5, least_percent=80)
    return found.where("kept").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage too long to be there by chance."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = docs.withColumn("__passages", decontamination.passages_in("text", benchmark))
    leaks = F.exists("__passages", lambda p: p["words"] >= F.when(
        p["edits"] == 0, LEAST_LEAK_WORDS).otherwise(LEAST_EDITED_LEAK_WORDS))
    return found.where(~leaks).drop("__passages")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    found = personal_data.find_personal_data(docs)
    return personal_data.redacted(found).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_as_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with whether decoding them gives the text back."""
    vocabulary = byte_tokens.ByteVocabulary(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    encoded = docs.withColumn("__both", vocabulary.encode_and_decode("text"))
    return encoded.select(
        "doc_id", "source", "lang", "__both.ids", F.size("__both.ids").cast("long").alias("n_tokens"),
        (F.col("__both.text") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("byte-level tokens", encode_as_bytes),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
