"""The operators of this package applied to the corpus tables.

Every job takes the session and the folder that holds the tables, reads whole tables and
returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.llm import (
    byte_tokens,
    centroid_clusters,
    decontamination,
    hash_tree,
    host_reputation,
    line_quality,
    near_duplicates,
    personal_data,
    quality_rules,
    shuffled_shards,
    token_files,
    toxicity,
    vantage_trees,
)
from patentlake.llm.labels import held_out
from patentlake.runtime import work_dir

#: Hand-written verdicts on parts of the web: host and path prefix.
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document by its lines; 0.3 and more counts as good."""
    documents = _table(spark, root, "documents")
    field = line_quality.fit_quality(documents, _table(spark, root, "labels"))
    scored = documents.select("doc_id", line_quality.quality_score("text", field).alias("score"))
    return _judged(scored, 0.3)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the toxicity of every document; 0.5 and more counts as toxic."""
    documents = _table(spark, root, "documents")
    model = toxicity.fit_toxicity(documents, _table(spark, root, "labels"))
    scored = documents.select("doc_id", toxicity.toxicity_score("text", model).alias("score"))
    return _judged(scored, 0.5)


def _judged(scored: DataFrame, limit: float) -> DataFrame:
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= limit).cast("int").alias("predicted"),
    )


def quality_rule_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measures and failed rules of every document, with the verdicts of two policies."""
    rows = quality_rules.ledger(_table(spark, root, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v1").alias("kept"),
        "failures",
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into eight shards, and describe what arrived where."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards.shuffle_into_shards(_table(spark, root, "documents"), shards=8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``host, good``: whether the visible text of each page passes the quality rules.

    A tag, script, style or menu that is never closed reaches to the end of the page.
    """
    hidden = r"(?is)<(script|style|nav)\b.*?(?:</\1>|\z)|<[^>]*+(?:>|\z)|&[a-z]+;"
    text = F.regexp_replace("html", hidden, " ")
    rows = quality_rules.ledger(pages.select(host_reputation.host(F.col("url")).alias("host"), text.alias("text")))
    return rows.select("host", quality_rules.passes("v1").cast("int").alias("good"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the url rules, or else by the reputation of its host."""
    pages = _table(spark, root, "pages")
    return host_reputation.filter_urls(
        pages.select("page_id", "url"), page_outcomes(pages), URL_RULES
    ).select("page_id", "host", "path", "rule", "verdict")


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read the files back and describe each document.

    ``tokenizers`` is the folder of tokenizer files; the environment's ``TOKENIZER_DIR`` if unset.
    """
    manifest = token_files.write_token_files(
        _table(spark, root, "documents"),
        work_dir(spark, "token-files"),
        os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=2,
    )
    return token_files.read_token_files(manifest, vocabulary=49_408).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"),
        token_files.ids_checksum("ids").alias("ids_crc32"),
    )


def document_byte_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document as byte-level tokens, decode these, and digest both."""
    vocabulary = byte_tokens.ByteVocabulary(
        spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    both = vocabulary.encode_and_decode("text").alias("both")
    return _table(spark, root, "documents").select("doc_id", both).select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("both.text", 256).alias("decoded_sha256"),
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of three-word runs are at least 85 % alike."""
    found = near_duplicates.near_duplicates(_table(spark, root, "documents"), shingle_words=3, least_percent=85)
    return found.select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark passages, with the passages and how many words differ."""
    leaks = decontamination.passages_in("text", _table(spark, root, "benchmark"))
    found = _table(spark, root, "documents").select("doc_id", leaks.alias("passages"))
    return found.select("doc_id", F.explode("passages").alias("p")).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("p.item_id")).alias("item_ids"), F.min("p.edits").alias("least_edits")
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    found = personal_data.find_personal_data(_table(spark, root, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(count(kind) for kind in personal_data.BASE_KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["base"])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_hash_tree(spark: SparkSession, root: str) -> DataFrame:
    """Hash all documents into a tree, tamper with one in seven, and prove each against the root.

    Tampering adds one to ``n_chars``; where that is null, nothing changes.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    leaf = hash_tree.row_digest(*fields)
    fields[3] = fields[3] + 1
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    proved = hash_tree.hash_tree(_table(spark, root, "documents").select(
        F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf.alias("leaf"),
        F.when(tampered, hash_tree.row_digest(*fields)).alias("current"),
    ).withColumn("current", F.coalesce("current", "leaf")))
    return proved.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        F.col("found").alias("folded_root"), (F.col("found") == F.col("root")).alias("verified"),
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Group all embeddings of 64 finite components into 16 clusters of whole-number vectors."""
    points = _table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), centroid_clusters.whole_numbers("embedding", 64, 64).alias("point")
    ).where(F.col("point").isNotNull())
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return centroid_clusters.cluster_vectors(points, first=order, k=16, rounds=3).select(
        F.col("id").alias("vec_id"), F.col("cluster").cast("int").alias("cluster"), "distance",
        "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings, by cosine, of every fiftieth one."""
    vectors = _table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    index = vantage_trees.VantageIndex(vectors, length=64, most=6)
    return index.nearest(F.col("id") % 50 == 0, k=5, factor=4.0).select(
        "query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score"
    )
