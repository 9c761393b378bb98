"""Streaming citation jobs: running forward-citation counts and de-duplicated rows.

Counts need no streaming state store: each micro-batch is counted on its own and merged
into the stored counts as version ``batch_id`` (see :mod:`patentlake.operators.merge`), so
a replayed batch rewrites the same version and nothing is lost or counted twice across a
restart.  De-duplication keeps the uuids seen so far in the state store, because a copy
may arrive arbitrarily late; the file sink appends each new uuid exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.operators.merge import VersionedTable, merge_counts
from patentlake.plans.entities import kept_citations
from patentlake.runtime import work_dir
from patentlake.streaming.sources import read_table_stream, run_until_caught_up

COUNTS_SCHEMA = "patent_no string, counts bigint"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def batch_citation_counts(rows: DataFrame) -> DataFrame:
    """``patent_no, counts`` of one batch of raw citation rows."""
    return kept_citations(rows).groupBy(F.col("cited").alias("patent_no")).agg(
        F.count(F.lit(1)).alias("counts")
    )


def start_citation_counts(
    spark: SparkSession, citations: DataFrame, store_path: str, checkpoint: str
):
    """Start keeping ``<store_path>`` equal to the forward citation counts of the stream."""
    store = VersionedTable(spark, store_path)
    empty = spark.createDataFrame([], COUNTS_SCHEMA)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        delta = batch_citation_counts(batch)
        store.apply(batch_id, lambda base: merge_counts(base, delta, "patent_no", "counts"), empty)

    return (
        citations.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_counts(spark: SparkSession, store_path: str) -> DataFrame:
    stored = VersionedTable(spark, store_path).read()
    return stored if stored is not None else spark.createDataFrame([], COUNTS_SCHEMA)


def streaming_citation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Forward citation counts kept current over the citation table read as a stream."""
    folder = work_dir(spark, "stream-citation-counts")
    query = start_citation_counts(
        spark, read_table_stream(spark, root, "uspatentcitation"), f"{folder}/counts",
        f"{folder}/checkpoint",
    )
    run_until_caught_up(query)
    return read_counts(spark, f"{folder}/counts")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start_citation_dedup(spark: SparkSession, citations: DataFrame, out_path: str, checkpoint: str):
    """Append each new citation uuid once to the Parquet folder ``out_path``."""
    use_rocksdb_state(spark)
    return (
        citations.dropDuplicates(["uuid"])
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )


def streaming_citation_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Citation rows with re-sent copies removed: one row per uuid."""
    folder = work_dir(spark, "stream-citation-dedup")
    query = start_citation_dedup(
        spark, read_table_stream(spark, root, "uspatentcitation"), f"{folder}/rows",
        f"{folder}/checkpoint",
    )
    run_until_caught_up(query)
    return spark.read.parquet(f"{folder}/rows")


# Reference SQL: copies with the same uuid are identical, so one row per uuid is DISTINCT.
CITATION_ROWS_ONCE_SQL = "SELECT DISTINCT * FROM uspatentcitation"
