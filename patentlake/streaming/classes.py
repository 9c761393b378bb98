"""Assignee counts per subsection class, maintained while classification rows stream in.

A subsection membership counts once however many classification rows repeat it, so the
stream is first de-duplicated on ``(patent number, subsection)`` - the one piece of
streaming state.  Everything else is static per patent and precomputed once:

    weight(patent_no, asg_id) = rows of the patent in the filed-patent table
                                x links of the patent to the organisation

Each micro-batch of new memberships is joined to the class lookup and the weights, summed
per ``(class_id, class, asg_id)`` and merged into the stored counts as version
``batch_id``, so replaying a batch after a restart rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.functions.ids import normalize_number
from patentlake.operators.merge import VersionedTable
from patentlake.plans.classes import class_lookup
from patentlake.plans.model import PatentTables
from patentlake.runtime import work_dir
from patentlake.streaming.citations import use_rocksdb_state
from patentlake.streaming.sources import read_table_stream, run_until_caught_up

COUNTS_SCHEMA = "class_id bigint, class string, asg_id bigint, cnts bigint"


def membership_weights(tables: PatentTables) -> DataFrame:
    """``patent_no, asg_id, weight`` for filed utility patents with organisation links."""
    filed = tables.patent_utility.groupBy("patent_no", "pid").agg(F.count(F.lit(1)).alias("nu"))
    links = tables.assignee_links.groupBy("pid", "asg_id").agg(F.count(F.lit(1)).alias("na"))
    return filed.join(links, "pid").select(
        "patent_no", "asg_id", (F.col("nu") * F.col("na")).alias("weight")
    )


def merge_class_counts(stored: DataFrame, delta: DataFrame) -> DataFrame:
    keys = ["class_id", "class", "asg_id"]
    d = delta.groupBy(*keys).agg(F.sum("cnts").alias("_pl_new"))
    return stored.withColumnRenamed("cnts", "_pl_old").join(d, keys, "full_outer").select(
        *keys,
        (F.coalesce("_pl_old", F.lit(0)) + F.coalesce("_pl_new", F.lit(0))).cast("long").alias("cnts"),
    )


def start_class_assignee_counts(
    spark: SparkSession,
    classification: DataFrame,
    tables: PatentTables,
    store_path: str,
    checkpoint: str,
):
    """Start keeping ``<store_path>`` equal to the subsection assignee counts."""
    use_rocksdb_state(spark)
    store = VersionedTable(spark, store_path)
    empty = spark.createDataFrame([], COUNTS_SCHEMA)
    lookup = class_lookup(tables.sources["cpc_lookup"], 3)
    weights = membership_weights(tables)
    memberships = classification.select(
        normalize_number("patent_id").alias("patent_no"), F.col("subsection_id").alias("class")
    ).dropDuplicates(["patent_no", "class"])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        delta = (
            batch.join(lookup, "class")
            .join(weights, "patent_no")
            .groupBy("class_id", "class", "asg_id")
            .agg(F.sum("weight").cast("long").alias("cnts"))
        )
        store.apply(batch_id, lambda base: merge_class_counts(base, delta), empty)

    return (
        memberships.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_class_assignee_counts(spark: SparkSession, store_path: str, tables: PatentTables) -> DataFrame:
    stored = VersionedTable(spark, store_path).read()
    if stored is None:
        stored = spark.createDataFrame([], COUNTS_SCHEMA)
    return stored.join(tables.clean_assignee.select("asg_id", "assignee"), "asg_id").select(
        "class_id", "class", "asg_id", "assignee", "cnts"
    )


def streaming_class_assignee_counts(spark: SparkSession, root: str) -> DataFrame:
    """Subsection-class assignee counts kept current over streamed classification rows."""
    tables = PatentTables.at(spark, root)
    folder = work_dir(spark, "stream-class-assignee-counts")
    query = start_class_assignee_counts(
        spark, read_table_stream(spark, root, "cpc_current"), tables, f"{folder}/counts",
        f"{folder}/checkpoint",
    )
    run_until_caught_up(query)
    return read_class_assignee_counts(spark, f"{folder}/counts", tables)
