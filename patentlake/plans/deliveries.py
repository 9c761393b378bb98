"""Builds from a delivery as it arrives, and updates of written outputs by a newer one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from patentlake.plans.build import BuildRun, output_path, source_delivery, write_record
from patentlake.plans.entities import utility_patents
from patentlake.plans.model import OUTPUT_NAMES, PatentTables
from patentlake.sources import storage
from patentlake.sources.delivery import delivery_files, stage_delivery
from patentlake.sources.tables import ROW, Sources
from patentlake.sources.tsv import read_tsv, write_tsv


def build_from_delivery(
    spark: SparkSession, delivery_root: str, out_root: str, stage_root: str
) -> DataFrame:
    """Stage zipped tables and plain lookups, then write all outputs.

    Returns ``output, rows, filled``: ``filled`` counts the fields that are neither null nor empty.
    A missing file, member or used column raises an error that names it.
    """
    stage_delivery(spark, delivery_root, stage_root)
    run = BuildRun(
        PatentTables(Sources(spark, stage_root)), storage.fingerprint(spark, delivery_files(delivery_root)), out_root
    )
    records = run.build(OUTPUT_NAMES, resume=False)
    return spark.createDataFrame(
        [(n, records[n]["rows"], records[n]["filled"]) for n in OUTPUT_NAMES], "output string, rows long, filled long"
    )


def bag_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that ``new`` has more often than ``old`` or less often: their columns, and ``change``.

    ``change`` is ``added`` or ``removed``, with one row for each copy too many or too few.  Nulls are
    equal.  Copies are counted before the shuffle, and both tables pass through one.
    """
    signed = new.withColumn("__copies", F.lit(1)).unionByName(old.withColumn("__copies", F.lit(-1)))
    changed = signed.groupBy(*new.columns).agg(F.sum("__copies").alias("__copies")).where("__copies != 0")
    change = F.when(F.col("__copies") > 0, "added").otherwise("removed").alias("change")
    copies = F.explode(F.sequence(F.lit(1), F.abs("__copies"))).alias("__copy")
    return changed.select(*new.columns, change, copies).drop("__copy")


def entity_keys(sources: Sources) -> DataFrame:
    """``entity, source_id, key`` of all patents, organisations and inventors that have a key."""
    tables = PatentTables(sources)
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(entity).alias("entity"), F.col(source_id).alias("source_id"), F.col(key).alias("key"))
        for entity, df, source_id, key in (
            ("patent", utility_patents(sources["patent"]), "id", ROW),
            ("assignee", tables.clean_assignee, "asg_str", "asg_id"),
            ("inventor", tables.clean_inventor, "inv_str", "inv_id"),
        )
    ])


def map_keys(earlier: Sources, later: Sources) -> DataFrame:
    """The integer keys of an earlier delivery beside those of a later one.

    ``entity, source_id, old_key, new_key``, null where an entity has no key.  Keys are row positions and
    shift between deliveries; ids of the source rows do not.  Rows that repeat an id are matched in
    key order, so no key occurs twice.
    """
    copy = F.row_number().over(Window.partitionBy("entity", "source_id").orderBy("key"))
    old, new = (entity_keys(sources).withColumn("copy", copy) for sources in (earlier, later))
    return old.withColumnRenamed("key", "old_key").join(
        new.withColumnRenamed("key", "new_key"), ["entity", "source_id", "copy"], "full"
    ).select("entity", "source_id", "old_key", "new_key")


def changes_path(out_root: str, delivery: str, name: str) -> str:
    """Where the changes of an output by a delivery are: ``change=added`` and ``change=removed``."""
    return f"{out_root.rstrip('/')}/_changes/{delivery[:16]}/{name}"


def refresh_outputs(spark: SparkSession, sources_root: str, out_root: str) -> DataFrame:
    """Bring all written outputs up to date with newer sources; return what changed.

    Every output is built anew beside the old one and compared with it as written, row by row, with
    repeated rows counted.  Added and removed rows are written first, then the output is replaced.
    Outputs without changes stay as they are.  An output that was never written counts as empty.

    Returns ``output, rows, added, removed``.  Outputs that are up to date when the refresh begins
    have no changes, so a second refresh reports none; one that finishes a stopped refresh reports
    its own.  The written changes of both are whole.
    """
    delivery = source_delivery(spark, sources_root)
    run = BuildRun(PatentTables(Sources(spark, sources_root)), delivery, out_root)

    def publish(name: str, record: dict) -> dict:
        target, observed = output_path(run.out, name), Observation()
        new = read_tsv(spark, run.staged(name))
        old = read_tsv(spark, target) if storage.exists(spark, target) else new.limit(0)
        if sorted(old.columns) != sorted(new.columns):
            raise ValueError(f"the written output {target} has other columns: {', '.join(old.columns)}")
        counts = [F.count_if(F.col("change") == kind).alias(kind) for kind in ("added", "removed")]
        changes = changes_path(run.out, delivery, name)
        if storage.exists(spark, changes):  # of a refresh that stopped before it replaced the output
            storage.move(spark, changes, f"{run.out}/_replaced/{run.run}/_changes/{name}")
        changed = bag_difference(old, new).observe(observed, *counts)
        write_tsv(changed, changes, mode="error", partition_by=["change"])
        found = record | {kind: int(observed.get[kind]) for kind in ("added", "removed")}
        if found["added"] or found["removed"] or not storage.exists(spark, target):
            run.publish(name, run.staged(name))
        else:
            write_record(spark, target, delivery, record)
            storage.remove_own(spark, run.staged(name))
        return found

    def stopped_between_moves(name: str) -> bool:
        # The old version is moved away only after the changes are whole.
        return not storage.exists(spark, output_path(run.out, name)) and storage.is_complete(
            spark, changes_path(run.out, delivery, name)
        )

    records = run.build(OUTPUT_NAMES, True, publish=publish, may_publish_staged=stopped_between_moves)
    return spark.createDataFrame(
        [(n, r["rows"], r.get("added", 0), r.get("removed", 0)) for n in OUTPUT_NAMES for r in [records[n]]],
        "output string, rows long, added long, removed long",
    )
