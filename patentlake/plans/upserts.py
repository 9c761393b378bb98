"""Incremental maintenance of stored tables: merge a new delivery instead of rebuilding.

Stored tables are :class:`~patentlake.operators.merge.VersionedTable` folders.  Each merge
reads the latest committed version, merges the delivery by key and commits the next
version, so a failed merge leaves the previous version as the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentlake.operators.merge import VersionedTable, merge_counts, upsert_rows
from patentlake.plans.entities import build_patent_utility_temp
from patentlake.streaming.citations import COUNTS_SCHEMA, batch_citation_counts

PATENT_SNAPSHOT_SCHEMA = "pid bigint, patent_no string, grant_date string, title string"


def _next_version(store: VersionedTable) -> int:
    latest = store.latest_version()
    return 0 if latest is None else latest + 1


def upsert_citation_counts_into(
    spark: SparkSession, store_path: str, new_citation_rows: DataFrame
) -> DataFrame:
    """Add the forward citations of ``new_citation_rows`` to the stored counts.

    Existing counts grow by the new rows citing them; newly cited patents are inserted.
    Returns the new stored table.
    """
    store = VersionedTable(spark, store_path)
    version = _next_version(store)
    delta = batch_citation_counts(new_citation_rows)
    store.apply(
        version,
        lambda base: merge_counts(base, delta, "patent_no", "counts"),
        spark.createDataFrame([], COUNTS_SCHEMA),
    )
    return store.read(version)


def upsert_patent_snapshot_into(
    spark: SparkSession, store_path: str, delivered_patents: DataFrame
) -> DataFrame:
    """Merge a patent delivery (with ``_row`` positions) into the stored utility patents.

    Matched patent numbers take the delivered grant date and title; new utility patents
    are inserted; nothing is deleted.  Returns the new stored table.
    """
    store = VersionedTable(spark, store_path)
    version = _next_version(store)
    updates = build_patent_utility_temp(delivered_patents)
    store.apply(
        version,
        lambda base: upsert_rows(base, updates, "patent_no", ["grant_date", "title"]),
        spark.createDataFrame([], PATENT_SNAPSHOT_SCHEMA),
    )
    return store.read(version)
