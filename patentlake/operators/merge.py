"""Merging new rows into stored tables, with idempotent versioned commits.

A stored table is a folder of versions ``v=<n>``; each version is a complete Parquet table
committed by Spark (``_SUCCESS``).  Writing version ``n`` always starts from the latest
committed version *below* ``n``, so replaying the same step - after a failure, or a
streaming micro-batch re-run with the same batch id - rewrites the same result instead of
applying the change twice.  Readers take the highest committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.sources import storage

_PREFIX = "v="


def merge_counts(stored: DataFrame, delta: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``delta`` counts to ``stored`` counts by ``key``; new keys are inserted."""
    s = stored.select(key, F.col(value).alias("_pl_old"))
    d = delta.groupBy(key).agg(F.sum(value).alias("_pl_new"))
    return s.join(d, key, "full_outer").select(
        key,
        (F.coalesce("_pl_old", F.lit(0)) + F.coalesce("_pl_new", F.lit(0))).cast("long").alias(value),
    )


def upsert_rows(stored: DataFrame, updates: DataFrame, key: str, update_columns: list[str]) -> DataFrame:
    """Matched rows take ``update_columns`` from ``updates``; unmatched updates are inserted.

    No stored row is deleted; other columns of matched rows keep their stored values.
    """
    columns = stored.columns
    incoming = updates.select(
        key,
        *[F.col(c).alias(f"_pl_u_{c}") for c in columns if c != key],
        F.lit(True).alias("_pl_in_updates"),
    )
    flagged = stored.withColumn("_pl_in_store", F.lit(True)).join(incoming, key, "full_outer")
    in_updates = F.coalesce(F.col("_pl_in_updates"), F.lit(False))
    in_store = F.coalesce(F.col("_pl_in_store"), F.lit(False))
    out = []
    for c in columns:
        if c == key:
            out.append(F.col(key))
        elif c in update_columns:
            out.append(F.when(in_updates, F.col(f"_pl_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(in_store, F.col(c)).otherwise(F.col(f"_pl_u_{c}")).alias(c))
    return flagged.select(*out)


class VersionedTable:
    """A stored table kept as committed versions under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:012d}"

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        found = []
        for name in storage.list_names(self.spark, self.path):
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                version = int(name[len(_PREFIX):])
                if storage.is_complete(self.spark, self.version_path(version)):
                    found.append(version)
        return sorted(found)

    def latest_version(self, below: int | None = None) -> int | None:
        candidates = [v for v in self.versions() if below is None or v < below]
        return candidates[-1] if candidates else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))

    def commit(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.version_path(version))

    def apply(self, version: int, change, empty: DataFrame) -> None:
        """Commit ``change(base)`` as ``version``, ``base`` = latest version below it."""
        base_version = self.latest_version(below=version)
        base = empty if base_version is None else self.read(base_version)
        self.commit(change(base), version)
