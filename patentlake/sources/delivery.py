"""A delivery of bulk patent tables as it arrives, staged as source tables.

Eleven tables come as ``<name>.tsv.zip`` with a member ``<name>.tsv``; disambiguated locations are
named ``location`` there.  The class lookups come as plain files ``cpc3_id.tsv`` and
``cpc4_id.tsv`` with columns ``id`` and ``class``.  Only columns that the outputs are made of have to be
there, in any order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.sources import storage
from patentlake.sources.archives import archive_path, ingest_archives
from patentlake.sources.tables import SOURCE_TABLES, USED_COLUMNS, table_path, typed
from patentlake.sources.tsv import read_tsv

DELIVERED_NAMES = {"geo_location": "location"}
LOOKUP_FILES = {3: "cpc3_id.tsv", 4: "cpc4_id.tsv"}
ARCHIVED_TABLES = [name for name in SOURCE_TABLES if name != "cpc_lookup"]


def delivery_files(delivery_root: str) -> list[str]:
    archives = [archive_path(delivery_root, DELIVERED_NAMES.get(name, name)) for name in ARCHIVED_TABLES]
    return archives + [f"{delivery_root.rstrip('/')}/{name}" for name in LOOKUP_FILES.values()]


def read_class_lookup(spark: SparkSession, delivery_root: str) -> DataFrame:
    """Both plain lookups as one table ``id, class, level``; errors name what is missing."""
    levels = []
    for level, name in LOOKUP_FILES.items():
        path = f"{delivery_root.rstrip('/')}/{name}"
        if not storage.exists(spark, path):
            raise FileNotFoundError(f"class lookup {path} not found")
        rows = read_tsv(spark, path)
        missing = [c for c in ("id", "class") if c not in rows.columns]
        if missing:
            raise ValueError(f"class lookup {path} lacks required column(s): {', '.join(missing)}")
        levels.append(rows.select("id", "class", F.lit(level).alias("level")))
    return typed("cpc_lookup", reduce(DataFrame.unionByName, levels))


def stage_delivery(spark: SparkSession, delivery_root: str, stage_root: str) -> None:
    """Stage a delivery as source tables ``<stage_root>/<name>.parquet``."""
    lookup = read_class_lookup(spark, delivery_root)
    ingest_archives(spark, delivery_root, stage_root, ARCHIVED_TABLES, USED_COLUMNS, DELIVERED_NAMES)
    lookup.write.parquet(table_path(stage_root, "cpc_lookup"))
