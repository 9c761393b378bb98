"""Moving tables in and out of text: the TSV round trip and staging from archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.runtime import work_dir
from patentlake.sources.archives import ingest_archives
from patentlake.sources.tables import SOURCE_COLUMNS, Sources
from patentlake.sources.tsv import read_tsv, write_tsv


def round_trip(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` in the output dialect under ``folder`` and read it back by header name."""
    write_tsv(df, folder)
    back = read_tsv(spark, folder)
    return back.select(*df.columns)


def tsv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The patent table written as TSV and read back; every value returns as text."""
    patent = spark.read.parquet(f"{root.rstrip('/')}/patent.parquet").select(
        *SOURCE_COLUMNS["patent"]
    )
    return round_trip(spark, patent, work_dir(spark, "tsv-round-trip"))


def stage_from_archives(spark: SparkSession, archive_root: str, stage_root: str) -> Sources:
    """Sources staged from ``<archive_root>/<name>.tsv.zip`` archives, ready for a build."""
    return Sources(spark, frames=ingest_archives(spark, archive_root, stage_root))


def staged_patent(staged: dict[str, DataFrame]) -> DataFrame:
    """The staged patent source in its published column order."""
    return staged["patent"].select("_row", *(F.col(c).cast("string") for c in SOURCE_COLUMNS["patent"]))


# ----- reference SQL ------------------------------------------------------------------------


def _text(column: str) -> str:
    return f"CASE WHEN CAST({column} AS VARCHAR) = '' THEN NULL ELSE CAST({column} AS VARCHAR) END"


TSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    f"{_text(c)} AS {c}" for c in SOURCE_COLUMNS["patent"]
) + " FROM patent"
