"""Streaming reads of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentlake.sources import storage
from patentlake.sources.tables import table_path


def read_table_stream(
    spark: SparkSession, root: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files of ``<root>/<name>.parquet`` (a folder, or one file) as they appear.

    The schema is taken from the files present at start, so the stream never infers it.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def run_until_caught_up(query) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
