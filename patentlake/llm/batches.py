"""How much text a Python worker gets at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_text_batches(spark: SparkSession, size: str = "2m") -> None:
    """Send batches of at most ``size`` to Python workers, unless the session has its own limit.

    Batches are bounded by rows otherwise, and ten thousand long texts can fill an executor.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, size)
