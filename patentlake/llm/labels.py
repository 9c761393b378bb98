"""Labelled documents for fitting classifiers: a fixed fifth is held out, the sample is bounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of all documents that no model may learn from; null ids are not in it."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, rows: int, most_bytes: int = 128 << 20
) -> DataFrame:
    """``text, label`` of labelled documents that are not held out, in the order of a hash of their ids.

    The choice is the same on every run and has the classes in their natural shares.  It ends with
    ``rows`` documents or when their texts fill ``most_bytes``, so that the sample fits the driver; texts of any
    length are chosen alike.  Documents without text, id or label are never chosen.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id")
    )
    sizes = documents.where(F.col("text").isNotNull()).select("doc_id", F.octet_length("text").alias("size"))
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label"), F.col("size")]
    first = sizes.join(known, "doc_id").orderBy(*order).limit(rows)
    # At most ``rows`` small rows are summed up in one place.
    filled = F.sum("size").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    chosen = first.withColumn("filled", filled).where(F.col("filled") <= most_bytes).select("doc_id", "label", "size")
    return (
        documents.select("doc_id", "text").withColumn("size", F.octet_length("text"))
        .join(F.broadcast(chosen.distinct()), ["doc_id", "size"])
        .orderBy(F.xxhash64("doc_id"), F.xxhash64("text"), "label").limit(rows).select("text", "label")
    )
