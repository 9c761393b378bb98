"""Streaming jobs: final results equal the batch jobs, across batch splits and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from patentlake.plans import outputs
from patentlake.plans.model import PatentTables
from patentlake.streaming import citations, classes
from patentlake.streaming.sources import read_table_stream, run_until_caught_up
from tests.conftest import data_dir, rows_of


def _split_copy(spark, root: str, name: str, parts: int) -> str:
    """Copy of ``root``'s table as several files: the last rows first, as late arrivals."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(f"{root}/{name}.parquet")
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    df.repartition(parts, bucket).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_citation_counts_survive_a_restart(spark):
    root = data_dir("odd")
    staged = _split_copy(spark, root, "uspatentcitation", 6)
    parts = sorted(f for f in os.listdir(f"{staged}/uspatentcitation.parquet") if f.endswith(".parquet"))
    src = tempfile.mkdtemp(prefix="stream-live-")
    os.makedirs(f"{src}/uspatentcitation.parquet")

    def arrive(files):
        for f in files:
            shutil.copy(f"{staged}/uspatentcitation.parquet/{f}", f"{src}/uspatentcitation.parquet/{f}")

    work = tempfile.mkdtemp(prefix="stream-")
    store, ckpt = f"{work}/counts", f"{work}/ckpt"
    # The first run sees two files and stops; four more arrive before the restart.
    arrive(parts[:2])
    q = citations.start_citation_counts(
        spark, read_table_stream(spark, src, "uspatentcitation", files_per_batch=1), store, ckpt
    )
    run_until_caught_up(q)
    arrive(parts[2:])
    q = citations.start_citation_counts(
        spark, read_table_stream(spark, src, "uspatentcitation", files_per_batch=2), store, ckpt
    )
    run_until_caught_up(q)
    expected = rows_of(outputs.patn_citation(spark, root))
    assert rows_of(citations.read_counts(spark, store)) == expected


def test_citation_counts_from_the_table(spark):
    root = data_dir("sf0.01")
    got = citations.streaming_citation_counts(spark, root)
    assert rows_of(got) == rows_of(outputs.patn_citation(spark, root))


def test_dedup_keeps_one_row_per_uuid(spark):
    root = data_dir("odd")
    src = _split_copy(spark, root, "uspatentcitation", 5)
    work = tempfile.mkdtemp(prefix="stream-")
    q = citations.start_citation_dedup(
        spark, read_table_stream(spark, src, "uspatentcitation", files_per_batch=1),
        f"{work}/rows", f"{work}/ckpt",
    )
    run_until_caught_up(q)
    got = spark.read.parquet(f"{work}/rows")
    expected = spark.read.parquet(f"{root}/uspatentcitation.parquet").distinct()
    assert got.count() == expected.select("uuid").distinct().count()
    assert rows_of(got) == rows_of(expected)


def test_class_assignee_counts_equal_the_batch_counts(spark):
    root = data_dir("odd")
    src = _split_copy(spark, root, "cpc_current", 4)
    tables = PatentTables.at(spark, root)
    work = tempfile.mkdtemp(prefix="stream-")
    q = classes.start_class_assignee_counts(
        spark, read_table_stream(spark, src, "cpc_current", files_per_batch=1), tables,
        f"{work}/counts", f"{work}/ckpt",
    )
    run_until_caught_up(q)
    got = classes.read_class_assignee_counts(spark, f"{work}/counts", tables)
    assert rows_of(got) == rows_of(outputs.cpc3_assignee_cnts(spark, root))


def test_class_assignee_counts_survive_a_restart(spark):
    root = data_dir("odd")
    staged = _split_copy(spark, root, "cpc_current", 5)
    parts = sorted(f for f in os.listdir(f"{staged}/cpc_current.parquet") if f.endswith(".parquet"))
    src = tempfile.mkdtemp(prefix="stream-live-")
    os.makedirs(f"{src}/cpc_current.parquet")

    def arrive(files):
        for f in files:
            shutil.copy(f"{staged}/cpc_current.parquet/{f}", f"{src}/cpc_current.parquet/{f}")

    tables = PatentTables.at(spark, root)
    work = tempfile.mkdtemp(prefix="stream-")
    store, ckpt = f"{work}/counts", f"{work}/ckpt"
    # Two files first, then the rest after a stop; a repeated membership can span both runs.
    arrive(parts[:2])
    q = classes.start_class_assignee_counts(
        spark, read_table_stream(spark, src, "cpc_current", files_per_batch=1), tables, store, ckpt
    )
    run_until_caught_up(q)
    arrive(parts[2:])
    q = classes.start_class_assignee_counts(
        spark, read_table_stream(spark, src, "cpc_current", files_per_batch=2), tables, store, ckpt
    )
    run_until_caught_up(q)
    got = classes.read_class_assignee_counts(spark, store, tables)
    assert rows_of(got) == rows_of(outputs.cpc3_assignee_cnts(spark, root))
