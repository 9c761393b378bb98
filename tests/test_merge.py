"""Merges into stored tables and their versioned, idempotent commits."""

from __future__ import annotations

import tempfile

from patentlake.operators.merge import VersionedTable, merge_counts, upsert_rows
from tests.conftest import rows_of


def test_merge_counts_adds_and_inserts(spark):
    stored = spark.createDataFrame([("a", 2), ("b", 1)], "k string, n bigint")
    delta = spark.createDataFrame([("b", 3), ("c", 1), ("c", 1)], "k string, n bigint")
    assert rows_of(merge_counts(stored, delta, "k", "n")) == [("a", 2), ("b", 4), ("c", 2)]


def test_upsert_updates_matched_inserts_new_and_deletes_nothing(spark):
    stored = spark.createDataFrame(
        [(1, "p1", "2001", None), (2, "p2", "2002", "old")], "pid long, no string, d string, t string"
    )
    updates = spark.createDataFrame(
        [(1, "p1", "2001", "new"), (3, "p3", "2003", None)], "pid long, no string, d string, t string"
    )
    got = rows_of(upsert_rows(stored, updates, "no", ["d", "t"]).select("pid", "no", "d", "t"))
    assert got == [(1, "p1", "2001", "new"), (2, "p2", "2002", "old"), (3, "p3", "2003", None)]


def test_replaying_a_version_does_not_apply_it_twice(spark):
    store = VersionedTable(spark, tempfile.mkdtemp(prefix="store-") + "/t")
    empty = spark.createDataFrame([], "k string, n bigint")
    delta = spark.createDataFrame([("a", 1)], "k string, n bigint")
    for version in (0, 1, 1):
        store.apply(version, lambda base: merge_counts(base, delta, "k", "n"), empty)
    assert store.versions() == [0, 1]
    assert rows_of(store.read()) == [("a", 2)]
