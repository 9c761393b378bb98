"""Source reading: row positions across files, required columns, typed staging."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patentlake.sources.tables import read_table, with_row_position


def test_row_positions_follow_file_name_order_then_row_order(spark):
    folder = tempfile.mkdtemp(prefix="positions-")
    # Written out of name order on purpose.
    parts = [["c0", "c1", "c2"], ["a0", "a1", "a2", "a3", "a4"], [], ["b0"]]
    names = ["part-00002", "part-00000", "part-00003", "part-00001"]
    path = os.path.join(folder, "inventor.parquet")
    os.makedirs(path)
    for file_name, ids in zip(names, parts):
        table = pa.table({"id": pa.array(ids, pa.string()), "name_first": pa.array(ids, pa.string()),
                          "name_last": pa.array(ids, pa.string())})
        pq.write_table(table, os.path.join(path, f"{file_name}.parquet"), row_group_size=2)
    got = {r.id: r._row for r in read_table(spark, folder, "inventor").collect()}
    expected_order = ["a0", "a1", "a2", "a3", "a4", "b0", "c0", "c1", "c2"]
    assert got == {v: i for i, v in enumerate(expected_order)}


def test_single_file_positions_match_row_order(spark, sf01):
    df = with_row_position(spark.read.parquet(f"{sf01}/patent.parquet"))
    rows = df.select("_row", "id").collect()
    ids = pq.read_table(f"{sf01}/patent.parquet", columns=["id"]).column("id").to_pylist()
    assert sorted((r._row, r.id) for r in rows) == list(enumerate(ids))


def test_missing_required_column_is_named(spark):
    folder = tempfile.mkdtemp(prefix="sources-")
    pq.write_table(pa.table({"id": ["x"]}), os.path.join(folder, "inventor.parquet"))
    with pytest.raises(ValueError, match="name_last"):
        read_table(spark, folder, "inventor")


def test_text_staged_columns_get_their_types(spark):
    folder = tempfile.mkdtemp(prefix="sources-")
    pq.write_table(
        pa.table({"id": ["1", "2"], "level": ["3", "x"], "class": ["A01", "A01B"], "title": ["t", "u"]}),
        os.path.join(folder, "cpc_lookup.parquet"),
    )
    df = read_table(spark, folder, "cpc_lookup")
    assert dict(df.dtypes)["id"] == "bigint" and dict(df.dtypes)["level"] == "int"
    assert sorted((r.id, r.level) for r in df.collect()) == [(1, 3), (2, None)]


def test_whole_numbers_may_be_written_float_style(spark):
    from patentlake.sources.tables import typed

    df = spark.createDataFrame([("0.0",), ("3",), ("0.5",), ("x",), (None,)], "sequence string")
    assert [r.sequence for r in typed("rawinventor", df).collect()] == [0, 3, None, None, None]
