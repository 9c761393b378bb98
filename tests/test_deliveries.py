"""Builds from delivered files, and updates of written outputs."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from patentlake.plans import deliveries
from patentlake.plans.build import BuildRun, build_outputs, output_path, source_delivery
from patentlake.plans.model import OUTPUT_NAMES, PatentTables, shared_tables
from patentlake.sources.delivery import ARCHIVED_TABLES, DELIVERED_NAMES, stage_delivery
from patentlake.sources.tables import ROW, USED_COLUMNS, Sources, renumbered
from patentlake.sources.tsv import read_tsv
from tests.conftest import data_dir
from tests.test_golden import GOLDEN


def _deliver(leave_out=("", "")) -> str:
    """The hand-made dataset as delivered files, with only the used columns."""
    folder = tempfile.mkdtemp(prefix="delivery-")
    for name in ARCHIVED_TABLES:
        known, rows = GOLDEN[name]
        columns = [c for c in USED_COLUMNS[name][::-1] if (name, c) != leave_out]
        lines = ["\t".join(columns)]
        for row in rows:
            values = [row[known.index(c)] if c in known else None for c in columns]
            lines.append("\t".join("" if v is None else f"{v}.0" if isinstance(v, int) else v for v in values))
        delivered = DELIVERED_NAMES.get(name, name)
        with zipfile.ZipFile(os.path.join(folder, f"{delivered}.tsv.zip"), "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr(f"{delivered}.tsv", "\n".join(lines) + "\n")
    for level in (3, 4):
        with open(os.path.join(folder, f"cpc{level}_id.tsv"), "w", encoding="utf-8") as out:
            rows = [f"{code}\tx\t{key}\n" for key, lv, code in GOLDEN["cpc_lookup"][1] if lv == level]
            out.write("class\textra\tid\n" + "".join(rows))
    return folder


def test_build_from_a_delivery(spark):
    folder = _deliver()
    built = deliveries.build_from_delivery(spark, folder, folder + "/out", folder + "/stage").collect()
    found = {r.output: (r.rows, r.filled) for r in built}
    assert list(found) == OUTPUT_NAMES
    # 100, 300 (no title), 600: six columns each, one null title.
    assert found["patent_utility"] == (3, 17)
    assert found["cpc3_assignee_cnts"] == (1, 5) and found["cpc4_assignee_cnts"] == (2, 10)
    tables = PatentTables(Sources(spark, folder + "/stage"))
    assert sorted(tuple(r) for r in tables.output("patent_assignee").select("pid", "asg_id").collect()) == [
        (0, 1), (2, 1), (4, 2), (5, 2)]


def test_missing_parts_of_a_delivery_are_named(spark):
    with pytest.raises(ValueError, match="citation_id"):
        stage_delivery(spark, _deliver(("uspatentcitation", "citation_id")), tempfile.mkdtemp())
    for name in ("location.tsv.zip", "cpc4_id.tsv"):
        folder = _deliver()
        os.rename(os.path.join(folder, name), os.path.join(folder, "elsewhere"))
        with pytest.raises(FileNotFoundError, match=name):
            stage_delivery(spark, folder, tempfile.mkdtemp())


def test_bag_difference_counts_copies_and_matches_nulls(spark):
    schema = "a string, b long"
    old = spark.createDataFrame([("x", 1), ("x", 1), ("x", 1), (None, None), ("gone", 2)], schema)
    new = spark.createDataFrame([("x", 1), (None, None), (None, None), ("new", None)], schema)
    assert sorted(tuple(r) for r in deliveries.bag_difference(old, new).collect() if r.a) == [
        ("gone", 2, "removed"), ("new", None, "added"), ("x", 1, "removed"), ("x", 1, "removed")]
    assert [tuple(r) for r in deliveries.bag_difference(old, new).where("a is null").collect()] == [(None, None, "added")]
    assert deliveries.bag_difference(new, new).count() == 0


def test_refresh_brings_outputs_up_to_date_and_keeps_the_changes(spark):
    out, old_root, new_root = tempfile.mkdtemp(prefix="refresh-"), data_dir("odd"), data_dir("sf0.001")
    before = {r.output: r.rows for r in build_outputs(spark, old_root, out).collect()}

    # A refresh that stopped after it had moved an old output away.
    delivery = source_delivery(spark, new_root)
    run = BuildRun(PatentTables(Sources(spark, new_root)), delivery, out)
    record = run.write("inventor")
    staged, target = read_tsv(spark, run.staged("inventor")), output_path(out, "inventor")
    deliveries.write_tsv(
        deliveries.bag_difference(read_tsv(spark, target), staged), deliveries.changes_path(out, delivery, "inventor"),
        partition_by=["change"],
    )
    os.rename(target, os.path.join(out, "moved"))

    report = {r.output: r for r in deliveries.refresh_outputs(spark, new_root, out).collect()}
    fresh = tempfile.mkdtemp(prefix="fresh-")
    expected = {r.output: r.rows for r in build_outputs(spark, new_root, fresh).collect()}
    assert {n: r.rows for n, r in report.items()} == expected
    assert report["inventor"].rows == record["rows"]
    for name, r in report.items():
        assert name == "inventor" or r.rows == before[name] + r.added - r.removed, name
    for name in OUTPUT_NAMES:
        written = read_tsv(spark, output_path(out, name))
        assert deliveries.bag_difference(read_tsv(spark, output_path(fresh, name)), written).count() == 0, name
    for name in ("assignee", "cpc3_country_cnts_top5"):
        changes = read_tsv(spark, deliveries.changes_path(out, delivery, name))
        assert changes.where("change = 'added'").count() == report[name].added
        assert changes.where("change = 'removed'").count() == report[name].removed
    again = deliveries.refresh_outputs(spark, new_root, out).collect()
    assert all((r.rows, r.added, r.removed) == (expected[r.output], 0, 0) for r in again)


def test_shared_tables_are_those_that_requested_outputs_read():
    assert shared_tables(["patent_assignee"]) == []
    assert shared_tables(["patent_utility", "patent_assignee"]) == []
    assert shared_tables(["patent_cpc3", "patent_cpc4"]) == [["patent_cpc"]]
    layers = shared_tables(OUTPUT_NAMES)
    flat = [name for layer in layers for name in layer]
    assert len(flat) == len(set(flat)) and {"patent_cpc", "patn_citation", "class_patents3"} <= set(flat)
    assert flat.index("patent_utility") < flat.index("patent_cpc") < flat.index("class_patents4")


def test_rows_per_patent_are_counted_once_for_all_class_counts():
    shared = {name for layer in shared_tables(OUTPUT_NAMES) for name in layer}
    assert {"class_members3", "class_members4", "assignee_rows", "inventor_rows", "country_rows"} <= shared


def test_kept_rows_are_numbered_in_their_order(spark):
    kept = spark.range(0, 1000, 3).select((F.col("id") * 7).alias(ROW)).repartition(5)
    found = renumbered(kept.withColumn("was", F.col(ROW)), block_rows=100).collect()
    assert sorted((r[ROW], r.was) for r in found) == [(k, 21 * k) for k in range(334)]
    assert renumbered(kept.limit(0)).count() == 0


def test_keys_of_two_deliveries_are_matched_by_source_id(spark):
    def delivery(patents, assignees, inventors):
        return Sources(spark, frames={
            "patent": spark.createDataFrame(patents, "_row long, id string, type string"),
            "assignee": spark.createDataFrame(assignees, "_row long, id string, organization string"),
            "inventor": spark.createDataFrame(inventors, "_row long, id string, name_first string, name_last string"),
        })

    old = delivery([(0, "p", "utility"), (1, "D1", "design"), (2, "q", "utility")], [(0, "a", "Acme"), (1, "b", None)],
                   [(0, "i", "", ""), (1, "i", "", "")])
    new = delivery([(0, "q", "utility"), (1, "r", "utility")], [(0, "b", "Bolt"), (1, "a", "Acme")], [(0, "i", "", "")])
    found = {tuple(r) for r in deliveries.map_keys(old, new).collect()}
    assert found == {
        ("patent", "p", 0, None), ("patent", "q", 2, 0), ("patent", "r", None, 1), ("assignee", "a", 0, 1),
        ("assignee", "b", None, 0), ("inventor", "i", 0, 0), ("inventor", "i", 1, None)}
