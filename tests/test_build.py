"""The whole build: written outputs, manifests, selection and resumption."""

from __future__ import annotations

import os
import tempfile

import pytest

from patentlake.plans.build import build_outputs, output_path
from patentlake.plans.model import OUTPUT_NAMES, TOP5_SORT, PatentTables
from patentlake.sources.tsv import read_tsv
from tests.conftest import data_dir


def _fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="patentlake-build-")


@pytest.fixture(scope="module")
def full_build(spark):
    root = data_dir("sf0.001")
    out = _fresh_dir()
    manifest = {r.output: r.rows for r in build_outputs(spark, root, out).collect()}
    return root, out, manifest


def test_build_all_writes_every_output_with_its_row_count(spark, full_build):
    root, out, manifest = full_build
    assert sorted(manifest) == sorted(OUTPUT_NAMES)
    tables = PatentTables.at(spark, root)
    for name in OUTPUT_NAMES:
        assert os.path.exists(os.path.join(out, name, "_SUCCESS")), name
        assert manifest[name] == tables.output(name).count(), name


def test_written_text_reads_back_to_the_same_rows(spark, full_build):
    root, out, _ = full_build
    tables = PatentTables.at(spark, root)
    for name in ["patent_abstract", "patent_utility", "cpc3_inventor_cnts_top5"]:
        expected = tables.output(name)
        as_text = expected.selectExpr(
            *[f"CASE WHEN CAST(`{c}` AS STRING) = '' THEN NULL ELSE CAST(`{c}` AS STRING) END AS `{c}`"
              for c in expected.columns]
        )
        back = read_tsv(spark, output_path(out, name))
        assert back.columns == expected.columns
        assert back.exceptAll(as_text).count() == 0
        assert as_text.exceptAll(back).count() == 0


def test_top5_files_are_sorted_by_their_ranking_column(spark, full_build):
    _, out, _ = full_build
    name = "cpc4_patent_info_citation_top5"
    rows = read_tsv(spark, output_path(out, name)).collect()
    key = TOP5_SORT[name]
    values = [int(r[key]) for r in rows]
    assert values == sorted(values, reverse=True)


def test_unknown_output_name_raises_and_writes_nothing(spark):
    out = _fresh_dir()
    with pytest.raises(ValueError, match="no_such_output"):
        build_outputs(spark, data_dir("sf0.001"), out, ["patent_utility", "no_such_output"])
    assert os.listdir(out) == []


def test_selected_outputs_write_only_those(spark, full_build):
    root, _, manifest = full_build
    out = _fresh_dir()
    names = ["patent_utility", "cpc3_assignee_cnts_top5", "inventor_lastknown_location",
             "patent_utility"]
    got = {r.output: r.rows for r in build_outputs(spark, root, out, names).collect()}
    assert got == {n: manifest[n] for n in names}
    assert sorted(d for d in os.listdir(out) if not d.startswith("_")) == sorted(set(names))


def test_resume_finishes_a_stopped_build(spark, full_build):
    root, _, manifest = full_build
    out = _fresh_dir()
    # A build that stopped: two outputs complete, one folder holding a partial write.
    build_outputs(spark, root, out, ["patent_utility", "cpc3_country_cnts"])
    partial = os.path.join(out, "cpc4_assignee_cnts")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.csv"), "w") as fh:
        fh.write("class_id\tclass\n1\tA01B\n")
    done_before = os.path.getmtime(os.path.join(out, "patent_utility", "_SUCCESS"))
    got = {r.output: r.rows for r in build_outputs(spark, root, out, resume=True).collect()}
    assert got == manifest
    assert os.path.getmtime(os.path.join(out, "patent_utility", "_SUCCESS")) == done_before
    assert not os.path.exists(os.path.join(partial, "part-00000.csv"))
    again = {r.output: r.rows for r in build_outputs(spark, root, out, resume=True).collect()}
    assert again == manifest


def test_resume_rebuilds_outputs_of_an_older_delivery(spark):
    out, names = _fresh_dir(), ["application", "patent_abstract"]
    build_outputs(spark, data_dir("sf0.001"), out, names)
    got = build_outputs(spark, data_dir("odd"), out, names, resume=True).collect()
    assert got == build_outputs(spark, data_dir("odd"), _fresh_dir(), names).collect()


def test_quarantine_holds_the_dropped_links(spark):
    from patentlake.plans.quality import build_dangling_link_report

    root = data_dir("odd")
    out = _fresh_dir()
    build_outputs(spark, root, out, ["patent_assignee", "patent_inventor"], quarantine=True)
    written = read_tsv(spark, os.path.join(out, "_quarantine", "dangling_links"))
    expected = build_dangling_link_report(PatentTables.at(spark, root))
    assert written.columns == expected.columns
    assert written.count() == expected.count() > 0
    assert written.exceptAll(expected).count() == 0
