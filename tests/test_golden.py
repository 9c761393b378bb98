"""A small hand-made patent dataset through the whole build, with known results."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patentlake.plans.model import PatentTables
from patentlake.sources.tables import SOURCE_COLUMNS

# Hand-made rows (not real patents), one list per source, in the columns named per table.
GOLDEN = {
    "patent": (["number", "type", "date", "abstract", "title"], [
        ("100", "utility", "2001-01-02", "x", "Alpha"),
        ("D200", "design", "2001-02-06", "x", "Shape"),
        ("300", "utility", "2003-03-04", "x", None),
        ("RE400", "reissue", "2004-04-06", "x", "Again"),
        ("500", "utility", "2005-05-03", "x", "Unfiled"),
        ("600", "utility", "2002-06-04", "x", "Beta"),
    ]),
    "application": (["patent_id", "date"], [
        ("100", "1999-01-01"), ("D200", "2000-01-01"), ("300", "2000-05-00"), ("600", "2000-06-01"),
    ]),
    "assignee": (["id", "organization"], [("a0", None), ("a1", "Acme"), ("a2", "Bolt")]),
    "patent_assignee": (["patent_id", "assignee_id"], [
        ("100", "a1"), ("300", "a1"), ("300", "a0"), ("500", "a2"), ("600", "a2"), ("D200", "a1"),
    ]),
    "inventor": (["id", "name_first", "name_last"], [
        ("i0", "Ann", "Lee"), ("i1", "Bo", "Wu"), ("i2", "Cy", "Ray"),
    ]),
    "patent_inventor": (["patent_id", "inventor_id", "location_id"], [
        ("100", "i0", "l1"), ("300", "i0", None), ("600", "i1", "l1"), ("100", "i1", "l2"),
        ("500", "i2", "l1"),
    ]),
    "geo_location": (["id", "city", "state", "country"], [
        ("l1", "Austin", "TX", "US"), ("l2", "Kyoto", None, "JP"),
    ]),
    "rawlocation": (["id", "city", "state", "country", "location_id"], [
        ("r1", "Austin", "TX", "US", "l1"), ("r2", "Nowhere", None, None, None),
    ]),
    "rawinventor": (["patent_id", "inventor_id", "rawlocation_id", "sequence"], [
        ("100", "i0", "r1", 0), ("100", "i1", "r2", 1), ("300", "i0", "r2", 0), ("600", "i1", "r9", 0),
    ]),
    "uspatentcitation": (["patent_id", "citation_id"], [
        ("300", "100"), ("300", "100"), ("RE400", "100"), ("D200", "100"), ("600", "D200"),
        ("500", "600"),
    ]),
    "cpc_current": (["patent_id", "subsection_id", "group_id"], [
        ("100", "A01", "A01B"), ("100", "A01", "A01B"), ("100", "A01", "A01C"),
        ("300", "A01", "A01B"), ("500", "A01", "A01B"), ("600", "Z99", "Z99Z"),
    ]),
    "cpc_lookup": (["id", "level", "class"], [(1, 3, "A01"), (11, 4, "A01B"), (12, 4, "A01C")]),
}

TYPES = {"sequence": pa.int64(), "num_claims": pa.int64(), "id": pa.string(), "level": pa.int32(),
         "latitude": pa.float64(), "longitude": pa.float64()}


def _write(folder: str, name: str, columns: list[str], rows: list[tuple]) -> None:
    data = {}
    for column in SOURCE_COLUMNS[name]:
        kind = TYPES.get(column, pa.string())
        if name == "cpc_lookup" and column == "id":
            kind = pa.int64()
        if column in columns:
            values = [r[columns.index(column)] for r in rows]
        elif column == "id" and name == "patent":
            values = [r[0] for r in rows]
        elif column == "uuid":
            values = [f"u{i}" for i in range(len(rows))]
        else:
            values = [None] * len(rows)
        data[column] = pa.array(values, kind)
    pq.write_table(pa.table(data), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    for name, (columns, rows) in GOLDEN.items():
        _write(folder, name, columns, rows)
    return PatentTables.at(spark, folder)


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_keys_keep_gaps(golden):
    assert _rows(golden.output("assignee"), "asg_id", "assignee") == [(1, "Acme"), (2, "Bolt")]


def test_citations_count_reissues_and_repeats(golden):
    assert _rows(golden.output("patn_citation"), "patent_no", "counts") == [
        ("100", 3), ("600", 1), ("D200", 1)]


def test_filed_patents(golden):
    assert _rows(golden.output("patent_utility"), "pid", "title", "app_date",
                 "patent_forward_citations") == [
        (0, "Alpha", "1999-01-01", 3), (2, None, "2000-05-00", 0), (5, "Beta", "2000-06-01", 1)]


def test_links_keep_patents_without_application(golden):
    assert _rows(golden.output("patent_assignee"), "pid", "asg_id") == [(0, 1), (2, 1), (4, 2), (5, 2)]
    assert _rows(golden.output("patent_inventor"), "pid", "inv_id") == [
        (0, 0), (0, 1), (2, 0), (4, 2), (5, 1)]


def test_first_inventor_places(golden):
    assert _rows(golden.output("patent_extra_info"), "pid", "patent_first_inv_country") == [
        (0, "US"), (2, "")]


def test_last_known_location_has_no_fallback(golden):
    assert _rows(golden.output("inventor_lastknown_location"), "inv_id", "city") == [
        (0, None), (1, "Austin")]


def test_class_membership(golden):
    assert _rows(golden.output("patent_cpc"), "pid", "group_id") == [
        (0, "A01B"), (0, "A01C"), (2, "A01B"), (5, "Z99Z")]
    assert _rows(golden.output("patent_cpc3"), "pid", "class_id") == [(0, 1), (2, 1)]
    assert _rows(golden.output("patent_cpc4"), "pid", "class_id") == [(0, 11), (0, 12), (2, 11)]


def test_class_counts(golden):
    assert _rows(golden.output("cpc3_assignee_cnts"), "class_id", "asg_id", "cnts") == [(1, 1, 2)]
    assert _rows(golden.output("cpc4_assignee_cnts"), "class_id", "asg_id", "cnts") == [
        (11, 1, 2), (12, 1, 1)]
    assert _rows(golden.output("cpc3_inventor_cnts"), "class_id", "inv_id", "cnts") == [
        (1, 0, 2), (1, 1, 1)]
    assert _rows(golden.output("cpc3_country_cnts"), "class_id", "patent_first_inv_country",
                 "cnts") == [(1, "", 1), (1, "US", 1)]


def test_two_application_records_double_and_square_counts(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    rows = dict(GOLDEN)
    rows["patent"] = (["number", "type", "date", "title"], [("100", "utility", "2001-01-02", "A")])
    rows["application"] = (["patent_id", "date"], [("100", "1999-01-01"), ("100", "1999-02-01")])
    rows["patent_assignee"] = (["patent_id", "assignee_id"], [("100", "a1")])
    rows["rawinventor"] = (["patent_id", "inventor_id", "rawlocation_id", "sequence"],
                           [("100", "i0", "r1", 0)])
    rows["cpc_current"] = (["patent_id", "subsection_id", "group_id"], [("100", "A01", "A01B")])
    for name, (columns, data) in rows.items():
        _write(folder, name, columns, data)
    tables = PatentTables.at(spark, folder)
    assert _rows(tables.output("cpc3_assignee_cnts"), "cnts") == [(2,)]
    assert _rows(tables.output("cpc3_country_cnts"), "cnts") == [(4,)]


def test_ties_go_to_the_lowest_pid(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    rows = dict(GOLDEN)
    numbers = [str(700 + i) for i in range(7)]
    rows["patent"] = (["number", "type", "date", "title"],
                      [(n, "utility", "2001-01-02", "T") for n in numbers])
    rows["application"] = (["patent_id", "date"], [(n, "1999-01-01") for n in numbers])
    rows["cpc_current"] = (["patent_id", "subsection_id", "group_id"],
                           [(n, "A01", "A01B") for n in numbers])
    rows["uspatentcitation"] = (["patent_id", "citation_id"], [("900", n) for n in numbers])
    for name, (columns, data) in rows.items():
        _write(folder, name, columns, data)
    top = PatentTables.at(spark, folder).output("cpc3_patent_info_citation_top5")
    assert _rows(top, "pid") == [(0,), (1,), (2,), (3,), (4,)]
