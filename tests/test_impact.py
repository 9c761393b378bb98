"""Impact measures, recommendations, class graphs and careers: reference SQL and hand-made cases."""

from __future__ import annotations

import tempfile

import pytest

from patentlake.plans import analytics, class_graphs, impact, networks, recommendations
from patentlake.plans.model import PatentTables
from tests.conftest import assert_same, data_dir, rows_of

JOBS = [
    (impact, "patent_disruption_index"), (impact, "patent_generality_originality"),
    (recommendations, "assignee_class_recommendations"), (recommendations, "class_distinctive_terms"),
    (class_graphs, "build_class_graphs"), (networks, "inventor_assignee_moves"), (analytics, "class_entry_years"),
]


@pytest.mark.parametrize("module, name", JOBS, ids=[name for _, name in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, module, name, folder):
    root = data_dir(folder)
    assert_same(getattr(module, name)(spark, root), root, getattr(module, f"{name.upper()}_SQL"))


def test_much_cited_references_change_nothing(spark):
    t = PatentTables.at(spark, data_dir("odd"))
    plain = rows_of(impact.build_disruption_index(t.kept_citations, t.patent_utility_temp))
    for limit in (0, 20):
        assert rows_of(impact.build_disruption_index(t.kept_citations, t.patent_utility_temp, much_cited=limit)) == plain


def test_disruption_of_a_small_network(spark):
    patents = spark.createDataFrame(
        [(k, n, f"{y}-01-01", "t") for k, (n, y) in enumerate(
            [("f", 2000), ("a", 2001), ("b", 2002), ("c", 2005), ("late", 2006), ("same", 2000)])],
        "pid long, patent_no string, grant_date string, title string",
    )
    # f builds on r.  a cites f, b cites both, c cites r only; two more are too late or too early.
    cites = [("f", "r"), ("f", "f"), ("a", "f"), ("a", "f"), ("b", "f"), ("b", "r"), ("c", "r"), ("late", "f"), ("same", "r")]
    kept = spark.createDataFrame(cites, "citing string, cited string")
    for limit in (0, 1000):
        found = {r.patent_no: tuple(r)[2:] for r in impact.build_disruption_index(kept, patents, much_cited=limit).collect()}
        assert found["f"] == (1, 1, 1, 0.0)
        assert found["late"] == (0, 0, 0, None)
        assert found["a"] == (0, 0, 2, 0.0)


def test_breadth_of_a_small_network(spark):
    patents = spark.createDataFrame([(0, "f", "", ""), (1, "g", "", "")], "pid long, patent_no string, grant_date string, title string")
    kept = spark.createDataFrame([("a", "f"), ("a", "f"), ("b", "f"), ("x", "f"), ("f", "a"), ("f", "f")], "citing string, cited string")
    classes = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("f", 3)], "patent_number string, class_id long")
    found = {r.patent_no: tuple(r)[2:] for r in impact.build_generality_originality(kept, patents, classes).collect()}
    assert found["f"] == (2, pytest.approx(1 - 4 / 9 - 1 / 9), 1, 0.5)
    assert found["g"] == (0, None, 0, None)


def test_moves_of_one_inventor(spark):
    dates = spark.createDataFrame([(k, f"200{k}-01-01") for k in range(5)], "pid long, grant_date string")
    inventors = spark.createDataFrame([(k, 7) for k in range(5)] + [(0, 7)], "pid long, inv_id long")
    # Patent 2 has no organisation; 3 shares one with 1.
    owners = spark.createDataFrame([(0, 1), (1, 2), (1, 3), (3, 3), (4, 1)], "pid long, asg_id long")
    names = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "asg_id long, assignee string")
    found = networks.build_inventor_assignee_moves(inventors, owners, dates, names)
    assert sorted(tuple(r) for r in found.collect()) == [
        (7, 0, 1, "2001-01-01", 1, "A", 2, "B"), (7, 0, 1, "2001-01-01", 1, "A", 3, "B"),
        (7, 3, 4, "2004-01-01", 3, "B", 1, "A")]


def test_terms_are_runs_of_letters_in_composed_lower_case(spark):
    df = spark.createDataFrame([("Café CAFÉ x2y µ-Wert",), ("",), (None,)], "t string")
    found = [r[0] for r in df.select(recommendations.terms(recommendations.composed(df.t))).collect()]
    assert found == [["café", "café", "x", "y", "µ", "wert"], [], []]


def test_one_class_graph_is_read_alone_and_holds_its_ends(spark):
    out = tempfile.mkdtemp(prefix="graphs-") + "/out"
    class_graphs.write_class_graphs(PatentTables.at(spark, data_dir("sf0.001")), out)
    edges, nodes = (class_graphs.read_class_graphs(spark, out, part) for part in ("edges", "nodes"))
    known = {(r.class_id, r.kind, r.id) for r in nodes.collect()}
    assert nodes.count() == len(known)
    kinds = {"invented": "inventor", "owned": "organisation", "cites": "patent"}
    for r in edges.collect():
        assert (r.class_id, kinds[r.kind], r.source) in known and (r.class_id, "patent", r.target) in known
    one = edges.first().class_id
    alone = class_graphs.read_class_graphs(spark, out, "edges", one)
    assert alone.count() == edges.where(f"class_id = {one}").count() > 0
    assert all(f"class_id={one}/" in path for (path,) in alone.selectExpr("input_file_name()").distinct().collect())
