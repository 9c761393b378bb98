"""Approximate jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from patentlake.plans import approximate, outputs
from tests.conftest import data_dir, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_inventors_within_bounds(spark, folder):
    root = data_dir(folder)
    _, exact = duck_rows(root, approximate.EXACT_DISTINCT_INVENTORS_SQL)
    exact = dict(exact)
    got = {r.class_id: r.approx_inventors
           for r in approximate.approx_distinct_inventors_per_class(spark, root).collect()}
    assert set(got) == set(exact)
    for cls, e in exact.items():
        if e < 100:
            assert got[cls] == e
        else:
            assert abs(got[cls] - e) <= 0.05 * e


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_rank_within_one_percent(spark, folder):
    root = data_dir(folder)
    _, ranks = duck_rows(root, approximate.EXACT_CITATION_RANKS_SQL)
    by_class = {}
    for cls, value, rank, n in ranks:
        by_class.setdefault(cls, {"n": n, "ranks": {}})["ranks"].setdefault(value, []).append(rank)
    got = approximate.approx_citation_median_per_class(spark, root).collect()
    assert {r.class_id for r in got} == set(by_class)
    for r in got:
        info = by_class[r.class_id]
        n = info["n"]
        assert r.patents == n
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        assert any(abs(rank - target) <= slack for rank in info["ranks"][r.median_citations])


def test_top_cited_within_bounds(spark):
    root = data_dir("sf0.01")
    _, exact = duck_rows(root, outputs.PATN_CITATION_SQL)
    counts = dict(exact)
    ordered = sorted(counts.values(), reverse=True)
    got = approximate.approx_top_cited(spark, root).collect()
    assert len(got) <= 100
    listed = {r.patent_no: r.approx_counts for r in got}
    must = {p for p, c in counts.items() if c >= ordered[49]}
    assert must <= set(listed)
    floor = ordered[min(149, len(ordered) - 1)]
    for p, c in listed.items():
        assert counts[p] >= floor
        assert abs(c - counts[p]) <= 0.01 * counts[p]
