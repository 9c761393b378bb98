"""Graph jobs against brute-force versions computed in plain Python."""

from __future__ import annotations

import re

import numpy as np

from patentlake.operators.graph import connected_components, pagerank
from patentlake.plans import graphs
from tests.conftest import data_dir


def _edges(spark, root):
    rows = spark.read.parquet(f"{root}/uspatentcitation.parquet").select(
        "patent_id", "citation_id"
    ).collect()

    def norm(v):
        m = re.fullmatch(r"([0-9]+)\.0+", v)
        return m.group(1) if m else v

    edges = set()
    for citing, cited in rows:
        if citing is None or cited is None or re.search("[DPTH]", citing):
            continue
        a, b = norm(citing), norm(cited)
        if a != b:
            edges.add((a, b))
    return edges


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    return {node: min(group) for group in members.values() for node in group}


def _pagerank(edges, d=0.85):
    nodes = sorted({n for e in edges for n in e})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[index[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n)
        for a, b in edges:
            new[index[b]] += d * r[index[a]] / out[index[a]]
        new += d * r[out == 0].sum() / n
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return {node: r[index[node]] for node in nodes}


def test_components_match_union_find(spark):
    root = data_dir("sf0.01")
    expected = _components(_edges(spark, root))
    got = {r.patent_no: r.component for r in graphs.citation_components(spark, root).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    root = data_dir("sf0.001")
    expected = _pagerank(_edges(spark, root))
    got = {r.patent_no: r.rank for r in graphs.citation_pagerank(spark, root).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, rank in expected.items():
        assert abs(got[node] - rank) <= 1e-9 * max(rank, 1e-12) + 1e-13


def test_components_on_a_small_made_up_graph(spark):
    # Two chains, a cycle and an isolated pair, listed out of order.
    pairs = [("5", "4"), ("4", "3"), ("3", "2"), ("2", "1"), ("b", "c"), ("c", "a"),
             ("a", "b"), ("x", "y"), ("9", "8"), ("8", "7"), ("7", "9")]
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _components(set(pairs))


def test_pagerank_handles_dangling_nodes(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("e", "d")]
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    expected = _pagerank(set(pairs))
    for node, rank in expected.items():
        assert abs(got[node] - rank) < 1e-12


def test_collaboration_components_match_union_find_over_pairs(spark):
    root = data_dir("odd")
    from patentlake.plans.model import PatentTables
    from patentlake.plans.networks import build_coinventor_pairs

    tables = PatentTables.at(spark, root)
    pairs = {(r.inv_a, r.inv_b) for r in build_coinventor_pairs(tables.inventor_links).collect()}
    linked = {r.inv_id for r in tables.inventor_links.select("inv_id").distinct().collect()}
    expected = _components(pairs)
    expected.update({i: i for i in linked if i not in expected})
    got = {r.inv_id: r.component
           for r in graphs.inventor_collaboration_components(spark, root).collect()}
    assert got == expected


def _weighted_pagerank(edges, d=0.85):
    nodes = sorted({n for (a, b) in edges for n in (a, b)})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), w in edges.items():
        out[index[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n)
        for (a, b), w in edges.items():
            new[index[b]] += d * r[index[a]] * w / out[index[a]]
        new += d * r[out == 0].sum() / n
        done = np.abs(new - r).sum() < 1e-14
        r = new
        if done:
            break
    return {node: r[index[node]] for node in nodes}


def test_weighted_pagerank_matches_power_iteration(spark):
    # Made-up weighted graph with a repeated edge, a self-loop and a dangling node.
    rows = [("a", "b", 2.0), ("a", "b", 1.0), ("a", "c", 1.0), ("b", "c", 5.0), ("c", "a", 1.0),
            ("c", "c", 9.0), ("b", "d", 1.0)]
    df = spark.createDataFrame(rows, "src string, dst string, w double")
    edges = {}
    for a, b, w in rows:
        if a != b:
            edges[(a, b)] = edges.get((a, b), 0.0) + w
    expected = _weighted_pagerank(edges)
    got = {r.node: r.rank for r in pagerank(df, weight="w").collect()}
    for node, rank in expected.items():
        assert abs(got[node] - rank) < 1e-12


def test_assignee_pagerank_ranks_organisations(spark):
    root = data_dir("sf0.01")
    got = graphs.assignee_citation_pagerank(spark, root).collect()
    assert got and abs(sum(r.rank for r in got) - 1.0) < 1e-9


def test_class_pagerank_matches_power_iteration_over_flows(spark):
    from patentlake.plans.networks import citing_cited_class_flows

    root = data_dir("sf0.01")
    edges = {}
    for r in citing_cited_class_flows(spark, root).collect():
        if r.citing_class_id != r.cited_class_id:
            edges[(r.citing_class_id, r.cited_class_id)] = float(r.citations)
    expected = _weighted_pagerank(edges)
    got = {r.class_id: r.rank for r in graphs.class_citation_pagerank(spark, root).collect()}
    assert set(got) == set(expected)
    for node, rank in expected.items():
        assert abs(got[node] - rank) < 1e-10
