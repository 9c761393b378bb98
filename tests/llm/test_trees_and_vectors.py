"""Hash tree, clusters and neighbour search against plain versions, with odd rows included."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from patentlake.llm import centroid_clusters, hash_tree, jobs, vantage_trees


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of nodes, and every node's way up: own side and sibling of each level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            ways[k].append((place % 2, nodes[place ^ 1] if place ^ 1 < len(nodes) else None))
            at[k] = place >> 1
        nodes = [digest("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0], ways


def plain_proofs(rows):
    groups = {}
    for group, key, leaf, current in rows:
        groups.setdefault(group, []).append(((key is not None, key or 0), leaf, current))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, leaf, _ in sorted(groups[g])]) for g in names}
    root, top = plain_tree([trees[g][0] for g in names])
    for g, above in zip(names, top, strict=True):
        for ((known, key), leaf, current), way in zip(sorted(groups[g]), trees[g][1], strict=True):
            copies = [current]
            for right, sibling in way + above:
                own = copies[-1]
                copies.append(digest(own if sibling is None else sibling + own if right else own + sibling))
            yield (
                g, key if known else None, leaf, trees[g][0], root, tuple(s for _, s in way + above), copies[-1],
                tuple(copies[1:]) if current != leaf else None,
            )


def test_hash_tree_equals_a_plain_one(spark):
    rng = random.Random(2)
    sizes = {None: 3, "": 1, "é": 2500, "z": 1024, "a": 7}
    rows = []
    for group, n in sizes.items():
        for _ in range(n):
            leaf = digest(str(rng.randrange(3000)))
            rows.append((group, rng.choice([None, rng.randrange(n)]), leaf, rng.choice([leaf, leaf, digest("new")])))
    rows += rows[:200]
    proved = hash_tree.hash_tree(spark.createDataFrame(rows, "group string, key long, leaf string, current string"))
    found = [
        (r.group, r.key, r.leaf, r.subroot, r.root, tuple(r.siblings), r.found, r.copies and tuple(r.copies))
        for r in proved.collect()
    ]
    # Rows that differ in nothing but their present digest may take each other's places.
    assert sorted(map(repr, (f[:5] for f in found))) == sorted(repr(p[:5]) for p in plain_proofs(rows))
    for r in found:
        assert (r[6] == r[4]) == (r[7] is None)
    unchanged = [(g, k, leaf, leaf) for g, k, leaf, _ in rows]
    assert sorted(repr(f[:6]) for f in found) == sorted(repr(p[:6]) for p in plain_proofs(unchanged))


def test_hash_tree_of_no_rows_and_of_one(spark):
    schema = "group string, key long, leaf string, current string"
    assert hash_tree.hash_tree(spark.createDataFrame([], schema)).count() == 0
    (only,) = hash_tree.hash_tree(spark.createDataFrame([("x", 1, "leaf", "leaf")], schema)).collect()
    assert (only.subroot, only.root, only.siblings, only.found, only.copies) == ("leaf", "leaf", [], "leaf", None)


def test_row_digest_tells_nulls_and_lengths_apart(spark):
    df = spark.createDataFrame([("é", None, 5), ("", "-", None), (None, "x" * 100_000, 1)], "a string, b string, c int")
    found = [r[0] for r in df.select(hash_tree.row_digest(*(F.col(c) for c in df.columns))).collect()]
    assert found == [digest("2:é-1:5"), digest("0:1:--"), digest("-100000:" + "x" * 100_000 + "1:1")]


def test_documents_are_proved_unless_tampered_with(spark, odd):
    rows = jobs.document_hash_tree(spark, odd).collect()
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    tampered = documents.where("crc32(cast(doc_id as string)) % 7 = 0 and n_chars is not null").count()
    assert len(rows) == documents.count() and sum(not r.verified for r in rows) == tampered > 0


def plain_clusters(points, first, rounds):
    centroids = [list(p) for p in first]
    for turn in range(rounds + 1):
        apart = [[sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in centroids] for p in points]
        nearest = [d.index(min(d)) for d in apart]
        for c in range(len(centroids) if turn < rounds else 0):
            own = [p for p, n in zip(points, nearest, strict=True) if n == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((*p, n, min(d)) for p, n, d in zip(points, nearest, apart, strict=True)), centroids


@pytest.mark.parametrize("k, rounds", [(1, 2), (5, 3), (12, 6), (40, 1)])
def test_clusters_equal_those_of_all_distances(spark, k, rounds):
    rng = random.Random(k)
    # A small grid, so that ties and repeated vectors are common.
    points = [tuple(rng.randrange(-4, 5) for _ in range(3)) for _ in range(300)]
    df = spark.createDataFrame([(n, list(p)) for n, p in enumerate(points)], "id long, point array<int>")
    found = centroid_clusters.cluster_vectors(df, F.col("id"), k, rounds).collect()
    expected, centroids = plain_clusters(points, points[:k], rounds)
    assert sorted((*points[r.id], r.cluster, r.distance) for r in found) == expected
    assert all(r.centroid == centroids[r.cluster] for r in found)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for cluster in {r.cluster for r in found}:
        own = [r for r in found if r.cluster == cluster]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)}


def test_clusters_of_few_and_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [0.5, -0.1]), (1, [0.5, -0.1]), (None, [1e30, -1e30]), (2, None), (3, []), (4, [1.0]), (5, [inf, 0.0]),
            (6, [0.0, nan]), (7, [None, 1.0])]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    points = df.select("id", centroid_clusters.whole_numbers("v", 2, 64).alias("point")).where("point is not null")
    limit = centroid_clusters.LARGEST
    assert sorted(r.point for r in points.collect()) == [[32, -7], [32, -7], [limit, -limit]]
    found = centroid_clusters.cluster_vectors(points, F.col("id"), k=16).collect()
    assert len(found) == 3 and all(r.distance == 0 for r in found)
    assert centroid_clusters.cluster_vectors(points.limit(0), F.col("id")).count() == 0


def plain_neighbours(rows, queries, k):
    known = {i: np.array(v, float) for i, v in rows}
    for q in queries:
        scores = [
            (-round(float(known[q] @ v / np.sqrt((known[q] @ known[q]) * (v @ v))), 12), i)
            for i, v in known.items() if i != q
        ]
        yield q, [i for _, i in sorted(scores)[:k]]


def ranked(found):
    result = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        result.setdefault(r.query_id, []).append(r.id)
    return result


def test_neighbour_search_with_factor_one_is_exact(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(n, (centres[n % 12] + 0.3 * rng.normal(size=8)).tolist()) for n in range(1500)]
    # A third of all rows is one vector.
    rows += [(n, rows[0][1]) for n in range(1500, 2200)]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    expected = dict(plain_neighbours(rows, range(0, 2200, 40), 5))
    index = vantage_trees.VantageIndex(df, length=8, most=6, shard_rows=200, most_pivots=4)
    assert ranked(index.nearest(F.col("id") % 40 == 0, k=5)) == expected
    relaxed = ranked(index.nearest(F.col("id") % 40 == 0, k=5, factor=2.0))
    hits = sum(len(set(relaxed[q]) & set(e)) for q, e in expected.items())
    assert hits >= 0.9 * sum(map(len, expected.values()))


def test_neighbours_of_odd_vectors(spark):
    inf = float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1e-300, 0.0]), (2, [0.0, 1e300]), (2, [0.0, 1e300]), (None, [1.0, 0.0]), (3, None),
            (4, [0.0, 0.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    found = vantage_trees.VantageIndex(df, length=2).nearest(F.lit(True))
    assert ranked(found) == {0: [1, 2], 1: [0, 2], 2: [0, 1]}
    assert {(r.query_id, r.id): r.score for r in found.collect()}[0, 1] == 1.0
    assert vantage_trees.VantageIndex(df.limit(0), length=2).nearest(F.lit(True)).count() == 0
