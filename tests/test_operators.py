"""Generic operators against brute force, on random inputs and any partitioning."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patentlake.operators.counting import paired_counts
from patentlake.operators.ranking import top_k_per_group

rows = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 30), st.one_of(st.none(), st.integers(0, 5))),
    max_size=60,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(data=rows, k=st.integers(1, 4), parts=st.integers(1, 5))
def test_top_k_per_group_is_the_first_k_of_each_sorted_group(spark, data, k, parts):
    df = spark.createDataFrame(
        [(g, i, v) for i, (g, _, v) in enumerate(data)], "g int, id int, v int"
    ).repartition(parts)
    got = sorted(
        tuple(r) for r in top_k_per_group(
            df, "g", [F.col("v").desc_nulls_last(), F.col("id").asc()], k
        ).collect()
    )
    expected = []
    for g in {g for g, _, _ in data}:
        members = [(g, i, v) for i, (gg, _, v) in enumerate(data) if gg == g]
        members.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        expected += members[:k]
    assert got == sorted(expected)


@SETTINGS
@given(left=rows, right=rows, parts=st.integers(1, 5))
def test_paired_counts_equal_counting_every_pair(spark, left, right, parts):
    ldf = spark.createDataFrame(left, "key int, a int, x int").repartition(parts)
    rdf = spark.createDataFrame(right, "key int, b int, y int").repartition(parts)
    got = {(r.a, r.b): r.n for r in paired_counts(ldf, rdf, "key", ["a"], ["b"], "n").collect()}
    expected = Counter((la, rb) for lk, la, _ in left for rk, rb, _ in right if lk == rk)
    assert got == dict(expected)


def test_group_count_drops_null_keys(spark):
    from patentlake.operators.counting import group_count

    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    assert sorted(tuple(r) for r in group_count(df, ["k"], "n").collect()) == [("a", 2), ("b", 1)]


def test_excludes_all_matches_literal_fragments(spark):
    from patentlake.functions.ids import excludes_all

    df = spark.createDataFrame([("RE123",), ("D123",), ("12.3",), (None,), ("a+b",)], "v string")
    kept = sorted(r.v for r in df.where(excludes_all("v", ["D", "+", "."])).collect())
    assert kept == ["RE123"]
