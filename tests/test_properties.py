"""Properties of the build that must hold on any data."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patentlake.plans import interchange
from patentlake.plans.model import PatentTables
from tests.conftest import data_dir, rows_of

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))

text = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
            max_size=12),
)


@SETTINGS
@given(values=st.lists(text, min_size=1, max_size=8))
def test_tsv_round_trip_keeps_non_empty_values(spark, values):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, v string")
    back = dict(rows_of(interchange.round_trip(spark, df, tempfile.mkdtemp(prefix="prop-") + "/t")))
    for i, v in enumerate(values):
        assert back[str(i)] == (v if v else None)


def test_results_do_not_depend_on_shuffle_partitions(spark):
    root = data_dir("odd")
    names = ["cpc3_assignee_cnts_top5", "inventor_lastknown_location", "cpc4_country_cnts"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            tables = PatentTables.at(spark, root)
            results.append({n: rows_of(tables.output(n)) for n in names})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_one_last_known_location_per_inventor(spark):
    df = PatentTables.at(spark, data_dir("odd")).output("inventor_lastknown_location")
    assert df.count() == df.select("inv_id").distinct().count()


def test_counts_sum_to_the_number_of_pairs(spark):
    tables = PatentTables.at(spark, data_dir("odd"))
    pairs = tables.class_patents(3).join(tables.assignee_links.select("pid", "asg_id"), "pid").count()
    total = tables.output("cpc3_assignee_cnts").agg(F.sum("cnts")).first()[0]
    assert total == pairs


def test_top5_rows_are_rows_of_their_count_table(spark):
    tables = PatentTables.at(spark, data_dir("odd"))
    for level in (3, 4):
        top = tables.output(f"cpc{level}_inventor_cnts_top5")
        counts = tables.output(f"cpc{level}_inventor_cnts")
        assert top.exceptAll(counts).count() == 0
        per_class = top.groupBy("class_id").count().agg(F.max("count")).first()[0]
        assert per_class <= 5


@SETTINGS
@given(values=st.lists(text, min_size=1, max_size=8))
def test_archive_ingest_reads_what_the_writer_wrote(spark, values):
    import os
    import zipfile

    from patentlake.sources.archives import ingest_archives
    from patentlake.sources.tsv import write_tsv

    folder = tempfile.mkdtemp(prefix="prop-archive-")
    df = spark.createDataFrame(
        [(f"i{i}", v, "x") for i, v in enumerate(values)], "id string, name_first string, name_last string"
    )
    write_tsv(df.coalesce(1), f"{folder}/text")
    part = [f for f in os.listdir(f"{folder}/text") if f.startswith("part-")][0]
    with zipfile.ZipFile(f"{folder}/inventor.tsv.zip", "w") as archive:
        archive.write(f"{folder}/text/{part}", "inventor.tsv")
    staged = ingest_archives(spark, folder, f"{folder}/stage", ["inventor"])["inventor"]
    got = {r.id: (r._row, r.name_first) for r in staged.collect()}
    assert got == {f"i{i}": (i, v if v else None) for i, v in enumerate(values)}
