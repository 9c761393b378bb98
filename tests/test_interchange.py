"""TSV round trips and archive ingest."""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from patentlake.plans import interchange
from patentlake.plans.model import PatentTables
from patentlake.sources.archives import ingest_archives, whole_records
from patentlake.sources.tables import SOURCE_COLUMNS, SOURCE_TABLES, Sources
from tests.conftest import data_dir, peak_task_memory, rows_of


def _write_archive(folder: str, name: str, text: str) -> None:
    with zipfile.ZipFile(os.path.join(folder, f"{name}.tsv.zip"), "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(f"{name}.tsv", text.encode("utf-8"))


def test_round_trip_keeps_every_value(spark):
    # Values made up for the test: tabs, line breaks, quotes, outer spaces, backslashes.
    values = ["plain", "a\tb", "l1\nl2", 'say "hi"', " outer ", "trail\\", "µ°≤ é", "cr\r\nlf",
              '"', "", None]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, v string")
    back = interchange.round_trip(spark, df, tempfile.mkdtemp(prefix="tsv-") + "/out")
    got = dict(rows_of(back))
    for i, v in enumerate(values):
        assert got[str(i)] == (v or None)


def test_patent_table_round_trip(spark):
    root = data_dir("odd")
    back = interchange.tsv_round_trip(spark, root)
    original = spark.read.parquet(f"{root}/patent.parquet").selectExpr(
        *[f"CASE WHEN CAST(`{c}` AS STRING) = '' THEN NULL ELSE CAST(`{c}` AS STRING) END AS `{c}`"
          for c in SOURCE_COLUMNS["patent"]]
    )
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_ingest_binds_by_header_and_numbers_records(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    # A made-up inventor table: columns out of order, an extra column, a quoted line break,
    # an empty field and outer spaces.
    _write_archive(
        folder, "inventor",
        "name_last\textra\tid\tname_first\n"
        'Smith \tx\ti1\t"Ann\nMarie"\n'
        "Jones\ty\ti2\t\n"
        '"Quote ""Q"""\tz\ti3\t Bo\n',
    )
    staged = ingest_archives(spark, folder, folder + "/stage", ["inventor"])["inventor"]
    got = sorted(tuple(r) for r in staged.select("_row", "id", "name_first", "name_last").collect())
    assert got == [
        (0, "i1", "Ann\nMarie", "Smith "),
        (1, "i2", None, "Jones"),
        (2, "i3", " Bo", 'Quote "Q"'),
    ]


def test_ingest_names_a_missing_member_or_column(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    _write_archive(folder, "inventor", "id\tname_first\ni1\tA\n")
    with pytest.raises(ValueError, match="name_last"):
        ingest_archives(spark, folder, folder + "/stage", ["inventor"])
    with pytest.raises(FileNotFoundError, match="assignee"):
        ingest_archives(spark, folder, folder + "/stage", ["assignee"])
    with zipfile.ZipFile(os.path.join(folder, "patent.tsv.zip"), "w") as z:
        z.writestr("other.tsv", "id\n1\n")
    with pytest.raises(FileNotFoundError, match="patent.tsv"):
        ingest_archives(spark, folder, folder + "/stage", ["patent"])


def test_records_of_any_length_are_ingested(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    long = "a\tb\n" * (5 << 20)
    _write_archive(folder, "inventor", f'id\tname_first\tname_last\ni1\tA\tB\ni2\t"{long}"\tC\ni3\t5" D\tE\n')
    staged = ingest_archives(spark, folder, folder + "/stage", ["inventor"])["inventor"]
    found = staged.select("_row", "id", F.md5("name_first"), "name_last").orderBy("_row").collect()
    firsts = [hashlib.md5(x.encode()).hexdigest() for x in ("A", long, '5" D')]
    assert [tuple(r) for r in found] == [(0, "i1", firsts[0], "B"), (1, "i2", firsts[1], "C"), (2, "i3", firsts[2], "E")]


def test_no_task_gathers_the_records_of_a_member():
    folder = tempfile.mkdtemp(prefix="archives-")
    for name in ("inventor", "assignee"):
        header = SOURCE_COLUMNS[name]
        _write_archive(folder, name, "\t".join(header) + "\n" + ("x\t" * (len(header) - 1) + "y\n") * 1000)
    assert peak_task_memory(
        "from patentlake.sources.archives import ingest_archives\n"
        f"staged = ingest_archives(spark, {folder!r}, {folder + '/stage'!r}, ['inventor', 'assignee'])\n"
    ) == 0


def test_pieces_end_where_records_end():
    records = [b'a\t"x\ny ""q"" \t"\r\n', b'5" b\tc\n', b'"""\n"\t\n', b"\t\n", b'd\t"e"']
    for size in range(1, 40):
        pieces = list(whole_records(io.BytesIO(b"".join(records)), size))
        ends = {len(b"".join(records[:k])) for k in range(len(records) + 1)}
        assert b"".join(pieces) == b"".join(records)
        assert {len(b"".join(pieces[:k])) for k in range(len(pieces) + 1)} <= ends


def _archive_sources(spark, root: str, folder: str) -> None:
    """Write every source table of ``root`` as ``<name>.tsv.zip`` in the output dialect."""
    from patentlake.sources.tsv import write_tsv

    for name in SOURCE_TABLES:
        text_dir = os.path.join(folder, "_text", name)
        df = spark.read.parquet(f"{root}/{name}.parquet")
        write_tsv(df.select(*reversed(df.columns)).coalesce(1), text_dir)
        part = [f for f in os.listdir(text_dir) if f.startswith("part-")][0]
        with zipfile.ZipFile(os.path.join(folder, f"{name}.tsv.zip"), "w", zipfile.ZIP_DEFLATED) as z:
            z.write(os.path.join(text_dir, part), f"{name}.tsv")


def test_build_from_archives_equals_build_from_parquet(spark):
    root = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="archives-")
    _archive_sources(spark, root, folder)
    staged = interchange.stage_from_archives(spark, folder, folder + "/stage")
    from_archives = PatentTables(staged)
    from_parquet = PatentTables(Sources(spark, root))
    for name in ["patent_utility", "cpc3_assignee_cnts_top5", "inventor_lastknown_location",
                 "patent_extra_info", "cpc4_country_cnts"]:
        assert rows_of(from_archives.output(name)) == rows_of(from_parquet.output(name)), name
