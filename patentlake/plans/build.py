"""The preprocessing build: write any subset of the 32 outputs as TSV, resumably.

Layout under the output folder::

    <out>/<name>/                       a published output: TSV part files and its record
    <out>/_quarantine/dangling_links/   links that the resolved link tables drop (optional)
    <out>/_staging/<run>/<name>/        outputs that a run is writing
    <out>/_replaced/<run>/<name>/       what a run replaced

An output is written to the staging folder.  When it is whole, a record with its row count and the
delivery it was made from is added, and only then the old version is moved away and the new one into its
place.  A published output is therefore always complete.  Wherever a build stops, both versions
still exist, or the old one alone; resuming first publishes what was complete, then builds the
rest.  Nothing is deleted: ``_staging`` and ``_replaced`` can be cleared while no build runs.
Readers of the text ignore files whose names start with ``_``.

Row counts come from an ``Observation`` on the write itself, so no output is read twice.
Tables that several of the requested outputs need are persisted once per build and materialised
before the outputs are written concurrently.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from patentlake.plans.model import OUTPUT_NAMES, TOP5_SORT, PatentTables, shared_tables
from patentlake.sources import storage
from patentlake.sources.tables import SOURCE_TABLES, Sources, table_path
from patentlake.sources.tsv import write_tsv

MANIFEST_SCHEMA = StructType(
    [StructField("output", StringType(), False), StructField("rows", LongType(), False)]
)


def _top5_ties(name: str) -> list[str]:
    """Secondary sort keys that make the row order of a top-5 file reproducible."""
    for entity, key in (("assignee", "asg_id"), ("inventor", "inv_id"),
                        ("country", "patent_first_inv_country")):
        if f"_{entity}_" in name:
            return ["class_id", key]
    return ["class_id", "pid", "app_date"]


def check_output_names(names: Iterable[str]) -> list[str]:
    """Requested names without repeats, in request order; unknown names raise."""
    requested = list(dict.fromkeys(names))
    unknown = [n for n in requested if n not in OUTPUT_NAMES]
    if unknown:
        raise ValueError(
            f"unknown output name(s): {', '.join(unknown)}; known outputs: {', '.join(OUTPUT_NAMES)}"
        )
    return requested


QUARANTINE = "_quarantine/dangling_links"


def output_path(out_root: str, name: str) -> str:
    return f"{out_root.rstrip('/')}/{name}"


def record_path(folder: str, delivery: str) -> str:
    """Where an output's folder says that it holds what this delivery gives."""
    return f"{folder}/_made-from-{delivery[:16]}.json"


def read_record(spark: SparkSession, folder: str, delivery: str) -> dict | None:
    """``rows`` and ``filled`` of a complete output of this delivery, else ``None``."""
    text = storage.read_text(spark, record_path(folder, delivery))
    return json.loads(text) if text else None


def write_record(spark: SparkSession, folder: str, delivery: str, record: dict) -> None:
    storage.write_new_text(spark, record_path(folder, delivery), json.dumps(record))


def sorted_for_writing(name: str, df: DataFrame) -> DataFrame:
    """Top-5 outputs are written sorted by their ranking column, descending.

    A top-5 output holds at most five rows per class of a fixed lookup, so it is moved to
    one partition and sorted there: one file, and no sampling pass of a global sort.
    """
    if name not in TOP5_SORT:
        return df
    key = TOP5_SORT[name]
    ties = [F.col(c).asc_nulls_last() for c in _top5_ties(name)]
    return df.repartition(1).sortWithinPartitions(F.col(key).desc_nulls_last(), *ties)


def _filled(df: DataFrame) -> Column:
    """How many fields of a row are neither null nor empty."""
    full = [F.coalesce(F.col(f"`{c}`").cast("string") != "", F.lit(False)) for c in df.columns]
    return sum((f.cast("long") for f in full), F.lit(0).cast("long"))


def _table_to_write(tables: PatentTables, name: str) -> DataFrame:
    if name == QUARANTINE:
        from patentlake.plans.quality import build_dangling_link_report

        return build_dangling_link_report(tables)
    return sorted_for_writing(name, tables.output(name))


class BuildRun:
    """One run that writes outputs of one delivery into an output folder."""

    def __init__(self, tables: PatentTables, delivery: str, out_root: str):
        self.tables, self.spark, self.delivery = tables, tables.spark, delivery
        self.out, self.run = out_root.rstrip("/"), uuid.uuid4().hex[:12]

    def write(self, name: str) -> dict:
        """Write one output into the staging folder; return its record."""
        df, observed, folder = _table_to_write(self.tables, name), Observation(), self.staged(name)
        rows, filled = F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_filled(df)), F.lit(0)).alias("filled")
        write_tsv(df.observe(observed, rows, filled), folder, mode="error")
        record = {key: int(observed.get[key]) for key in ("rows", "filled")}
        write_record(self.spark, folder, self.delivery, record)
        return record

    def staged(self, name: str) -> str:
        return f"{self.out}/_staging/{self.run}/{name}"

    def publish(self, name: str, staged: str) -> None:
        """Put a complete output in the place of the one before, which is kept aside."""
        target = output_path(self.out, name)
        if storage.exists(self.spark, target):
            storage.move(self.spark, target, f"{self.out}/_replaced/{self.run}/{name}")
        storage.move(self.spark, staged, target)

    def finished(self, name: str, stopped_runs: list[str]) -> dict | None:
        """The record of an output that is complete already, published now if it was not."""
        if record := read_record(self.spark, output_path(self.out, name), self.delivery):
            return record
        for run in stopped_runs:
            staged = f"{self.out}/_staging/{run}/{name}"
            if record := read_record(self.spark, staged, self.delivery):
                self.publish(name, staged)
                return record
        return None

    def build(
        self, names: list[str], resume: bool, parallelism: int = 8,
        publish: Callable[[str, dict], dict] | None = None,
        may_publish_staged: Callable[[str], bool] = lambda name: True,
    ) -> dict[str, dict]:
        """Write and publish the named outputs; return the record of each.

        ``publish`` may take the place of plain publishing and add to the records.  Resuming first
        publishes what stopped runs left complete, where ``may_publish_staged`` allows it.
        """

        def written(name: str) -> dict:
            record = self.write(name)
            if publish:
                return publish(name, record)
            self.publish(name, self.staged(name))
            return record

        records = {}
        if resume:
            stopped = storage.list_names(self.spark, f"{self.out}/_staging")
            records = {n: r for n in names if (r := self.finished(n, stopped if may_publish_staged(n) else []))}
        todo = [n for n in names if n not in records]
        layers = [[self.tables.table(n) for n in layer] for layer in shared_tables(set(todo) - {QUARANTINE})]
        shared = [df for layer in layers for df in layer]
        try:
            for df in shared:
                df.persist(StorageLevel.MEMORY_AND_DISK)
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                for layer in layers:
                    list(pool.map(lambda df: df.count(), layer))
                records |= zip(todo, pool.map(written, todo), strict=True)
        finally:
            for df in shared:
                df.unpersist()
        return records


def source_delivery(spark: SparkSession, sources_root: str) -> str:
    """What tells the source files under ``sources_root`` from other ones."""
    return storage.fingerprint(spark, [table_path(sources_root, name) for name in SOURCE_TABLES])


def build_outputs(
    spark: SparkSession,
    sources_root: str,
    out_root: str,
    names: Iterable[str] | None = None,
    resume: bool = False,
    parallelism: int = 8,
    quarantine: bool = False,
) -> DataFrame:
    """Build and write the named outputs (all by default); return ``output, rows``.

    With ``resume=True`` complete outputs are kept and only missing ones are written.  Outputs made
    from other source files, such as an older delivery, are not kept.  Unknown names raise before
    anything is written.  With ``quarantine=True`` the links that the resolved link tables drop are
    written too.
    """
    requested = check_output_names(OUTPUT_NAMES if names is None else names)
    run = BuildRun(PatentTables(Sources(spark, sources_root)), source_delivery(spark, sources_root), out_root)
    records = run.build([*requested, *([QUARANTINE] if quarantine else [])], resume, parallelism)
    return spark.createDataFrame([(n, records[n]["rows"]) for n in requested], MANIFEST_SCHEMA)


def build_all(spark: SparkSession, root: str) -> DataFrame:
    """Build and write all 32 outputs into a fresh folder under the shared work area."""
    from patentlake.runtime import work_dir

    return build_outputs(spark, root, work_dir(spark, "build"), quarantine=True)


# The outputs a downstream service most often refreshes on its own.
DEFAULT_SELECTION = ["patent_utility", "cpc3_assignee_cnts_top5", "inventor_lastknown_location"]


def build_selected_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Build and write only the selected outputs and what they need."""
    from patentlake.runtime import work_dir

    return build_outputs(spark, root, work_dir(spark, "build-selected"), DEFAULT_SELECTION)


# ----- reference SQL ------------------------------------------------------------------------


def manifest_sql(names: list[str]) -> str:
    """DuckDB SQL of the manifest: each output's name and the row count of its SQL."""
    from patentlake.plans import outputs

    sql_names = {
        "assignee": "CLEAN_ASSIGNEE_SQL",
        "inventor": "CLEAN_INVENTOR_SQL",
        "application": "APPLICATION_DATES_SQL",
        "patent_assignee": "PATENT_ASSIGNEE_LINKS_SQL",
        "patent_inventor": "PATENT_INVENTOR_LINKS_SQL",
    }
    parts = [
        f"SELECT '{n}' AS output, (SELECT count(*) FROM ("
        f"{getattr(outputs, sql_names.get(n, n.upper() + '_SQL'))})) AS rows"
        for n in names
    ]
    return " UNION ALL ".join(parts)


BUILD_ALL_SQL = manifest_sql(OUTPUT_NAMES)
BUILD_SELECTED_OUTPUTS_SQL = manifest_sql(DEFAULT_SELECTION)
