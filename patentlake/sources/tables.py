"""Source tables and their row-position keys.

Each source is a Parquet dataset ``<root>/<name>.parquet`` (a file or a folder of files).
Integer keys of patents, assignees and inventors are the 0-based position of the row in
its table - files in name order, rows in file order - counted before any filter.  They are
taken from Parquet's per-file ``_metadata.row_index`` plus the row count of the files that
sort before it, so no task ever has to see a whole table to number it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Known columns of every source, in their natural order.  Extra columns are allowed.
SOURCE_COLUMNS: dict[str, list[str]] = {
    "patent": ["id", "type", "number", "country", "date", "abstract", "title", "kind",
               "num_claims"],
    "application": ["id", "patent_id", "series_code", "number", "country", "date"],
    "assignee": ["id", "type", "name_first", "name_last", "organization"],
    "patent_assignee": ["patent_id", "assignee_id", "location_id"],
    "inventor": ["id", "name_first", "name_last"],
    "patent_inventor": ["patent_id", "inventor_id", "location_id"],
    "rawinventor": ["uuid", "patent_id", "inventor_id", "rawlocation_id", "name_first",
                    "name_last", "sequence"],
    "rawlocation": ["id", "location_id", "city", "state", "country", "latlong"],
    "geo_location": ["id", "city", "state", "country", "latitude", "longitude"],
    "uspatentcitation": ["uuid", "patent_id", "citation_id", "date", "name", "kind",
                         "country", "category", "sequence"],
    "cpc_current": ["uuid", "patent_id", "section_id", "subsection_id", "group_id",
                    "subgroup_id", "category", "sequence"],
    "cpc_lookup": ["id", "level", "class", "title"],
}

SOURCE_TABLES = list(SOURCE_COLUMNS)

# Columns that the outputs of the build are made of.  A source must have these; the others are
# only read by single jobs.
USED_COLUMNS: dict[str, list[str]] = {
    "patent": ["type", "number", "date", "abstract", "title"],
    "application": ["patent_id", "date"],
    "assignee": ["id", "organization"],
    "patent_assignee": ["patent_id", "assignee_id"],
    "inventor": ["id", "name_first", "name_last"],
    "patent_inventor": ["patent_id", "inventor_id", "location_id"],
    "rawinventor": ["patent_id", "rawlocation_id", "sequence"],
    "rawlocation": ["id", "city", "state", "country"],
    "geo_location": ["id", "city", "state", "country"],
    "uspatentcitation": ["patent_id", "citation_id"],
    "cpc_current": ["patent_id", "subsection_id", "group_id"],
    "cpc_lookup": ["id", "level", "class"],
}

# Source columns that are not text; staged text is cast to these types (invalid -> null).
SOURCE_TYPES: dict[str, dict[str, str]] = {
    "patent": {"num_claims": "bigint"},
    "rawinventor": {"sequence": "bigint"},
    "geo_location": {"latitude": "double", "longitude": "double"},
    "uspatentcitation": {"sequence": "bigint"},
    "cpc_current": {"sequence": "bigint"},
    "cpc_lookup": {"id": "bigint", "level": "int"},
}

# Tables whose row position becomes an integer key.
POSITIONED_TABLES = ("patent", "assignee", "inventor")

ROW = "_row"

def column_type(name: str, column: str) -> str:
    return SOURCE_TYPES.get(name, {}).get(column, "string")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def with_row_position(df: DataFrame, name: str = ROW) -> DataFrame:
    """Add the 0-based row position of each row across the files of a Parquet read.

    ``df`` must come straight from ``spark.read.parquet`` so that the hidden
    ``_metadata`` column is still available.
    """
    files = df.inputFiles()
    marked = df.withColumns(
        {
            "_pl_file": F.col("_metadata.file_path"),
            "_pl_index": F.col("_metadata.row_index"),
        }
    )
    if len(files) <= 1:
        return marked.withColumn(name, F.col("_pl_index")).drop("_pl_file", "_pl_index")
    # One row per file: its row count and the number of rows in the files before it.
    per_file = df.select(F.col("_metadata.file_path").alias("_pl_file")).groupBy("_pl_file").count()
    before = Window.orderBy("_pl_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "_pl_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_pl_offset")
    )
    # As long as the file listing that the driver already holds, so it is always sent to the tasks.
    return (
        marked.join(F.broadcast(offsets), "_pl_file")
        .withColumn(name, F.col("_pl_offset") + F.col("_pl_index"))
        .drop("_pl_file", "_pl_index", "_pl_offset")
    )


def renumbered(df: DataFrame, name: str = ROW, block_rows: int = 1 << 16) -> DataFrame:
    """Number the rows that a filter kept anew, from 0, in the order of their positions.

    Rows are counted in blocks of neighbouring positions.  Only the counts of the blocks are summed
    up in one place; each block then numbers its own rows.
    """
    df = df.withColumn("_pl_block", F.floor(F.col(name) / block_rows))
    before = Window.orderBy("_pl_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy("_pl_block").count().select(
        "_pl_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_pl_offset")
    )
    place = F.row_number().over(Window.partitionBy("_pl_block").orderBy(name)) - 1
    return (
        df.join(offsets, "_pl_block").withColumn(name, F.col("_pl_offset") + place)
        .drop("_pl_block", "_pl_offset")
    )


def typed(name: str, df: DataFrame) -> DataFrame:
    """Cast the non-text source columns of ``df`` to their types where they are text."""
    types = SOURCE_TYPES.get(name, {})
    current = dict(df.dtypes)

    def cast(c: str, t: str) -> Column:
        if t == "double":
            return F.col(c).try_cast(t)
        # Whole numbers may be written float-style, as in ``0.0``.
        number = F.col(c).try_cast("double")
        return F.coalesce(F.col(c).try_cast(t), F.when(number == F.floor(number), number.try_cast(t)))

    casts = {
        c: cast(c, t)
        for c, t in types.items()
        if c in current and current[c] == "string"
    }
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table, checking its used columns; add ``_row`` where keyed.

    Other known columns may be missing and are null then.
    """
    df = spark.read.parquet(table_path(root, name))
    missing = [c for c in USED_COLUMNS.get(name, []) if c not in df.columns]
    if missing:
        raise ValueError(f"source table {name!r} lacks required column(s): {', '.join(missing)}")
    if name in POSITIONED_TABLES and ROW not in df.columns:
        df = with_row_position(df)
    absent = {
        c: F.lit(None).cast(column_type(name, c)) for c in SOURCE_COLUMNS.get(name, []) if c not in df.columns
    }
    return typed(name, df.withColumns(absent))


class Sources:
    """Source tables: read lazily from a root folder, or given as staged DataFrames."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {
            name: typed(name, df) for name, df in (frames or {}).items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.root is None:
                raise KeyError(f"source table {name!r} was not staged")
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
