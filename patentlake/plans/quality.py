"""Data-quality reports over the raw sources and the links the build drops.

Every report scans each table once: per-column counters are conditional sums inside a
single aggregation, and the wide result is unpivoted with ``stack`` into one row per
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from patentlake.functions.ids import has_non_utility_letter, is_float_style_number
from patentlake.functions.text import is_blank_text
from patentlake.plans.model import PatentTables
from patentlake.plans.outputs import BUILD_CTES_SQL
from patentlake.sources.tables import SOURCE_COLUMNS, SOURCE_TABLES, table_path


def _counter(condition) -> F.Column:
    return F.sum(F.when(condition, 1).otherwise(0)).cast("long")


def _unpivot(wide: DataFrame, table: str, columns: list[str], metrics: list[str]) -> DataFrame:
    """One wide row of ``<column>__<metric>`` counters -> one row per column."""
    parts = []
    for c in columns:
        parts.append(f"'{c}'")
        parts.extend(f"`{c}__{m}`" for m in metrics)
    stacked = wide.selectExpr(
        "rows", f"stack({len(columns)}, {', '.join(parts)}) AS (column_name, {', '.join(metrics)})"
    )
    return stacked.select(F.lit(table).alias("table_name"), "column_name", "rows", *metrics)


def build_source_quality(table: str, df: DataFrame) -> DataFrame:
    """Rows, nulls, empty and blank text per column of one table."""
    columns = [f.name for f in df.schema.fields if not f.name.startswith("_")]
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        col = F.col(f"`{c}`")
        aggs.append(_counter(col.isNull()).alias(f"{c}__null_count"))
        if c in text:
            aggs.append(_counter(col == "").alias(f"{c}__empty_count"))
            aggs.append(_counter(is_blank_text(col)).alias(f"{c}__blank_count"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__empty_count"))
            aggs.append(F.lit(0).cast("long").alias(f"{c}__blank_count"))
    wide = df.agg(*aggs)
    return _unpivot(wide, table, columns, ["null_count", "empty_count", "blank_count"])


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source table and column: rows, nulls, empty strings and blank strings."""
    frames = [
        build_source_quality(name, spark.read.parquet(table_path(root, name)))
        for name in SOURCE_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Columns that hold patent numbers, per source table.
PATENT_NUMBER_COLUMNS = [
    ("patent", "number"),
    ("application", "patent_id"),
    ("patent_assignee", "patent_id"),
    ("patent_inventor", "patent_id"),
    ("rawinventor", "patent_id"),
    ("uspatentcitation", "patent_id"),
    ("uspatentcitation", "citation_id"),
    ("cpc_current", "patent_id"),
]


def patent_number_report(spark: SparkSession, root: str) -> DataFrame:
    """Per patent-number column: rows, nulls, float-style values repaired, non-utility ids."""
    metrics = ["nulls", "repaired", "non_utility"]
    frames = []
    for table in dict.fromkeys(t for t, _ in PATENT_NUMBER_COLUMNS):
        columns = [c for t, c in PATENT_NUMBER_COLUMNS if t == table]
        df = spark.read.parquet(table_path(root, table))
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            aggs += [
                _counter(F.col(c).isNull()).alias(f"{c}__nulls"),
                _counter(is_float_style_number(c)).alias(f"{c}__repaired"),
                _counter(has_non_utility_letter(c)).alias(f"{c}__non_utility"),
            ]
        frames.append(_unpivot(df.agg(*aggs), table, columns, metrics))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Link and citation rows delivered more than once, with their number of copies.

    Rows are grouped on every column, so nulls group with nulls.
    """
    specs = [
        ("patent_assignee", "assignee_id"),
        ("patent_inventor", "inventor_id"),
        ("uspatentcitation", "uuid"),
    ]
    frames = []
    for table, entity in specs:
        df = spark.read.parquet(table_path(root, table))
        frames.append(
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(
                F.lit(table).alias("source"),
                "patent_id",
                F.col(entity).alias("entity_id"),
                "copies",
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def build_patents_without_application(
    patent_utility_temp: DataFrame, application_dates: DataFrame
) -> DataFrame:
    """Utility patents with no application record (left out of the filed-patent outputs)."""
    return patent_utility_temp.join(
        application_dates.select("patent_no"), "patent_no", "left_anti"
    ).select("pid", "patent_no", "grant_date")


def patents_without_application(spark: SparkSession, root: str) -> DataFrame:
    """Utility patents dropped from the filed-patent outputs for want of an application."""
    t = PatentTables.at(spark, root)
    return build_patents_without_application(t.patent_utility_temp, t.application_dates)


def _dangling(links: DataFrame, patents: DataFrame, entities: DataFrame, key: str, table: str) -> DataFrame:
    # One pass over the links: each join marks what it finds, and links with both marks are left out.
    # Links outnumber patents, so only the patent numbers of a partition are held, not its sorted links.
    numbers = patents.select("patent_no").distinct().withColumn("has_patent", F.lit(True))
    known = entities.select(key).distinct().withColumn("has_entity", F.lit(True))
    marked = links.select("patent_no", key).join(numbers.hint("shuffle_hash"), "patent_no", "left").join(known, key, "left")
    return marked.where("has_patent is null or has_entity is null").select(
        F.lit(table).alias("link_table"),
        "patent_no",
        F.col(key).alias("entity_id"),
        F.when(F.col("has_patent").isNull(), "patent").otherwise("entity").alias("reason"),
    )


def build_dangling_link_report(tables: PatentTables) -> DataFrame:
    """Utility links that resolve to no patent or to no entity, with the reason."""
    return _dangling(
        tables.utility_assignee_links, tables.patent_utility_temp, tables.clean_assignee,
        "asg_str", "patent_assignee",
    ).unionByName(
        _dangling(
            tables.utility_inventor_links, tables.patent_utility_temp, tables.clean_inventor,
            "inv_str", "patent_inventor",
        )
    )


def dangling_link_report(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of utility patent links the resolved link tables drop."""
    return build_dangling_link_report(PatentTables.at(spark, root))


# ----- reference SQL ------------------------------------------------------------------------

PATENTS_WITHOUT_APPLICATION_SQL = f"""{BUILD_CTES_SQL}
SELECT pid, patent_no, grant_date FROM T
WHERE NOT EXISTS (SELECT 1 FROM A WHERE A.patent_no = T.patent_no)"""

DANGLING_LINK_REPORT_SQL = f"""{BUILD_CTES_SQL}
SELECT 'patent_assignee' AS link_table, patent_no, asg_str AS entity_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM T WHERE T.patent_no = L.patent_no) THEN 'patent'
            ELSE 'entity' END AS reason
FROM UAL L
WHERE NOT EXISTS (SELECT 1 FROM T WHERE T.patent_no = L.patent_no)
   OR NOT EXISTS (SELECT 1 FROM S WHERE S.asg_str = L.asg_str)
UNION ALL
SELECT 'patent_inventor', patent_no, inv_str,
       CASE WHEN NOT EXISTS (SELECT 1 FROM T WHERE T.patent_no = L.patent_no) THEN 'patent'
            ELSE 'entity' END
FROM UIL L
WHERE NOT EXISTS (SELECT 1 FROM T WHERE T.patent_no = L.patent_no)
   OR NOT EXISTS (SELECT 1 FROM I WHERE I.inv_str = L.inv_str)"""

REPEATED_ROWS_REPORT_SQL = """
SELECT 'patent_assignee' AS source, patent_id, assignee_id AS entity_id, count(*) AS copies
FROM patent_assignee GROUP BY patent_id, assignee_id, location_id HAVING count(*) > 1
UNION ALL
SELECT 'patent_inventor', patent_id, inventor_id, count(*)
FROM patent_inventor GROUP BY patent_id, inventor_id, location_id HAVING count(*) > 1
UNION ALL
SELECT 'uspatentcitation', patent_id, uuid, count(*)
FROM uspatentcitation
GROUP BY uuid, patent_id, citation_id, date, name, kind, country, category, sequence
HAVING count(*) > 1"""


def _number_report_sql(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       CAST(count(*) - count({column}) AS BIGINT) AS nulls,
       CAST(sum(CASE WHEN regexp_matches({column}, '^([0-9]+)\\.0+$') THEN 1 ELSE 0 END) AS BIGINT)
         AS repaired,
       CAST(sum(CASE WHEN {column} IS NOT NULL AND regexp_matches({column}, '[DPTH]') THEN 1
                     ELSE 0 END) AS BIGINT) AS non_utility
FROM {table}"""


PATENT_NUMBER_REPORT_SQL = " UNION ALL ".join(
    _number_report_sql(t, c) for t, c in PATENT_NUMBER_COLUMNS
)


# Source columns that are not text, for the reference SQL of the quality report.
_NON_TEXT_COLUMNS = {
    ("patent", "num_claims"),
    ("rawinventor", "sequence"),
    ("geo_location", "latitude"),
    ("geo_location", "longitude"),
    ("uspatentcitation", "sequence"),
    ("cpc_current", "sequence"),
    ("cpc_lookup", "id"),
    ("cpc_lookup", "level"),
}


def _quality_sql(table: str, column: str) -> str:
    if (table, column) in _NON_TEXT_COLUMNS:
        empty = blank = "CAST(0 AS BIGINT)"
    else:
        empty = f'CAST(sum(CASE WHEN "{column}" = \'\' THEN 1 ELSE 0 END) AS BIGINT)'
        blank = (
            f"CAST(sum(CASE WHEN regexp_matches(\"{column}\", '^[ \\t\\n\\r]+$') "
            "THEN 1 ELSE 0 END) AS BIGINT)"
        )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       CAST(count(*) - count("{column}") AS BIGINT) AS null_count,
       coalesce({empty}, 0) AS empty_count, coalesce({blank}, 0) AS blank_count
FROM {table}"""


SOURCE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _quality_sql(t, c) for t, cols in SOURCE_COLUMNS.items() for c in cols
)
