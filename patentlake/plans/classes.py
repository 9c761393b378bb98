"""Classification builders: class membership, per-class patent facts, counts and top 5s.

Two levels of the Cooperative Patent Classification are used: level 3 is the subsection
(``A01``), level 4 the group (``A01B``).  Each level is made distinct on its own, so a patent
in two groups of one subsection is a single subsection member, and subsection counts are
not sums of group counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlake.functions.ids import normalize_number
from patentlake.operators.counting import paired_row_counts, row_counts
from patentlake.operators.ranking import top_k_per_group

LEVEL_CODE_COLUMN = {3: "subsection_id", 4: "group_id"}

PATENT_INFO_COLUMNS = [
    "pid", "app_date", "grant_date", "patent_forward_citations", "class_id", "title",
]
PATENT_TOP5_COLUMNS = [
    "pid", "app_date", "grant_date", "patent_forward_citations", "class_id", "class", "title",
    "patent_number",
]


def _check_level(level: int) -> str:
    if level not in LEVEL_CODE_COLUMN:
        raise ValueError(f"classification level must be 3 or 4, not {level!r}")
    return LEVEL_CODE_COLUMN[level]


def build_patent_cpc(cpc_current: DataFrame, patent_utility: DataFrame) -> DataFrame:
    """Distinct codes of each filed utility patent: ``patent_no, subsection_id, group_id, pid``.

    The distinct runs before the join, on the normalised patent number; codes unknown to the
    lookup stay.  It de-duplicates on the map side before its shuffle, so repeated copies of
    one classification row are collapsed where they are read.
    """
    triples = cpc_current.select(
        normalize_number("patent_id").alias("patent_no"), "subsection_id", "group_id"
    ).distinct()
    return triples.join(patent_utility.select("patent_no", "pid"), "patent_no").select(
        "patent_no", "subsection_id", "group_id", "pid"
    )


def class_lookup(cpc_lookup: DataFrame, level: int) -> DataFrame:
    """``class, class_id`` of one level."""
    _check_level(level)
    return cpc_lookup.where(F.col("level") == level).select(
        "class", F.col("id").cast("long").alias("class_id")
    )


def build_patent_cpc_level(patent_cpc: DataFrame, cpc_lookup: DataFrame, level: int) -> DataFrame:
    """Class membership at one level: ``pid, patent_number, class, class_id``."""
    code = _check_level(level)
    members = patent_cpc.select("pid", "patent_no", F.col(code).alias("class")).distinct()
    return members.join(class_lookup(cpc_lookup, level), "class").select(
        "pid", F.col("patent_no").alias("patent_number"), "class", "class_id"
    )


def build_class_patents(patent_utility: DataFrame, patent_cpc_level: DataFrame) -> DataFrame:
    """Per-class patent facts with class code and number kept for rankings.

    ``pid, app_date, grant_date, patent_forward_citations, class_id, title, class,
    patent_number``; a patent with two application records appears twice per class.
    """
    return patent_utility.join(patent_cpc_level, "pid").select(
        *PATENT_INFO_COLUMNS, "class", "patent_number"
    )


def build_patent_info_top5(class_patents: DataFrame, by: str) -> DataFrame:
    """The five newest (``by='grant_date'``) or most cited (``by='citation'``) per class."""
    if by == "grant_date":
        first = F.col("grant_date").desc_nulls_last()
    elif by == "citation":
        first = F.col("patent_forward_citations").desc()
    else:
        raise ValueError(f"unknown ranking {by!r}: use 'grant_date' or 'citation'")
    ranked = top_k_per_group(
        class_patents,
        "class_id",
        [first, F.col("pid").asc(), F.col("app_date").asc_nulls_last()],
    )
    return ranked.select(*PATENT_TOP5_COLUMNS)


def rows_by_patent(df: DataFrame, *groups: str) -> DataFrame:
    """Rows per patent and group, kept together by patent for the counts of pairs below."""
    return row_counts(df, "pid", groups).repartition("pid")


def class_members(class_patents: DataFrame) -> DataFrame:
    """Rows of the per-class patent table per patent and class."""
    return rows_by_patent(class_patents, "class_id", "class")


def build_class_counts(class_members: DataFrame, entity_rows: DataFrame, entity: str) -> DataFrame:
    """Pairs of class rows and entity rows of one patent: ``class_id, class, <entity>, cnts`` (no names).

    Both sides come from :func:`rows_by_patent`.  For countries, ``''`` is a country.
    """
    return paired_row_counts(class_members, entity_rows, "pid", ["class_id", "class"], [entity])


def name_assignee_counts(counts: DataFrame, clean_assignee: DataFrame) -> DataFrame:
    return counts.join(clean_assignee.select("asg_id", "assignee"), "asg_id").select(
        "class_id", "class", "asg_id", "assignee", "cnts"
    )


def name_inventor_counts(counts: DataFrame, clean_inventor: DataFrame) -> DataFrame:
    return counts.join(
        clean_inventor.select("inv_id", "name_first", "name_last"), "inv_id"
    ).select("class_id", "class", "inv_id", "name_first", "name_last", "cnts")


def top5_by_count(counts: DataFrame, tie_column: str) -> DataFrame:
    """The five rows with most ``cnts`` per class; ties go to the smaller ``tie_column``."""
    return top_k_per_group(
        counts, "class_id", [F.col("cnts").desc(), F.col(tie_column).asc()]
    )
