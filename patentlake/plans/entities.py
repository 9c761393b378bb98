"""Cleaned patents, entities and links with integer keys, and forward citation counts.

Builders take DataFrames and return DataFrames; nothing here runs an action.

Keys: ``pid``, ``asg_id`` and ``inv_id`` are the row positions of the source rows (see
``patentlake.sources.tables``), taken before filtering so that they never change when the
filters do.  Patent numbers are normalised on every column that holds one, so ids written
float-style (``10000000.0``) still join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlake.functions.ids import is_utility_id, normalize_number
from patentlake.operators.counting import group_count


def build_clean_assignee(assignee: DataFrame) -> DataFrame:
    """Organisation assignees: ``asg_str, assignee, asg_id``.

    Individuals (null organisation) and rows with an empty name are dropped; names are kept
    exactly as delivered, so spelling variants stay separate rows.
    """
    org = F.col("organization")
    return assignee.where(org.isNotNull() & (org != "")).select(
        F.col("id").alias("asg_str"),
        org.alias("assignee"),
        F.col("_row").alias("asg_id"),
    )


def build_clean_inventor(inventor: DataFrame) -> DataFrame:
    """Every inventor: ``inv_str, name_first, name_last, inv_id``."""
    return inventor.select(
        F.col("id").alias("inv_str"),
        "name_first",
        "name_last",
        F.col("_row").alias("inv_id"),
    )


def build_utility_links(links: DataFrame, entity_column: str, entity_name: str) -> DataFrame:
    """Link rows whose patent id is a utility id: ``patent_no, <entity_name>, location_id``.

    Repeated link rows stay repeated; links to unknown entities stay.
    """
    return links.where(is_utility_id("patent_id")).select(
        normalize_number("patent_id").alias("patent_no"),
        F.col(entity_column).alias(entity_name),
        "location_id",
    )


def utility_patents(patent: DataFrame) -> DataFrame:
    """Patent rows of type exactly ``utility`` (case and spaces matter)."""
    return patent.where(F.col("type") == "utility")


def build_patent_utility_temp(patent: DataFrame) -> DataFrame:
    """Utility patents: ``pid, patent_no, grant_date, title``."""
    return utility_patents(patent).select(
        F.col("_row").alias("pid"),
        normalize_number("number").alias("patent_no"),
        F.col("date").alias("grant_date"),
        "title",
    )


def build_patent_abstract(patent: DataFrame) -> DataFrame:
    """Abstracts of utility patents: ``pid, patent_number, abstract`` (text untouched)."""
    return utility_patents(patent).select(
        F.col("_row").alias("pid"),
        normalize_number("number").alias("patent_number"),
        "abstract",
    )


def build_application_dates(application: DataFrame) -> DataFrame:
    """One row per application record of any patent type: ``patent_no, app_date``."""
    return application.select(
        normalize_number("patent_id").alias("patent_no"),
        F.col("date").alias("app_date"),
    )


def kept_citations(citation: DataFrame, *extra: str) -> DataFrame:
    """Citation rows made by utility or reissue patents, both ids normalised.

    Returns ``citing, cited`` plus any ``extra`` source columns; rows with a null cited id
    are dropped because they can name no patent.
    """
    return citation.where(
        is_utility_id("patent_id") & F.col("citation_id").isNotNull()
    ).select(
        normalize_number("patent_id").alias("citing"),
        normalize_number("citation_id").alias("cited"),
        *extra,
    )


def build_patn_citation(citation: DataFrame) -> DataFrame:
    """Forward citations per cited number: ``patent_no, counts``.

    Every kept row counts, re-sent copies included.  The count is a partial-then-final
    hash aggregate, so a patent cited by a large share of all rows is reduced on the map
    side before the shuffle.
    """
    cited = kept_citations(citation).select(F.col("cited").alias("patent_no"))
    return group_count(cited, ["patent_no"], "counts")


def build_patent_utility(
    patent_utility_temp: DataFrame, application_dates: DataFrame, patn_citation: DataFrame
) -> DataFrame:
    """Filed utility patents with forward citations.

    ``pid, patent_no, grant_date, title, app_date, patent_forward_citations``; one row per
    (patent, application record) pair, uncited patents get 0.
    """
    return (
        patent_utility_temp.join(application_dates, "patent_no")
        .join(patn_citation, "patent_no", "left")
        .select(
            "pid",
            "patent_no",
            "grant_date",
            "title",
            "app_date",
            F.coalesce(F.col("counts"), F.lit(0)).cast("long").alias("patent_forward_citations"),
        )
    )


def resolve_links(
    links: DataFrame,
    patent_utility_temp: DataFrame,
    entities: DataFrame,
    entity_str: str,
    entity_id: str,
) -> DataFrame:
    """Replace both natural keys of a link with integer keys; dangling links drop out.

    Returns ``pid, patent_number, <entity_id>, <entity_str>, location_id``.
    """
    return (
        links.join(patent_utility_temp.select("patent_no", "pid"), "patent_no")
        .join(entities.select(entity_str, entity_id), entity_str)
        .select(
            "pid",
            F.col("patent_no").alias("patent_number"),
            entity_id,
            entity_str,
            "location_id",
        )
    )
