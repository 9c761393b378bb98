"""Where inventors and assignees are: first-inventor locations and last known locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlake.functions.ids import is_utility_id, normalize_number
from patentlake.operators.ranking import latest_per_key


def build_patent_extra_info(
    rawinventor: DataFrame, rawlocation: DataFrame, patent_utility: DataFrame
) -> DataFrame:
    """City, state and country of each filed utility patent's first-listed inventor.

    ``patent_no, patent_first_inv_city, patent_first_inv_state, patent_first_inv_country,
    pid``.  Missing parts become ``''``; a patent with two first inventors or two
    application records yields several rows.
    """
    first = rawinventor.where((F.col("sequence") == 0) & is_utility_id("patent_id")).select(
        normalize_number("patent_id").alias("patent_no"), "rawlocation_id"
    )
    places = rawlocation.select(
        F.col("id").alias("rawlocation_id"),
        F.coalesce(F.col("city"), F.lit("")).alias("patent_first_inv_city"),
        F.coalesce(F.col("state"), F.lit("")).alias("patent_first_inv_state"),
        F.coalesce(F.col("country"), F.lit("")).alias("patent_first_inv_country"),
    )
    return (
        first.join(places, "rawlocation_id")
        .join(patent_utility.select("patent_no", "pid"), "patent_no")
        .select(
            "patent_no",
            "patent_first_inv_city",
            "patent_first_inv_state",
            "patent_first_inv_country",
            "pid",
        )
    )


def geo_places(geo_location: DataFrame) -> DataFrame:
    return geo_location.select(F.col("id").alias("location_id"), "city", "state", "country")


def build_inventor_lastknown_location(
    utility_inventor_links: DataFrame,
    patent_utility_temp: DataFrame,
    application_dates: DataFrame,
    geo_location: DataFrame,
    clean_inventor: DataFrame,
) -> DataFrame:
    """Each inventor's location on their most recently granted filed utility patent.

    ``inv_id, inv_str, name_first, name_last, city, state, country``.  The location comes
    from the chosen link only; an unknown or missing location gives nulls.

    The patent join carries ``pid`` and ``grant_date``, and the restriction to filed
    patents is a semi-join on the same ``patent_no`` partitioning.  The latest link is
    chosen per ``inv_str`` before the inventor table is joined.  The ranking's shuffle
    therefore carries a map-side partial limit, so an inventor on a large share of all links
    is reduced to one row per map task. The inventor join then sees one row per inventor.
    Links whose inventor is unknown drop out in that join, as they would earlier.
    """
    candidates = utility_inventor_links.join(
        patent_utility_temp.select("patent_no", "pid", "grant_date"), "patent_no"
    ).join(application_dates.select("patent_no"), "patent_no", "left_semi")
    latest = latest_per_key(
        candidates,
        "inv_str",
        [
            F.col("grant_date").desc_nulls_last(),
            F.col("pid").asc(),
            F.col("location_id").asc_nulls_last(),
        ],
    )
    return (
        latest.join(clean_inventor.select("inv_str", "inv_id", "name_first", "name_last"), "inv_str")
        .join(geo_places(geo_location), "location_id", "left")
        .select("inv_id", "inv_str", "name_first", "name_last", "city", "state", "country")
    )


def build_assignee_lastknown_location(
    utility_assignee_links: DataFrame,
    patent_utility_temp: DataFrame,
    geo_location: DataFrame,
    clean_assignee: DataFrame,
) -> DataFrame:
    """Each organisation's location on its most recently granted utility patent.

    ``asg_id, assignee, city, state, country``; one row per assignee with a resolved link.
    As for inventors, the latest link is chosen per ``asg_str`` (with a map-side partial
    limit) before the organisation table is joined, which also drops individuals.
    """
    candidates = utility_assignee_links.join(
        patent_utility_temp.select("patent_no", "pid", "grant_date"), "patent_no"
    )
    latest = latest_per_key(
        candidates,
        "asg_str",
        [
            F.col("grant_date").desc_nulls_last(),
            F.col("pid").asc(),
            F.col("location_id").asc_nulls_last(),
        ],
    )
    return (
        latest.join(clean_assignee.select("asg_str", "asg_id", "assignee"), "asg_str")
        .join(geo_places(geo_location), "location_id", "left")
        .select("asg_id", "assignee", "city", "state", "country")
    )
