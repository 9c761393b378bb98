"""Organisation name variants: assignee ids that name the same organisation.

Names are matched on a key that folds case, turns punctuation into space, collapses white
space and drops trailing legal-form words; the key is compared under the ``UNICODE_CI_AI``
collation, so accented and unaccented spellings (precomposed or decomposed) match.  The
grouping is an aggregation on that key followed by a join back, so a group of any size is
handled without gathering its members in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.functions.text import organisation_key
from patentlake.sources.tables import read_table


def build_assignee_name_variants(assignee: DataFrame) -> DataFrame:
    """Every organisation assignee with its variant group.

    ``asg_str, organization, variant_group, variants``: ``variant_group`` is the least
    assignee id among the ids whose names match, ``variants`` the number of such ids.
    Names that are empty after normalising form no group.
    """
    orgs = assignee.where(F.col("organization").isNotNull()).select(
        F.col("id").alias("asg_str"), "organization", organisation_key("organization").alias("name_key")
    ).where(F.col("name_key") != "")
    groups = orgs.groupBy("name_key").agg(
        F.min("asg_str").alias("variant_group"), F.count(F.lit(1)).alias("variants")
    )
    return orgs.join(groups, "name_key").select("asg_str", "organization", "variant_group", "variants")


def assignee_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Assignee ids grouped by the organisation their names denote."""
    return build_assignee_name_variants(read_table(spark, root, "assignee"))
