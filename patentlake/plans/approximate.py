"""Approximate statistics that trade exactness for single-pass, mergeable aggregation.

* distinct inventors per class: an HLL sketch per class (``hll_sketch_agg``).  Sketches
  merge map-side, so no (class, inventor) distinct shuffle is needed; with ``lg_k = 14``
  the relative standard error is about 0.8%, and small classes are counted exactly because
  the sketch keeps individual hashes until it fills.
* median forward citations per class: ``percentile_approx`` with rank error at most
  ``n / accuracy``.
* most cited patents: counts are a partial-then-final aggregate, and the top list is a
  ``TakeOrderedAndProject`` (per-partition top-k, then a merge), so nothing but the list
  reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.plans.model import PatentTables
from patentlake.plans.outputs import BUILD_CTES_SQL

HLL_LG_K = 14
MEDIAN_ACCURACY = 10_000
TOP_CITED = 100


def build_approx_distinct_inventors(class_patents: DataFrame, inventor_links: DataFrame) -> DataFrame:
    """``class_id, approx_inventors`` over the class-row and inventor-link pairs."""
    pairs = class_patents.select("pid", "class_id").join(
        inventor_links.select("pid", "inv_id"), "pid"
    )
    return pairs.groupBy("class_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("inv_id", HLL_LG_K)).cast("double").alias(
            "approx_inventors"
        )
    )


def approx_distinct_inventors_per_class(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct inventors per group class."""
    t = PatentTables.at(spark, root)
    return build_approx_distinct_inventors(t.class_patents(4), t.inventor_links)


def build_approx_citation_median(patent_info: DataFrame) -> DataFrame:
    """``class_id, patents, median_citations`` over distinct class patent facts."""
    facts = patent_info.select("class_id", "pid", "patent_forward_citations").distinct()
    return facts.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("patents"),
        F.percentile_approx("patent_forward_citations", 0.5, MEDIAN_ACCURACY)
        .cast("long")
        .alias("median_citations"),
    )


def approx_citation_median_per_class(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median forward citations of the patents in each subsection class."""
    return build_approx_citation_median(PatentTables.at(spark, root).patent_info(3))


def build_approx_top_cited(patn_citation: DataFrame, k: int = TOP_CITED) -> DataFrame:
    """The ``k`` most cited numbers with their counts; ties go to the smaller number."""
    return (
        patn_citation.orderBy(F.col("counts").desc(), F.col("patent_no").asc())
        .limit(k)
        .select("patent_no", F.col("counts").cast("double").alias("approx_counts"))
    )


def approx_top_cited(spark: SparkSession, root: str) -> DataFrame:
    """The most cited patent numbers with their citation counts."""
    return build_approx_top_cited(PatentTables.at(spark, root).patn_citation)


# Exact statements of what the approximations estimate, for tests.
EXACT_DISTINCT_INVENTORS_SQL = f"""{BUILD_CTES_SQL}
SELECT R.class_id, CAST(count(DISTINCT P.inv_id) AS DOUBLE) AS approx_inventors
FROM R4 R JOIN PIL P ON P.pid = R.pid GROUP BY R.class_id"""

EXACT_CITATION_RANKS_SQL = f"""{BUILD_CTES_SQL}
SELECT class_id, patent_forward_citations,
       row_number() OVER (PARTITION BY class_id ORDER BY patent_forward_citations) AS rnk,
       count(*) OVER (PARTITION BY class_id) AS n
FROM (SELECT DISTINCT class_id, pid, patent_forward_citations FROM R3)"""
