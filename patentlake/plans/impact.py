"""What patents do to the work around them: disruption, generality and originality.

Citations count once here, however often a row repeats, and a patent citing itself does not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentlake.functions.ids import grant_year
from patentlake.plans.model import PatentTables
from patentlake.plans.networks import KEPT_CITATIONS_CTE_SQL
from patentlake.plans.outputs import BUILD_CTES_SQL

#: References with more citing patents than this are not expanded for each patent that cites them.
MUCH_CITED = 1000


def citation_pairs(kept: DataFrame) -> DataFrame:
    """Distinct ``citing, cited`` numbers of different patents."""
    return kept.where("citing != cited").select("citing", "cited").distinct()


def _in_window(years: int) -> Column:
    """Whether the later patent was granted after the earlier, at most ``years`` calendar years on."""
    return (F.col("later_date") > F.col("date")) & (F.col("later_year") - F.col("year") <= years)


def build_disruption_index(
    kept: DataFrame, patent_utility_temp: DataFrame, years: int = 5, much_cited: int = MUCH_CITED
) -> DataFrame:
    """Whether later patents cite a patent instead of what it builds on, or together with it.

    ``pid, patent_no, only_focal, focal_and_references, only_references, cd5``.  Counted are utility
    patents granted after the patent within ``years`` calendar years.

    Later patents that share a reference with a patent are found by joining on the reference.  That
    would pair up all citing patents of a much-cited one.  The much-cited references of a patent are
    therefore taken as a set.  The patents that cite any of a set are listed and counted by date once,
    for all patents with this set; only whether single patents are among them is looked up.
    """
    patents = patent_utility_temp.select(
        "pid", "patent_no", F.col("grant_date").alias("date"), grant_year("grant_date").alias("year")
    )
    cites = citation_pairs(kept).join(patents.withColumnRenamed("patent_no", "citing"), "citing").select(
        "pid", "date", "year", F.col("cited").alias("reference")
    )
    later = cites.select(
        "reference", F.col("pid").alias("later"), F.col("date").alias("later_date"), F.col("year").alias("later_year")
    )
    popular = cites.groupBy("reference").count().where(F.col("count") > much_cited).select("reference")

    # Sets of much-cited references, and the patents that cite any of a set.
    crowds = (
        cites.join(popular, "reference").groupBy("pid", "date", "year")
        .agg(F.array_join(F.sort_array(F.collect_set("reference")), " ").alias("crowd"))
    )
    members = (
        crowds.select("crowd").distinct().withColumn("reference", F.explode(F.split("crowd", " ")))
        .join(later, "reference").select("crowd", "later", "later_date", "later_year").distinct()
    )
    by_date = members.groupBy("crowd", "later_year", "later_date").agg(F.count(F.lit(1)).alias("n"))
    same_year = Window.partitionBy("crowd", "later_year").orderBy(F.col("later_date").desc())
    in_year = by_date.groupBy("crowd", "later_year").agg(F.sum("n").alias("n"))
    next_years = Window.partitionBy("crowd").orderBy("later_year").rangeBetween(1, years)
    after_date = by_date.select(
        "crowd", F.col("later_year").alias("year"), F.col("later_date").alias("date"),
        F.coalesce(F.sum("n").over(same_year.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("this_year"),
    )
    after_year = in_year.select(
        "crowd", F.col("later_year").alias("year"),
        F.coalesce(F.sum("n").over(next_years), F.lit(0)).alias("next_years"),
    )
    # A patent cites its own set, so its date is among those of the set.
    crowd_counts = (
        crowds.join(after_date, ["crowd", "year", "date"]).join(after_year, ["crowd", "year"])
        .select("pid", (F.col("this_year") + F.col("next_years")).alias("in_crowd"))
    )

    direct = (
        later.join(patents.withColumnRenamed("patent_no", "reference"), "reference")
        .where(_in_window(years)).select("pid", "later", F.lit(1).alias("focal"), F.lit(0).alias("shares"))
    )
    shared = (
        cites.join(popular, "reference", "left_anti").join(later, "reference")
        .where(_in_window(years)).select("pid", "later", F.lit(0).alias("focal"), F.lit(1).alias("shares"))
    )
    pairs = direct.unionByName(shared).groupBy("pid", "later").agg(
        F.max("focal").alias("focal"), F.max("shares").alias("shares")
    )
    looked_up = (
        pairs.join(crowds.select("pid", "crowd"), "pid", "left")
        .join(members.select("crowd", "later", F.lit(1).alias("among")), ["crowd", "later"], "left")
        .select("pid", F.col("focal") == 1, F.col("shares") == 1, F.col("among").isNotNull())
        .toDF("pid", "focal", "shares", "among")
    )
    counts = looked_up.groupBy("pid").agg(
        F.expr("count_if(focal AND NOT shares AND NOT among)").alias("only_focal"),
        F.expr("count_if(focal AND (shares OR among))").alias("focal_and_references"),
        F.expr("count_if(NOT focal AND shares AND NOT among)").alias("beside_crowd"),
        F.expr("count_if(focal AND among)").alias("focal_in_crowd"),
    )
    zero = F.lit(0).cast("long")
    found = patents.join(counts, "pid", "left").join(crowd_counts, "pid", "left").select(
        "pid", "patent_no",
        F.coalesce("only_focal", zero).alias("only_focal"),
        F.coalesce("focal_and_references", zero).alias("focal_and_references"),
        (F.coalesce("beside_crowd", zero) + F.coalesce("in_crowd", zero) - F.coalesce("focal_in_crowd", zero)).alias(
            "only_references"
        ),
    )
    total = F.col("only_focal") + F.col("focal_and_references") + F.col("only_references")
    return found.withColumn(
        "cd5", F.when(total > 0, (F.col("only_focal") - F.col("focal_and_references")) / total)
    )


def patent_disruption_index(spark: SparkSession, root: str) -> DataFrame:
    """Five-year disruption index of every utility patent."""
    t = PatentTables.at(spark, root)
    return build_disruption_index(t.kept_citations, t.patent_utility_temp)


def _class_spread(pairs: DataFrame, patent_cpc3: DataFrame, of: str, over: str, measure: str, patents: str) -> DataFrame:
    """How widely the patents ``over`` which each patent ``of`` is cited, or which it cites, spread.

    Histograms are formed before patents meet their own rows, so a much-cited patent leaves every
    task as one row for each class.
    """
    classes = patent_cpc3.select("patent_number", "class_id").distinct()
    first = Window.partitionBy("patent_number").orderBy("class_id")
    # One class of every patent stands for the patent when patents are counted.
    marked = classes.select(
        F.col("patent_number").alias(over), "class_id", (F.row_number().over(first) == 1).cast("long").alias("patent")
    )
    histogram = pairs.join(marked, over).groupBy(of, "class_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("patent").alias("patents")
    )
    n = F.sum("n").cast("double")
    return histogram.groupBy(F.col(of).alias("patent_no")).agg(
        F.sum("patents").alias(patents), (1 - F.sum(F.col("n") * F.col("n")) / (n * n)).alias(measure)
    )


def build_generality_originality(
    kept: DataFrame, patent_utility_temp: DataFrame, patent_cpc3: DataFrame
) -> DataFrame:
    """Class concentration of the patents citing each utility patent, and of those it cites.

    ``pid, patent_no, citing_patents, generality, cited_patents, originality``.  A measure is 0 if all
    have one class, nears 1 the wider they spread, and is null if none has a class.
    """
    pairs = citation_pairs(kept)
    generality = _class_spread(pairs, patent_cpc3, "cited", "citing", "generality", "citing_patents")
    originality = _class_spread(pairs, patent_cpc3, "citing", "cited", "originality", "cited_patents")
    zero = F.lit(0).cast("long")
    return (
        patent_utility_temp.select("pid", "patent_no")
        .join(generality, "patent_no", "left").join(originality, "patent_no", "left")
        .select(
            "pid", "patent_no", F.coalesce("citing_patents", zero).alias("citing_patents"), "generality",
            F.coalesce("cited_patents", zero).alias("cited_patents"), "originality",
        )
    )


def patent_generality_originality(spark: SparkSession, root: str) -> DataFrame:
    """Breadth over technology classes of the patents citing and cited by every utility patent."""
    t = PatentTables.at(spark, root)
    return build_generality_originality(t.kept_citations, t.patent_utility_temp, t.patent_cpc_level(3))


# ----- reference SQL ------------------------------------------------------------------------

PATENT_DISRUPTION_INDEX_SQL = f"""{BUILD_CTES_SQL},{KEPT_CITATIONS_CTE_SQL},
D AS (SELECT DISTINCT citing, cited FROM K WHERE citing <> cited),
G AS (SELECT pid, patent_no, grant_date AS d, TRY_CAST(substr(grant_date, 1, 4) AS INT) AS y FROM T),
R AS (SELECT G.pid, G.d, G.y, D.cited FROM G JOIN D ON D.citing = G.patent_no),
FOCAL AS (
  SELECT G.pid, R.pid AS later FROM G JOIN R ON R.cited = G.patent_no AND R.d > G.d AND R.y - G.y <= 5),
SHARED AS (
  SELECT DISTINCT a.pid, b.pid AS later FROM R a JOIN R b ON a.cited = b.cited AND b.d > a.d AND b.y - a.y <= 5),
N AS (
  SELECT coalesce(f.pid, s.pid) AS pid, count(*) FILTER (s.pid IS NULL) AS only_focal,
         count(*) FILTER (f.pid IS NOT NULL AND s.pid IS NOT NULL) AS focal_and_references,
         count(*) FILTER (f.pid IS NULL) AS only_references, count(*) AS total
  FROM FOCAL f FULL JOIN SHARED s ON f.pid = s.pid AND f.later = s.later GROUP BY 1)
SELECT G.pid, G.patent_no, coalesce(only_focal, 0) AS only_focal,
       coalesce(focal_and_references, 0) AS focal_and_references, coalesce(only_references, 0) AS only_references,
       (only_focal - focal_and_references) / total AS cd5
FROM G LEFT JOIN N ON N.pid = G.pid"""

PATENT_GENERALITY_ORIGINALITY_SQL = f"""{BUILD_CTES_SQL},{KEPT_CITATIONS_CTE_SQL},
D AS (SELECT DISTINCT citing, cited FROM K WHERE citing <> cited),
CL AS (SELECT DISTINCT patent_number, class_id FROM PC3),
BOTH_WAYS AS (
  SELECT cited AS patent_no, citing AS other, 'g' AS way FROM D
  UNION ALL SELECT citing, cited, 'o' FROM D),
H AS (
  SELECT patent_no, way, class_id, count(*) AS n FROM BOTH_WAYS JOIN CL ON CL.patent_number = other GROUP BY ALL),
M AS (SELECT patent_no, way, 1 - sum(n * n) / (sum(n) * sum(n)) AS spread FROM H GROUP BY ALL),
O AS (
  SELECT patent_no, way, count(DISTINCT other) AS others
  FROM BOTH_WAYS JOIN CL ON CL.patent_number = other GROUP BY ALL)
SELECT T.pid, T.patent_no, coalesce(og.others, 0) AS citing_patents, mg.spread AS generality,
       coalesce(oo.others, 0) AS cited_patents, mo.spread AS originality
FROM T LEFT JOIN M mg ON mg.patent_no = T.patent_no AND mg.way = 'g'
LEFT JOIN M mo ON mo.patent_no = T.patent_no AND mo.way = 'o'
LEFT JOIN O og ON og.patent_no = T.patent_no AND og.way = 'g'
LEFT JOIN O oo ON oo.patent_no = T.patent_no AND oo.way = 'o'"""
