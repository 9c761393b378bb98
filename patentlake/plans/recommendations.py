"""What suits an organisation, and what tells technology classes apart."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentlake.operators.ranking import top_k_per_group
from patentlake.plans.model import PatentTables
from patentlake.plans.outputs import BUILD_CTES_SQL

#: Scores this close count as equal when rows are ranked.
DECIMALS = 9


def class_closeness(members: DataFrame) -> DataFrame:
    """``near, class_id, closeness`` of classes that share patents: cosine of their patent sets.

    A patent has few classes and classes are a fixed lookup, so pairs within a patent are few.
    """
    sizes = members.groupBy("class_id").agg(F.count(F.lit(1)).alias("size"))
    near = members.withColumnRenamed("class_id", "near")
    shared = near.join(members, "pid").where("near != class_id").groupBy("near", "class_id").count()
    return (
        shared.join(sizes, "class_id").join(sizes.toDF("near", "near_size"), "near")
        .select("near", "class_id", (F.col("count") / F.sqrt(F.col("size") * F.col("near_size"))).alias("closeness"))
    )


def build_class_recommendations(patent_cpc3: DataFrame, assignee_links: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` classes without patents of an organisation that lie closest to those it has.

    ``asg_id, class_id, class, score``: the closeness to the organisation's classes, averaged over its
    patents in them.
    """
    members = patent_cpc3.select("pid", "class_id").distinct()
    owned = assignee_links.select("pid", "asg_id").distinct()
    weights = owned.join(members, "pid").groupBy("asg_id", "class_id").agg(F.count(F.lit(1)).alias("weight"))
    totals = weights.groupBy("asg_id").agg(F.sum("weight").alias("total"))
    scores = (
        weights.withColumnRenamed("class_id", "near").join(class_closeness(members), "near")
        .groupBy("asg_id", "class_id").agg(F.sum(F.col("weight") * F.col("closeness")).alias("sum"))
        .join(weights.select("asg_id", "class_id"), ["asg_id", "class_id"], "left_anti")
        .join(totals, "asg_id").select("asg_id", "class_id", (F.col("sum") / F.col("total")).alias("score"))
    )
    best = top_k_per_group(scores, "asg_id", [F.round("score", DECIMALS).desc(), F.col("class_id").asc()], k)
    return best.join(patent_cpc3.select("class_id", "class").distinct(), "class_id").select(
        "asg_id", "class_id", "class", "score"
    )


def assignee_class_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Five subsection classes that each organisation could enter next."""
    t = PatentTables.at(spark, root)
    return build_class_recommendations(t.patent_cpc_level(3), t.assignee_links)


def composed(text: Column) -> Column:
    """Text in Unicode form NFC, so that accents are written one way only."""

    def normalised(texts: pa.Array) -> pa.Array:
        return pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())

    # Text without characters from U+0300 on is in that form already, so it need not go to Python.
    other = F.when(text.rlike(r"[^\x{0}-\x{2FF}]"), text)
    return F.coalesce(F.arrow_udf(normalised, "string")(other), text)


def terms(text: Column) -> Column:
    """The runs of letters of a composed text in lower case; none for null."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)")), F.array().cast("array<string>"))


def build_distinctive_terms(
    patent_cpc3: DataFrame, patent_utility_temp: DataFrame, patent_abstract: DataFrame, k: int = 20
) -> DataFrame:
    """The ``k`` terms of titles and abstracts that most set a class apart.

    ``class_id, term, patents, score``: the share of the class's patents with the term, times the
    logarithm of all patents over those with it.  A patent counts once for a term.
    """
    members = patent_cpc3.select("pid", "class_id").distinct()
    classes = members.groupBy("pid").agg(F.collect_list("class_id").alias("classes"))
    # Title and abstract are kept apart by a line break, which no term crosses.
    text = F.concat_ws("\n", "title", "abstract")
    texts = (
        classes.join(patent_utility_temp.select("pid", "title"), "pid")
        .join(patent_abstract.select("pid", "abstract"), "pid")
        .select("classes", F.explode(F.array_distinct(terms(composed(text)))).alias("term"))
    )
    # Every patent also counts once for no class, so that one pass over the texts gives both counts.
    # Terms recur within a class, so most rows are summed up before the shuffle.
    counted = texts.select("term", F.explode(F.array_append("classes", F.lit(None))).alias("class_id")).groupBy(
        "term", "class_id"
    ).agg(F.count(F.lit(1)).alias("patents"))
    all_patents = F.max(F.when(F.col("class_id").isNull(), F.col("patents"))).over(Window.partitionBy("term"))
    in_class = counted.withColumn("all_patents", all_patents).where("class_id is not null")
    sizes = members.groupBy("class_id").agg(F.count(F.lit(1)).alias("size"))
    total = classes.agg(F.count(F.lit(1)).alias("total"))
    share = F.col("patents") / F.col("size")
    scored = (
        in_class.join(sizes.join(F.broadcast(total)), "class_id")
        .select("class_id", "term", "patents", (share * F.log(F.col("total") / F.col("all_patents"))).alias("score"))
        .where("score > 0")
    )
    return top_k_per_group(scored, "class_id", [F.round("score", DECIMALS).desc(), F.col("term").asc()], k)


def class_distinctive_terms(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary of each subsection class."""
    t = PatentTables.at(spark, root)
    return build_distinctive_terms(t.patent_cpc_level(3), t.patent_utility_temp, t.patent_abstract)


# ----- reference SQL ------------------------------------------------------------------------

ASSIGNEE_CLASS_RECOMMENDATIONS_SQL = f"""{BUILD_CTES_SQL},
M AS (SELECT DISTINCT class_id, "class", pid FROM PC3),
N AS (SELECT class_id, any_value("class") AS "class", count(*) AS n FROM M GROUP BY 1),
CLOSE AS (
  SELECT a.class_id AS b, b.class_id AS c, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS closeness
  FROM M a JOIN M b ON a.pid = b.pid AND a.class_id <> b.class_id
  JOIN N x ON x.class_id = a.class_id JOIN N y ON y.class_id = b.class_id GROUP BY ALL),
W AS (
  SELECT asg_id, class_id, count(*) AS w FROM (SELECT DISTINCT asg_id, pid FROM PAL) o JOIN M ON M.pid = o.pid
  GROUP BY ALL),
SCORES AS (
  SELECT W.asg_id, c AS class_id, sum(w * closeness) / any_value(total) AS score
  FROM W JOIN CLOSE ON b = W.class_id JOIN (SELECT asg_id, sum(w) AS total FROM W GROUP BY 1) v USING (asg_id)
  GROUP BY ALL)
SELECT asg_id, s.class_id, N."class", score
FROM SCORES s JOIN N ON N.class_id = s.class_id
WHERE NOT EXISTS (SELECT 1 FROM W WHERE W.asg_id = s.asg_id AND W.class_id = s.class_id)
QUALIFY row_number() OVER (PARTITION BY asg_id ORDER BY round(score, 9) DESC, s.class_id) <= 5"""

CLASS_DISTINCTIVE_TERMS_SQL = rf"""{BUILD_CTES_SQL},
M AS (SELECT DISTINCT class_id, pid FROM PC3),
B AS (SELECT row_number() OVER () - 1 AS pid, abstract FROM patent),
W AS (
  SELECT DISTINCT pid, unnest(regexp_extract_all(
    lower(nfc_normalize(concat_ws(chr(10), T.title, B.abstract))), '\p{{L}}+')) AS term
  FROM T JOIN B USING (pid) WHERE pid IN (SELECT pid FROM M)),
D AS (SELECT term, count(*) AS d FROM W GROUP BY 1),
N AS (SELECT class_id, count(*) AS n FROM M GROUP BY 1),
X AS (SELECT class_id, term, count(*) AS patents FROM W JOIN M USING (pid) GROUP BY ALL),
SCORES AS (
  SELECT class_id, term, patents, patents / n * ln((SELECT count(DISTINCT pid) FROM M) / d) AS score
  FROM X JOIN D USING (term) JOIN N USING (class_id))
SELECT class_id, term, patents, score FROM SCORES WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY round(score, 9) DESC, term) <= 20"""
