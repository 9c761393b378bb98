"""Collaboration and citation networks: edges, class-to-class flows and citation windows.

Skew: about a tenth of all citation rows may cite one patent.  Every citation job here
aggregates before it joins on the cited number, so that hot number reaches the join as a
handful of pre-counted rows instead of a tenth of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentlake.functions.ids import grant_year, normalize_number
from patentlake.plans.model import PatentTables
from patentlake.plans.outputs import BUILD_CTES_SQL, normalized_sql


def build_coinventor_pairs(inventor_links: DataFrame) -> DataFrame:
    """Pairs of different inventors on the same utility patents: ``inv_a < inv_b``.

    The result holds one row per collaborating pair, so its size is the number of
    co-inventor pairs by definition; repeated links are removed before pairing.
    """
    pairs = inventor_links.select("pid", "inv_id").distinct()
    a = pairs.select("pid", F.col("inv_id").alias("inv_a"))
    b = pairs.select("pid", F.col("inv_id").alias("inv_b"))
    return (
        a.join(b, "pid")
        .where(F.col("inv_a") < F.col("inv_b"))
        .groupBy("inv_a", "inv_b")
        .agg(F.count(F.lit(1)).alias("patents"))
    )


def coinventor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Collaboration edges between inventors with their number of shared patents."""
    return build_coinventor_pairs(PatentTables.at(spark, root).inventor_links)


def build_inventor_assignee_edges(inventor_links: DataFrame, assignee_links: DataFrame) -> DataFrame:
    """``inv_id, asg_id, patents`` for inventors and organisations sharing patents."""
    inv = inventor_links.select("pid", "inv_id").distinct()
    asg = assignee_links.select("pid", "asg_id").distinct()
    return inv.join(asg, "pid").groupBy("inv_id", "asg_id").agg(F.count(F.lit(1)).alias("patents"))


def inventor_assignee_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges between inventors and the organisations owning their utility patents."""
    t = PatentTables.at(spark, root)
    return build_inventor_assignee_edges(t.inventor_links, t.assignee_links)


def build_citing_cited_class_flows(kept: DataFrame, patent_cpc3: DataFrame) -> DataFrame:
    """Citation pairs between subsection classes of the citing and the cited patent."""
    classes_of = patent_cpc3.select("patent_number", "class_id").distinct()
    citing = classes_of.select(
        F.col("patent_number").alias("citing"), F.col("class_id").alias("citing_class_id")
    )
    cited = classes_of.select(
        F.col("patent_number").alias("cited"), F.col("class_id").alias("cited_class_id")
    )
    per_cited = (
        kept.select("citing", "cited")
        .join(citing, "citing")
        .groupBy("citing_class_id", "cited")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_cited.join(cited, "cited")
        .groupBy("citing_class_id", "cited_class_id")
        .agg(F.sum("n").cast("long").alias("citations"))
    )


def citing_cited_class_flows(spark: SparkSession, root: str) -> DataFrame:
    """Citation rows between subsection classes: which classes cite which."""
    t = PatentTables.at(spark, root)
    return build_citing_cited_class_flows(t.kept_citations, t.patent_cpc_level(3))


def build_forward_citations_5y(
    kept: DataFrame, patent_utility_temp: DataFrame, patent: DataFrame
) -> DataFrame:
    """Per utility patent, citations from patents granted 0 to 5 years after it."""
    citing_year = patent.select(
        normalize_number("number").alias("citing"), grant_year("date").alias("citing_year")
    ).where(F.col("citing_year").isNotNull())
    per_year = (
        kept.select("citing", "cited")
        .join(citing_year, "citing")
        .groupBy("cited", "citing_year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cited = patent_utility_temp.select(
        "pid", "patent_no", grant_year("grant_date").alias("cited_year")
    )
    windowed = (
        per_year.join(cited.withColumnRenamed("patent_no", "cited"), "cited")
        .where(
            (F.col("citing_year") - F.col("cited_year") >= 0)
            & (F.col("citing_year") - F.col("cited_year") <= 5)
        )
        .groupBy("pid")
        .agg(F.sum("n").cast("long").alias("citations_5y"))
    )
    return (
        patent_utility_temp.select("pid", "patent_no")
        .join(windowed, "pid", "left")
        .select("pid", "patent_no", F.coalesce("citations_5y", F.lit(0)).alias("citations_5y"))
    )


def forward_citations_5y(spark: SparkSession, root: str) -> DataFrame:
    """Per utility patent, citations received within five calendar years of its grant."""
    t = PatentTables.at(spark, root)
    return build_forward_citations_5y(t.kept_citations, t.patent_utility_temp, t.sources["patent"])


def build_assignee_self_citations(
    kept: DataFrame, patent_utility_temp: DataFrame, assignee_links: DataFrame
) -> DataFrame:
    """Per cited utility patent: citations from utility patents, and those sharing an owner."""
    numbers = patent_utility_temp.select("patent_no", "pid")
    pairs = (
        kept.select("citing", "cited")
        .join(numbers.select(F.col("patent_no").alias("citing"), F.col("pid").alias("citing_pid")), "citing")
        .join(numbers.select(F.col("patent_no").alias("cited"), F.col("pid").alias("cited_pid")), "cited")
        .groupBy("citing_pid", "cited_pid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    owners = assignee_links.select("pid", "asg_id").distinct()
    shared = (
        pairs.select("citing_pid", "cited_pid")
        .join(owners.select(F.col("pid").alias("citing_pid"), "asg_id"), "citing_pid")
        .join(owners.select(F.col("pid").alias("cited_pid"), "asg_id"), ["cited_pid", "asg_id"])
        .select("citing_pid", "cited_pid")
        .distinct()
        .withColumn("self", F.lit(True))
    )
    return (
        pairs.join(shared, ["citing_pid", "cited_pid"], "left")
        .groupBy(F.col("cited_pid").alias("pid"))
        .agg(
            F.sum("n").cast("long").alias("citations"),
            F.coalesce(F.sum(F.when(F.col("self"), F.col("n"))), F.lit(0)).cast("long").alias(
                "self_citations"
            ),
        )
    )


def assignee_self_citations(spark: SparkSession, root: str) -> DataFrame:
    """Per cited utility patent, how many citations come from patents of a shared owner."""
    t = PatentTables.at(spark, root)
    return build_assignee_self_citations(t.kept_citations, t.patent_utility_temp, t.assignee_links)


def build_class_cooccurrence(patent_cpc3: DataFrame) -> DataFrame:
    """``class_a < class_b`` subsection pairs sharing filed utility patents, with counts.

    Memberships are distinct per ``(pid, class_id)``, so a patent has at most one row per
    class of the fixed subsection lookup. The pairs formed within one patent are therefore
    bounded by a constant, however large the tables grow.
    """
    members = patent_cpc3.select("pid", "class_id").distinct()
    a = members.select("pid", F.col("class_id").alias("class_a"))
    b = members.select("pid", F.col("class_id").alias("class_b"))
    return (
        a.join(b, "pid")
        .where(F.col("class_a") < F.col("class_b"))
        .groupBy("class_a", "class_b")
        .agg(F.count(F.lit(1)).alias("patents"))
    )


def class_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of subsection classes assigned together on patents: a class graph."""
    return build_class_cooccurrence(PatentTables.at(spark, root).patent_cpc_level(3))


def build_assignee_citation_flows(
    kept: DataFrame, patent_utility_temp: DataFrame, assignee_links: DataFrame
) -> DataFrame:
    """Citation rows from one organisation's utility patents to another's.

    ``citing_asg_id, cited_asg_id, citations``: each kept citation row between two utility
    patents counts once for every pair of distinct owners of the citing and the cited
    patent; equal ids are self-citations.  Rows are counted per patent pair first, so a
    much-cited patent reaches the owner joins as one row per citing patent.
    """
    numbers = patent_utility_temp.select("patent_no", "pid")
    pairs = (
        kept.select("citing", "cited")
        .join(numbers.select(F.col("patent_no").alias("citing"), F.col("pid").alias("citing_pid")), "citing")
        .join(numbers.select(F.col("patent_no").alias("cited"), F.col("pid").alias("cited_pid")), "cited")
        .groupBy("citing_pid", "cited_pid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    owners = assignee_links.select("pid", "asg_id").distinct()
    by_citing_owner = (
        pairs.join(owners.select(F.col("pid").alias("citing_pid"), F.col("asg_id").alias("citing_asg_id")), "citing_pid")
        .groupBy("citing_asg_id", "cited_pid")
        .agg(F.sum("n").alias("n"))
    )
    return (
        by_citing_owner.join(
            owners.select(F.col("pid").alias("cited_pid"), F.col("asg_id").alias("cited_asg_id")), "cited_pid"
        )
        .groupBy("citing_asg_id", "cited_asg_id")
        .agg(F.sum("n").cast("long").alias("citations"))
    )


def assignee_citation_flows(spark: SparkSession, root: str) -> DataFrame:
    """Weighted organisation citation graph: who cites whose patents, and how often."""
    t = PatentTables.at(spark, root)
    return build_assignee_citation_flows(t.kept_citations, t.patent_utility_temp, t.assignee_links)


def build_citation_lag_by_class(
    kept: DataFrame, patent_utility_temp: DataFrame, patent: DataFrame, patent_cpc3: DataFrame
) -> DataFrame:
    """Grant-year gaps between cited utility patents and their citing patents, per class.

    ``class_id, citations, mean_lag_years, median_lag_years`` over the kept citation rows
    whose citing number has a grant year in the patent table and whose cited number is a
    utility patent with a grant year; the class is the cited patent's subsection.  The
    median is the lower median (rank ``ceil(n/2)``), computed exactly from a per-class
    histogram of lags, which has one row per distinct lag.
    """
    citing_year = patent.select(
        normalize_number("number").alias("citing"), grant_year("date").alias("citing_year")
    ).where(F.col("citing_year").isNotNull())
    per_year = (
        kept.select("citing", "cited")
        .join(citing_year, "citing")
        .groupBy("cited", "citing_year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cited = patent_utility_temp.select(
        F.col("patent_no").alias("cited"), "pid", grant_year("grant_date").alias("cited_year")
    ).where(F.col("cited_year").isNotNull())
    lags = (
        per_year.join(cited, "cited")
        .select("pid", (F.col("citing_year") - F.col("cited_year")).alias("lag"), "n")
        .groupBy("pid", "lag")
        .agg(F.sum("n").alias("n"))
    )
    histogram = (
        lags.join(patent_cpc3.select("pid", "class_id").distinct(), "pid")
        .groupBy("class_id", "lag")
        .agg(F.sum("n").alias("n"))
    )
    running = Window.partitionBy("class_id").orderBy("lag").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("class_id")
    ranked = histogram.select(
        "class_id", "lag", "n",
        F.sum("n").over(running).alias("upto"),
        F.sum("n").over(whole).alias("total"),
        F.sum(F.col("n") * F.col("lag")).over(whole).alias("lag_sum"),
    )
    return (
        ranked.where(F.col("upto") >= F.ceil(F.col("total") / 2))
        .groupBy("class_id")
        .agg(
            F.first("total").cast("long").alias("citations"),
            (F.first("lag_sum") / F.first("total")).cast("double").alias("mean_lag_years"),
            F.min("lag").cast("long").alias("median_lag_years"),
        )
    )


def citation_lag_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per subsection class, how many years after grant its patents get cited."""
    t = PatentTables.at(spark, root)
    return build_citation_lag_by_class(
        t.kept_citations, t.patent_utility_temp, t.sources["patent"], t.patent_cpc_level(3)
    )


def build_inventor_assignee_moves(
    inventor_links: DataFrame, assignee_links: DataFrame, patent_utility_temp: DataFrame, clean_assignee: DataFrame
) -> DataFrame:
    """Consecutive patents of an inventor without a common organisation.

    ``inv_id, from_pid, to_pid, move_date, from_asg_id, from_assignee, to_asg_id, to_assignee``, one row
    for each organisation before and each after.  Patents without an organisation are skipped.
    """
    owners = assignee_links.groupBy("pid").agg(F.collect_set("asg_id").alias("owners"))
    history = (
        inventor_links.select("pid", "inv_id").distinct().join(owners, "pid")
        .join(patent_utility_temp.select("pid", "grant_date"), "pid")
    )
    career = Window.partitionBy("inv_id").orderBy("grant_date", "pid")
    moves = (
        history.withColumns({"from_pid": F.lag("pid").over(career), "before": F.lag("owners").over(career)})
        .where(~F.arrays_overlap("before", "owners"))
        .select("inv_id", "from_pid", F.col("pid").alias("to_pid"), F.col("grant_date").alias("move_date"),
                F.explode("before").alias("from_asg_id"), "owners")
        .withColumn("to_asg_id", F.explode("owners")).drop("owners")
    )
    names = clean_assignee.select("asg_id", "assignee")
    return (
        moves.join(names.toDF("from_asg_id", "from_assignee"), "from_asg_id")
        .join(names.toDF("to_asg_id", "to_assignee"), "to_asg_id")
        .select("inv_id", "from_pid", "to_pid", "move_date", "from_asg_id", "from_assignee", "to_asg_id", "to_assignee")
    )


def inventor_assignee_moves(spark: SparkSession, root: str) -> DataFrame:
    """Inventors whose next utility patent belongs to another organisation."""
    t = PatentTables.at(spark, root)
    return build_inventor_assignee_moves(t.inventor_links, t.assignee_links, t.patent_utility_temp, t.clean_assignee)


# ----- reference SQL ------------------------------------------------------------------------

KEPT_CITATIONS_CTE_SQL = f"""
K AS (
  SELECT {normalized_sql('patent_id')} AS citing, {normalized_sql('citation_id')} AS cited
  FROM uspatentcitation
  WHERE patent_id IS NOT NULL AND NOT regexp_matches(patent_id, '[DPTH]')
    AND citation_id IS NOT NULL)"""

COINVENTOR_PAIRS_SQL = f"""{BUILD_CTES_SQL},
P AS (SELECT DISTINCT pid, inv_id FROM PIL)
SELECT a.inv_id AS inv_a, b.inv_id AS inv_b, count(*) AS patents
FROM P a JOIN P b ON a.pid = b.pid AND a.inv_id < b.inv_id GROUP BY a.inv_id, b.inv_id"""

INVENTOR_ASSIGNEE_EDGES_SQL = f"""{BUILD_CTES_SQL},
PI AS (SELECT DISTINCT pid, inv_id FROM PIL),
PA AS (SELECT DISTINCT pid, asg_id FROM PAL)
SELECT PI.inv_id, PA.asg_id, count(*) AS patents FROM PI JOIN PA ON PI.pid = PA.pid
GROUP BY PI.inv_id, PA.asg_id"""

CITING_CITED_CLASS_FLOWS_SQL = f"""{BUILD_CTES_SQL},{KEPT_CITATIONS_CTE_SQL},
M AS (SELECT DISTINCT patent_number, class_id FROM PC3)
SELECT a.class_id AS citing_class_id, b.class_id AS cited_class_id, count(*) AS citations
FROM K JOIN M a ON a.patent_number = K.citing JOIN M b ON b.patent_number = K.cited
GROUP BY a.class_id, b.class_id"""

FORWARD_CITATIONS_5Y_SQL = f"""{BUILD_CTES_SQL},{KEPT_CITATIONS_CTE_SQL},
Y AS (SELECT {normalized_sql('number')} AS num, TRY_CAST(substring(date, 1, 4) AS INTEGER) AS yr FROM patent),
W AS (
  SELECT T.pid, count(*) AS n
  FROM K JOIN Y ON Y.num = K.citing JOIN T ON T.patent_no = K.cited
  WHERE Y.yr - TRY_CAST(substring(T.grant_date, 1, 4) AS INTEGER) BETWEEN 0 AND 5
  GROUP BY T.pid)
SELECT T.pid, T.patent_no, CAST(coalesce(W.n, 0) AS BIGINT) AS citations_5y
FROM T LEFT JOIN W ON W.pid = T.pid"""

ASSIGNEE_SELF_CITATIONS_SQL = f"""{BUILD_CTES_SQL},{KEPT_CITATIONS_CTE_SQL},
X AS (
  SELECT a.pid AS citing_pid, b.pid AS cited_pid
  FROM K JOIN T a ON a.patent_no = K.citing JOIN T b ON b.patent_no = K.cited),
O AS (SELECT DISTINCT pid, asg_id FROM PAL)
SELECT cited_pid AS pid, count(*) AS citations,
       CAST(sum(CASE WHEN EXISTS (
         SELECT 1 FROM O o1 JOIN O o2 ON o1.asg_id = o2.asg_id
         WHERE o1.pid = X.citing_pid AND o2.pid = X.cited_pid) THEN 1 ELSE 0 END) AS BIGINT)
         AS self_citations
FROM X GROUP BY cited_pid"""

CLASS_COOCCURRENCE_SQL = f"""{BUILD_CTES_SQL},
M AS (SELECT DISTINCT pid, class_id FROM PC3)
SELECT a.class_id AS class_a, b.class_id AS class_b, count(*) AS patents
FROM M a JOIN M b ON a.pid = b.pid AND a.class_id < b.class_id GROUP BY a.class_id, b.class_id"""

ASSIGNEE_CITATION_FLOWS_SQL = f"""{BUILD_CTES_SQL},{KEPT_CITATIONS_CTE_SQL},
O AS (SELECT DISTINCT pid, asg_id FROM PAL)
SELECT oa.asg_id AS citing_asg_id, ob.asg_id AS cited_asg_id, count(*) AS citations
FROM K JOIN T a ON a.patent_no = K.citing JOIN T b ON b.patent_no = K.cited
JOIN O oa ON oa.pid = a.pid JOIN O ob ON ob.pid = b.pid
GROUP BY oa.asg_id, ob.asg_id"""

CITATION_LAG_BY_CLASS_SQL = f"""{BUILD_CTES_SQL},{KEPT_CITATIONS_CTE_SQL},
Y AS (SELECT {normalized_sql('number')} AS num, TRY_CAST(substring(date, 1, 4) AS INTEGER) AS yr
      FROM patent),
L AS (
  SELECT M.class_id, Y.yr - TRY_CAST(substring(T.grant_date, 1, 4) AS INTEGER) AS lag
  FROM K JOIN Y ON Y.num = K.citing JOIN T ON T.patent_no = K.cited
  JOIN (SELECT DISTINCT pid, class_id FROM PC3) M ON M.pid = T.pid
  WHERE Y.yr IS NOT NULL AND TRY_CAST(substring(T.grant_date, 1, 4) AS INTEGER) IS NOT NULL),
R AS (SELECT class_id, lag, row_number() OVER (PARTITION BY class_id ORDER BY lag) AS rk,
             count(*) OVER (PARTITION BY class_id) AS n FROM L)
SELECT class_id, max(n) AS citations, CAST(avg(lag) AS DOUBLE) AS mean_lag_years,
       CAST(min(CASE WHEN rk = CAST(ceil(n / 2.0) AS BIGINT) THEN lag END) AS BIGINT)
         AS median_lag_years
FROM R GROUP BY class_id"""


INVENTOR_ASSIGNEE_MOVES_SQL = f"""{BUILD_CTES_SQL},
O AS (SELECT pid, list(DISTINCT asg_id) AS owners FROM PAL GROUP BY 1),
H AS (
  SELECT inv_id, pid, grant_date, owners, lag(pid) OVER w AS from_pid, lag(owners) OVER w AS before
  FROM (SELECT DISTINCT pid, inv_id FROM PIL) JOIN O USING (pid) JOIN T USING (pid)
  WINDOW w AS (PARTITION BY inv_id ORDER BY grant_date, pid)),
M AS (
  SELECT inv_id, from_pid, pid AS to_pid, grant_date AS move_date, unnest(before) AS from_asg_id, owners
  FROM H WHERE from_pid IS NOT NULL AND NOT list_has_any(before, owners)),
X AS (SELECT * EXCLUDE owners, unnest(owners) AS to_asg_id FROM M)
SELECT inv_id, from_pid, to_pid, move_date, from_asg_id, a.assignee AS from_assignee, to_asg_id, b.assignee AS to_assignee
FROM X JOIN S a ON a.asg_id = from_asg_id JOIN S b ON b.asg_id = to_asg_id"""
