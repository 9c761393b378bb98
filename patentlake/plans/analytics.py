"""Analytics over the preprocessed tables: who patents what, where, and how often cited.

Each ``build_*`` function takes DataFrames; each job of ``(spark, root)`` wires it to the
shared build in :class:`~patentlake.plans.model.PatentTables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.functions.ids import grant_year
from patentlake.operators.ranking import top_k_per_group
from patentlake.plans import classes, geography
from patentlake.plans.model import PatentTables
from patentlake.plans.outputs import BUILD_CTES_SQL


def _level_frames(make) -> DataFrame:
    """Union of ``make(level)`` for levels 3 and 4, with a ``level`` column first."""
    frames = [make(level).withColumn("level", F.lit(level).cast("int")) for level in (3, 4)]
    out = frames[0].unionByName(frames[1])
    return out.select("level", *[c for c in out.columns if c != "level"])


# ----- per entity ---------------------------------------------------------------------------


def build_assignee_forward_citations(
    assignee_links: DataFrame, patent_utility: DataFrame, clean_assignee: DataFrame
) -> DataFrame:
    """Per organisation: linked patents, filed patents and their forward citations."""
    pairs = assignee_links.select("asg_id", "pid").distinct()
    filed = patent_utility.select("pid", "patent_forward_citations").dropDuplicates(["pid"])
    per_assignee = (
        pairs.join(filed, "pid", "left")
        .groupBy("asg_id")
        .agg(
            F.count(F.lit(1)).alias("patents"),
            F.count("patent_forward_citations").alias("filed_patents"),
            F.coalesce(F.sum("patent_forward_citations"), F.lit(0)).cast("long").alias(
                "forward_citations"
            ),
        )
    )
    return per_assignee.join(clean_assignee.select("asg_id", "assignee"), "asg_id").select(
        "asg_id", "assignee", "patents", "filed_patents", "forward_citations"
    )


def assignee_forward_citations(spark: SparkSession, root: str) -> DataFrame:
    """Per organisation assignee, its linked utility patents and their forward citations."""
    t = PatentTables.at(spark, root)
    return build_assignee_forward_citations(t.assignee_links, t.patent_utility, t.clean_assignee)


def build_inventor_patent_counts(inventor_links: DataFrame, patent_utility_temp: DataFrame) -> DataFrame:
    """Per inventor: distinct linked patents and first and last grant dates."""
    # Repeated links are dropped after the join on the patent, so that a busy inventor's links
    # are spread over tasks and counted there before they meet.
    return (
        inventor_links.select("inv_id", "inv_str", "pid")
        .join(patent_utility_temp.select("pid", "grant_date"), "pid")
        .distinct()
        .groupBy("inv_id", "inv_str")
        .agg(
            F.count(F.lit(1)).alias("patents"),
            F.min("grant_date").alias("first_grant_date"),
            F.max("grant_date").alias("last_grant_date"),
        )
    )


def inventor_patent_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per inventor, number of linked utility patents and first and last grant dates."""
    t = PatentTables.at(spark, root)
    return build_inventor_patent_counts(t.inventor_links, t.patent_utility_temp)


def assignee_lastknown_location(spark: SparkSession, root: str) -> DataFrame:
    """Each organisation's location on its most recently granted utility patent."""
    t = PatentTables.at(spark, root)
    return geography.build_assignee_lastknown_location(
        t.utility_assignee_links, t.patent_utility_temp, t.sources["geo_location"],
        t.clean_assignee,
    )


def build_inventor_country_mobility(
    utility_inventor_links: DataFrame,
    patent_utility_temp: DataFrame,
    geo_location: DataFrame,
    clean_inventor: DataFrame,
) -> DataFrame:
    """Inventors placed in two or more countries, with their first and last country.

    Counts and rankings run per ``inv_str`` straight after the patent join.  The counts
    aggregate on the map side and the rankings limit each group before their shuffle, so a
    very active inventor is reduced early. The inventor table is joined last, on one row per
    inventor.
    """
    located = utility_inventor_links.join(
        geography.geo_places(geo_location).select("location_id", "country"), "location_id"
    ).join(patent_utility_temp.select("patent_no", "pid", "grant_date"), "patent_no")
    movers = (
        located.groupBy("inv_str")
        .agg(F.countDistinct("country").alias("countries"))
        .where(F.col("countries") >= 2)
    )
    candidates = located.join(movers.select("inv_str"), "inv_str", "left_semi")
    first = top_k_per_group(
        candidates, "inv_str",
        [F.col("grant_date").asc_nulls_last(), F.col("pid").asc(), F.col("country").asc()], k=1,
    ).select("inv_str", F.col("country").alias("first_country"))
    last = top_k_per_group(
        candidates, "inv_str",
        [F.col("grant_date").desc_nulls_last(), F.col("pid").asc(), F.col("country").asc()], k=1,
    ).select("inv_str", F.col("country").alias("last_country"))
    return (
        movers.join(first, "inv_str")
        .join(last, "inv_str")
        .join(clean_inventor.select("inv_str", "inv_id"), "inv_str")
        .select("inv_id", "countries", "first_country", "last_country")
    )


def inventor_country_mobility(spark: SparkSession, root: str) -> DataFrame:
    """Inventors whose patent links place them in more than one country."""
    t = PatentTables.at(spark, root)
    return build_inventor_country_mobility(
        t.utility_inventor_links, t.patent_utility_temp, t.sources["geo_location"],
        t.clean_inventor,
    )


def build_first_inventor_country_counts(patent_extra_info: DataFrame) -> DataFrame:
    """Distinct patents per first-inventor country (``''`` is a country)."""
    return (
        patent_extra_info.select("patent_first_inv_country", "pid")
        .distinct()
        .groupBy("patent_first_inv_country")
        .agg(F.count(F.lit(1)).alias("patents"))
    )


def first_inventor_country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of filed utility patents per first-inventor country."""
    return build_first_inventor_country_counts(PatentTables.at(spark, root).patent_extra_info)


# ----- per class ----------------------------------------------------------------------------


def class_grant_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Utility patents per class and grant year at both levels.

    Class membership is unique per ``(pid, class_id)`` (the membership tables are distinct
    and class codes are unique within a level), so a row count is a count of patents.
    """
    t = PatentTables.at(spark, root)
    dated = t.patent_utility_temp.select("pid", "grant_date").where(F.col("grant_date").isNotNull())

    def per_level(level: int) -> DataFrame:
        return (
            t.patent_cpc_level(level)
            .select("pid", "class_id")
            .join(dated, "pid")
            .groupBy("class_id", F.substring("grant_date", 1, 4).alias("grant_year"))
            .agg(F.count(F.lit(1)).alias("patents"))
        )

    return _level_frames(per_level)


def class_citation_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per class at both levels: filed utility patents and their total forward citations."""
    t = PatentTables.at(spark, root)

    def per_level(level: int) -> DataFrame:
        return (
            t.patent_info(level)
            .select("class_id", "pid", "patent_forward_citations")
            .distinct()
            .groupBy("class_id")
            .agg(
                F.count(F.lit(1)).alias("patents"),
                F.sum("patent_forward_citations").cast("long").alias("forward_citations"),
            )
        )

    return _level_frames(per_level)


def class_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of each class's assignee links held by its five leading assignees."""
    t = PatentTables.at(spark, root)

    def per_level(level: int) -> DataFrame:
        counts = t.assignee_counts(level)
        total = counts.groupBy("class_id").agg(F.sum("cnts").alias("total"))
        top = (
            classes.top5_by_count(counts, "asg_id")
            .groupBy("class_id")
            .agg(F.sum("cnts").alias("top5"))
        )
        return total.join(top, "class_id").select(
            "class_id",
            F.col("total").cast("long").alias("total"),
            F.col("top5").cast("long").alias("top5"),
            (F.col("top5") / F.col("total")).cast("double").alias("share"),
        )

    return _level_frames(per_level)


def assignee_top_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each organisation's five subsection classes with most patent links."""
    t = PatentTables.at(spark, root)
    top = top_k_per_group(
        t.assignee_counts(3), "asg_id", [F.col("cnts").desc(), F.col("class_id").asc()]
    )
    return top.join(t.clean_assignee.select("asg_id", "assignee"), "asg_id").select(
        "asg_id", "assignee", "class_id", "class", "cnts"
    )


def unknown_class_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes on filed utility patents that the class lookup does not know, with counts."""
    t = PatentTables.at(spark, root)
    lookup = t.sources["cpc_lookup"]

    def per_level(level: int) -> DataFrame:
        code_col = classes.LEVEL_CODE_COLUMN[level]
        known = classes.class_lookup(lookup, level).select(F.col("class").alias("code"))
        codes = t.patent_cpc.select(F.col(code_col).alias("code"), "pid").where(
            F.col("code").isNotNull()
        )
        unknown = codes.join(known, "code", "left_anti")
        # Rows per (code, pid) first, so the distinct-patent count needs no second pass.
        per_pid = unknown.groupBy("code", "pid").agg(F.count(F.lit(1)).alias("n"))
        return per_pid.groupBy("code").agg(
            F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("patents")
        )

    return _level_frames(per_level)


def build_class_entry_years(tables: PatentTables) -> DataFrame:
    """First grant year of each class, and its patents in each of its first five years.

    ``level, class_id, class, first_year, patents_y1 .. patents_y5``.  Patents are counted by year
    before the first year is known, so a class is only a few rows then.
    """
    members = tables.patent_cpc_level(3).withColumn("level", F.lit(3)).unionByName(
        tables.patent_cpc_level(4).withColumn("level", F.lit(4))
    ).select("level", "class_id", "class", "pid").distinct()
    year = F.when(F.col("grant_date").rlike("^[0-9]{4}"), grant_year("grant_date"))
    dated = tables.patent_utility_temp.select("pid", year.alias("year")).where("year IS NOT NULL")
    keys = ["level", "class_id", "class"]
    yearly = members.join(dated, "pid").groupBy(*keys, "year").agg(F.count(F.lit(1)).alias("n"))
    counts = F.map_from_entries(F.collect_list(F.struct("year", "n")))
    found = yearly.groupBy(*keys).agg(F.min("year").alias("first_year"), counts.alias("counts"))
    return found.select(*keys, "first_year", *(
        F.coalesce(F.try_element_at("counts", F.col("first_year") + k), F.lit(0).cast("long")).alias(f"patents_y{k + 1}")
        for k in range(5)
    ))


def class_entry_years(spark: SparkSession, root: str) -> DataFrame:
    """When each technology class first appeared, and how it grew in its first five years."""
    return build_class_entry_years(PatentTables.at(spark, root))


# ----- reference SQL ------------------------------------------------------------------------

ASSIGNEE_FORWARD_CITATIONS_SQL = f"""{BUILD_CTES_SQL},
P AS (SELECT DISTINCT asg_id, pid FROM PAL),
F AS (SELECT DISTINCT pid, patent_forward_citations FROM U)
SELECT P.asg_id, S.assignee, count(*) AS patents, count(F.pid) AS filed_patents,
       CAST(coalesce(sum(F.patent_forward_citations), 0) AS BIGINT) AS forward_citations
FROM P LEFT JOIN F ON F.pid = P.pid JOIN S ON S.asg_id = P.asg_id
GROUP BY P.asg_id, S.assignee"""

INVENTOR_PATENT_COUNTS_SQL = f"""{BUILD_CTES_SQL},
P AS (SELECT DISTINCT inv_id, inv_str, pid FROM PIL)
SELECT P.inv_id, P.inv_str, count(*) AS patents, min(T.grant_date) AS first_grant_date,
       max(T.grant_date) AS last_grant_date
FROM P JOIN T ON T.pid = P.pid GROUP BY P.inv_id, P.inv_str"""

ASSIGNEE_LASTKNOWN_LOCATION_SQL = f"""{BUILD_CTES_SQL},
cand AS (SELECT L.pid, L.asg_id, L.location_id, T.grant_date FROM PAL L JOIN T ON T.pid = L.pid),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY asg_id ORDER BY grant_date DESC NULLS LAST, pid ASC, location_id ASC NULLS LAST
    ) AS rn FROM cand) WHERE rn = 1)
SELECT b.asg_id, S.assignee, g.city, g.state, g.country
FROM best b LEFT JOIN geo_location g ON g.id = b.location_id JOIN S ON S.asg_id = b.asg_id"""

INVENTOR_COUNTRY_MOBILITY_SQL = f"""{BUILD_CTES_SQL},
loc AS (
  SELECT L.inv_id, L.pid, g.country, T.grant_date
  FROM PIL L JOIN geo_location g ON g.id = L.location_id JOIN T ON T.pid = L.pid),
movers AS (SELECT inv_id, count(DISTINCT country) AS countries FROM loc GROUP BY inv_id
           HAVING count(DISTINCT country) >= 2),
firsts AS (SELECT inv_id, country AS first_country FROM (
  SELECT *, row_number() OVER (PARTITION BY inv_id
    ORDER BY grant_date ASC NULLS LAST, pid ASC, country ASC) AS rn FROM loc) WHERE rn = 1),
lasts AS (SELECT inv_id, country AS last_country FROM (
  SELECT *, row_number() OVER (PARTITION BY inv_id
    ORDER BY grant_date DESC NULLS LAST, pid ASC, country ASC) AS rn FROM loc) WHERE rn = 1)
SELECT m.inv_id, m.countries, f.first_country, l.last_country
FROM movers m JOIN firsts f ON f.inv_id = m.inv_id JOIN lasts l ON l.inv_id = m.inv_id"""

FIRST_INVENTOR_COUNTRY_COUNTS_SQL = f"""{BUILD_CTES_SQL}
SELECT patent_first_inv_country, count(DISTINCT pid) AS patents FROM E
GROUP BY patent_first_inv_country"""

CLASS_GRANT_YEAR_COUNTS_SQL = f"""{BUILD_CTES_SQL},
M AS (SELECT 3 AS level, pid, class_id FROM PC3 UNION ALL SELECT 4, pid, class_id FROM PC4)
SELECT CAST(M.level AS INTEGER) AS level, M.class_id, substring(T.grant_date, 1, 4) AS grant_year,
       count(DISTINCT M.pid) AS patents
FROM M JOIN T ON T.pid = M.pid WHERE T.grant_date IS NOT NULL
GROUP BY M.level, M.class_id, substring(T.grant_date, 1, 4)"""

CLASS_CITATION_TOTALS_SQL = f"""{BUILD_CTES_SQL},
D AS (SELECT DISTINCT 3 AS level, class_id, pid, patent_forward_citations FROM R3
      UNION ALL
      SELECT DISTINCT 4 AS level, class_id, pid, patent_forward_citations FROM R4)
SELECT CAST(level AS INTEGER) AS level, class_id, count(*) AS patents,
       CAST(sum(patent_forward_citations) AS BIGINT) AS forward_citations
FROM D GROUP BY level, class_id"""


def _concentration_sql(level: int) -> str:
    return f"""
  SELECT {level} AS level, class_id, CAST(sum(cnts) AS BIGINT) AS total,
         CAST(sum(CASE WHEN rn <= 5 THEN cnts ELSE 0 END) AS BIGINT) AS top5
  FROM (SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY cnts DESC, asg_id) AS rn
        FROM (SELECT R.class_id, P.asg_id, count(*) AS cnts FROM R{level} R
              JOIN PAL P ON P.pid = R.pid GROUP BY R.class_id, P.asg_id))
  GROUP BY class_id"""


CLASS_CONCENTRATION_SQL = f"""{BUILD_CTES_SQL}
SELECT CAST(level AS INTEGER) AS level, class_id, total, top5,
       CAST(top5 AS DOUBLE) / total AS share
FROM ({_concentration_sql(3)} UNION ALL {_concentration_sql(4)})"""

ASSIGNEE_TOP_CLASSES_SQL = f"""{BUILD_CTES_SQL},
ac AS (SELECT R.class_id, R."class", P.asg_id, count(*) AS cnts
       FROM R3 R JOIN PAL P ON P.pid = R.pid GROUP BY R.class_id, R."class", P.asg_id)
SELECT x.asg_id, S.assignee, x.class_id, x."class", x.cnts FROM (
  SELECT *, row_number() OVER (PARTITION BY asg_id ORDER BY cnts DESC, class_id ASC) AS rn
  FROM ac) x JOIN S ON S.asg_id = x.asg_id WHERE rn <= 5"""

UNKNOWN_CLASS_CODES_SQL = f"""{BUILD_CTES_SQL},
codes AS (SELECT 3 AS level, subsection_id AS code, pid FROM PC WHERE subsection_id IS NOT NULL
          UNION ALL SELECT 4, group_id, pid FROM PC WHERE group_id IS NOT NULL)
SELECT CAST(c.level AS INTEGER) AS level, c.code, count(*) AS rows, count(DISTINCT c.pid) AS patents
FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM cpc_lookup k WHERE k.level = c.level AND k."class" = c.code)
GROUP BY c.level, c.code"""


CLASS_ENTRY_YEARS_SQL = f"""{BUILD_CTES_SQL},
M AS (
  SELECT 3 AS level, class_id, "class", pid FROM PC3 UNION SELECT 4, class_id, "class", pid FROM PC4),
Y AS (
  SELECT M.*, CAST(substr(grant_date, 1, 4) AS INT) AS y FROM M JOIN T USING (pid)
  WHERE regexp_matches(grant_date, '^[0-9]{{4}}')),
F AS (SELECT *, min(y) OVER (PARTITION BY level, class_id) AS first_year FROM Y)
SELECT level, class_id, "class", first_year,
       count(*) FILTER (y = first_year) AS patents_y1, count(*) FILTER (y = first_year + 1) AS patents_y2,
       count(*) FILTER (y = first_year + 2) AS patents_y3, count(*) FILTER (y = first_year + 3) AS patents_y4,
       count(*) FILTER (y = first_year + 4) AS patents_y5
FROM F GROUP BY ALL"""
