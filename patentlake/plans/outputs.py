"""Jobs for the preprocessing outputs, each a function of ``(spark, root)``.

``root`` is the folder holding the source tables.  Each job returns the output as a lazy
DataFrame; :mod:`patentlake.plans.build` writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentlake.plans.model import PatentTables


def _out(spark: SparkSession, root: str, name: str) -> DataFrame:
    return PatentTables.at(spark, root).output(name)


def clean_assignee(spark: SparkSession, root: str) -> DataFrame:
    """Organisation assignees keyed by row position (written as ``assignee``)."""
    return _out(spark, root, "assignee")


def clean_inventor(spark: SparkSession, root: str) -> DataFrame:
    """Every inventor keyed by row position (written as ``inventor``)."""
    return _out(spark, root, "inventor")


def utility_assignee_links(spark: SparkSession, root: str) -> DataFrame:
    """Patent-assignee links of utility patent numbers, renamed."""
    return PatentTables.at(spark, root).utility_assignee_links


def utility_inventor_links(spark: SparkSession, root: str) -> DataFrame:
    """Patent-inventor links of utility patent numbers, renamed."""
    return PatentTables.at(spark, root).utility_inventor_links


def patent_utility_temp(spark: SparkSession, root: str) -> DataFrame:
    """Utility patents keyed by row position with normalised number, grant date, title."""
    return _out(spark, root, "patent_utility_temp")


def patent_abstract(spark: SparkSession, root: str) -> DataFrame:
    """Abstract text of each utility patent."""
    return _out(spark, root, "patent_abstract")


def application_dates(spark: SparkSession, root: str) -> DataFrame:
    """Filing date per application record (written as ``application``)."""
    return _out(spark, root, "application")


def patn_citation(spark: SparkSession, root: str) -> DataFrame:
    """Forward citation count per cited patent number."""
    return _out(spark, root, "patn_citation")


def patent_utility(spark: SparkSession, root: str) -> DataFrame:
    """Filed utility patents with filing date and forward citations."""
    return _out(spark, root, "patent_utility")


def patent_assignee_links(spark: SparkSession, root: str) -> DataFrame:
    """Resolved utility patent to organisation links (written as ``patent_assignee``)."""
    return _out(spark, root, "patent_assignee")


def patent_inventor_links(spark: SparkSession, root: str) -> DataFrame:
    """Resolved utility patent to inventor links (written as ``patent_inventor``)."""
    return _out(spark, root, "patent_inventor")


def patent_extra_info(spark: SparkSession, root: str) -> DataFrame:
    """First-listed inventor's printed location per filed utility patent."""
    return _out(spark, root, "patent_extra_info")


def inventor_lastknown_location(spark: SparkSession, root: str) -> DataFrame:
    """Each inventor's location on their latest filed utility patent."""
    return _out(spark, root, "inventor_lastknown_location")


def patent_cpc(spark: SparkSession, root: str) -> DataFrame:
    """Distinct classification codes of filed utility patents."""
    return _out(spark, root, "patent_cpc")


def patent_cpc3(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "patent_cpc3")


def patent_cpc4(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "patent_cpc4")


def cpc3_patent_info(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc3_patent_info")


def cpc4_patent_info(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc4_patent_info")


def cpc3_patent_info_grant_date_top5(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc3_patent_info_grant_date_top5")


def cpc3_patent_info_citation_top5(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc3_patent_info_citation_top5")


def cpc4_patent_info_grant_date_top5(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc4_patent_info_grant_date_top5")


def cpc4_patent_info_citation_top5(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc4_patent_info_citation_top5")


def cpc3_assignee_cnts(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc3_assignee_cnts")


def cpc3_assignee_cnts_top5(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc3_assignee_cnts_top5")


def cpc4_assignee_cnts(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc4_assignee_cnts")


def cpc4_assignee_cnts_top5(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc4_assignee_cnts_top5")


def cpc3_inventor_cnts(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc3_inventor_cnts")


def cpc3_inventor_cnts_top5(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc3_inventor_cnts_top5")


def cpc4_inventor_cnts(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc4_inventor_cnts")


def cpc4_inventor_cnts_top5(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc4_inventor_cnts_top5")


def cpc3_country_cnts(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc3_country_cnts")


def cpc3_country_cnts_top5(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc3_country_cnts_top5")


def cpc4_country_cnts(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc4_country_cnts")


def cpc4_country_cnts_top5(spark: SparkSession, root: str) -> DataFrame:
    return _out(spark, root, "cpc4_country_cnts_top5")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each output holds, over the source tables
# registered as views under their own names.  Tests compare the Spark jobs with these.
# Row positions are ``row_number() OVER () - 1`` over an unfiltered scan, which follows
# file order.
# ---------------------------------------------------------------------------------------


def normalized_sql(column: str) -> str:
    """SQL for the normalised form of a patent-number column."""
    return rf"regexp_replace({column}, '^([0-9]+)\.0+$', '\1')"


def utility_sql(column: str) -> str:
    """SQL test that a patent-number column holds a utility id."""
    return f"({column} IS NOT NULL AND NOT regexp_matches({column}, '[DPTH]'))"


BUILD_CTES_SQL = f"""
WITH
T AS (
  SELECT _row AS pid, {normalized_sql('number')} AS patent_no, date AS grant_date, title
  FROM (SELECT row_number() OVER () - 1 AS _row, * FROM patent)
  WHERE type = 'utility'),
A AS (SELECT {normalized_sql('patent_id')} AS patent_no, date AS app_date FROM application),
C AS (
  SELECT {normalized_sql('citation_id')} AS patent_no, count(*) AS counts
  FROM uspatentcitation
  WHERE {utility_sql('patent_id')} AND citation_id IS NOT NULL
  GROUP BY 1),
U AS (
  SELECT T.pid, T.patent_no, T.grant_date, T.title, A.app_date,
         CAST(coalesce(C.counts, 0) AS BIGINT) AS patent_forward_citations
  FROM T JOIN A ON T.patent_no = A.patent_no LEFT JOIN C ON T.patent_no = C.patent_no),
S AS (
  SELECT id AS asg_str, organization AS assignee, _row AS asg_id
  FROM (SELECT row_number() OVER () - 1 AS _row, * FROM assignee)
  WHERE organization IS NOT NULL AND organization <> ''),
I AS (
  SELECT id AS inv_str, name_first, name_last, _row AS inv_id
  FROM (SELECT row_number() OVER () - 1 AS _row, * FROM inventor)),
UAL AS (
  SELECT {normalized_sql('patent_id')} AS patent_no, assignee_id AS asg_str, location_id
  FROM patent_assignee WHERE {utility_sql('patent_id')}),
UIL AS (
  SELECT {normalized_sql('patent_id')} AS patent_no, inventor_id AS inv_str, location_id
  FROM patent_inventor WHERE {utility_sql('patent_id')}),
PAL AS (
  SELECT T.pid, L.patent_no AS patent_number, S.asg_id, S.asg_str, L.location_id
  FROM UAL L JOIN T ON L.patent_no = T.patent_no JOIN S ON L.asg_str = S.asg_str),
PIL AS (
  SELECT T.pid, L.patent_no AS patent_number, I.inv_id, I.inv_str, L.location_id
  FROM UIL L JOIN T ON L.patent_no = T.patent_no JOIN I ON L.inv_str = I.inv_str),
E AS (
  SELECT r.patent_no,
         coalesce(l.city, '') AS patent_first_inv_city,
         coalesce(l.state, '') AS patent_first_inv_state,
         coalesce(l.country, '') AS patent_first_inv_country,
         U.pid
  FROM (SELECT {normalized_sql('patent_id')} AS patent_no, rawlocation_id FROM rawinventor
        WHERE sequence = 0 AND {utility_sql('patent_id')}) r
  JOIN rawlocation l ON l.id = r.rawlocation_id
  JOIN U ON U.patent_no = r.patent_no),
PC AS (
  SELECT t.patent_no, t.subsection_id, t.group_id, U.pid
  FROM (SELECT DISTINCT {normalized_sql('patent_id')} AS patent_no, subsection_id, group_id
        FROM cpc_current) t
  JOIN U ON U.patent_no = t.patent_no),
PC3 AS (
  SELECT m.pid, m.patent_no AS patent_number, m.cls AS "class", CAST(k.id AS BIGINT) AS class_id
  FROM (SELECT DISTINCT pid, patent_no, subsection_id AS cls FROM PC) m
  JOIN (SELECT "class" AS cls, id FROM cpc_lookup WHERE level = 3) k ON k.cls = m.cls),
PC4 AS (
  SELECT m.pid, m.patent_no AS patent_number, m.cls AS "class", CAST(k.id AS BIGINT) AS class_id
  FROM (SELECT DISTINCT pid, patent_no, group_id AS cls FROM PC) m
  JOIN (SELECT "class" AS cls, id FROM cpc_lookup WHERE level = 4) k ON k.cls = m.cls),
R3 AS (
  SELECT U.pid, U.app_date, U.grant_date, U.patent_forward_citations, M.class_id, U.title,
         M."class", M.patent_number
  FROM U JOIN PC3 M ON U.pid = M.pid),
R4 AS (
  SELECT U.pid, U.app_date, U.grant_date, U.patent_forward_citations, M.class_id, U.title,
         M."class", M.patent_number
  FROM U JOIN PC4 M ON U.pid = M.pid)
"""

_PATENT_TOP5_COLS = (
    'pid, app_date, grant_date, patent_forward_citations, class_id, "class", title, patent_number'
)


def _patent_top5_sql(level: int, first: str) -> str:
    return f"""{BUILD_CTES_SQL}
SELECT {_PATENT_TOP5_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY class_id ORDER BY {first}, pid ASC, app_date ASC NULLS LAST) AS rn
  FROM R{level}) WHERE rn <= 5"""


def _assignee_cnts_sql(level: int, top5: bool) -> str:
    counted = f"""
  SELECT R.class_id, R."class", P.asg_id, count(*) AS cnts
  FROM R{level} R JOIN PAL P ON R.pid = P.pid GROUP BY R.class_id, R."class", P.asg_id"""
    if top5:
        counted = f"""
  SELECT class_id, "class", asg_id, cnts FROM (
    SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY cnts DESC, asg_id ASC) AS rn
    FROM ({counted})) WHERE rn <= 5"""
    return f"""{BUILD_CTES_SQL}
SELECT c.class_id, c."class", c.asg_id, S.assignee, c.cnts
FROM ({counted}) c JOIN S ON S.asg_id = c.asg_id"""


def _inventor_cnts_sql(level: int, top5: bool) -> str:
    counted = f"""
  SELECT R.class_id, R."class", P.inv_id, count(*) AS cnts
  FROM R{level} R JOIN PIL P ON R.pid = P.pid GROUP BY R.class_id, R."class", P.inv_id"""
    if top5:
        counted = f"""
  SELECT class_id, "class", inv_id, cnts FROM (
    SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY cnts DESC, inv_id ASC) AS rn
    FROM ({counted})) WHERE rn <= 5"""
    return f"""{BUILD_CTES_SQL}
SELECT c.class_id, c."class", c.inv_id, I.name_first, I.name_last, c.cnts
FROM ({counted}) c JOIN I ON I.inv_id = c.inv_id"""


def _country_cnts_sql(level: int, top5: bool) -> str:
    counted = f"""
  SELECT R.class_id, R."class", E.patent_first_inv_country, count(*) AS cnts
  FROM R{level} R JOIN E ON R.pid = E.pid
  GROUP BY R.class_id, R."class", E.patent_first_inv_country"""
    if not top5:
        return f"{BUILD_CTES_SQL}{counted}"
    return f"""{BUILD_CTES_SQL}
SELECT class_id, "class", patent_first_inv_country, cnts FROM (
  SELECT *, row_number() OVER (
    PARTITION BY class_id ORDER BY cnts DESC, patent_first_inv_country ASC) AS rn
  FROM ({counted})) WHERE rn <= 5"""


CLEAN_ASSIGNEE_SQL = f"{BUILD_CTES_SQL} SELECT asg_str, assignee, asg_id FROM S"
CLEAN_INVENTOR_SQL = f"{BUILD_CTES_SQL} SELECT inv_str, name_first, name_last, inv_id FROM I"
UTILITY_ASSIGNEE_LINKS_SQL = f"{BUILD_CTES_SQL} SELECT patent_no, asg_str, location_id FROM UAL"
UTILITY_INVENTOR_LINKS_SQL = f"{BUILD_CTES_SQL} SELECT patent_no, inv_str, location_id FROM UIL"
PATENT_UTILITY_TEMP_SQL = f"{BUILD_CTES_SQL} SELECT pid, patent_no, grant_date, title FROM T"
PATENT_ABSTRACT_SQL = f"""
SELECT _row AS pid, {normalized_sql('number')} AS patent_number, abstract
FROM (SELECT row_number() OVER () - 1 AS _row, * FROM patent) WHERE type = 'utility'"""
APPLICATION_DATES_SQL = f"{BUILD_CTES_SQL} SELECT patent_no, app_date FROM A"
PATN_CITATION_SQL = f"{BUILD_CTES_SQL} SELECT patent_no, counts FROM C"
PATENT_UTILITY_SQL = (
    f"{BUILD_CTES_SQL} SELECT pid, patent_no, grant_date, title, app_date, "
    "patent_forward_citations FROM U"
)
PATENT_ASSIGNEE_LINKS_SQL = f"{BUILD_CTES_SQL} SELECT pid, patent_number, asg_id, asg_str FROM PAL"
PATENT_INVENTOR_LINKS_SQL = f"{BUILD_CTES_SQL} SELECT pid, patent_number, inv_id, inv_str FROM PIL"
PATENT_EXTRA_INFO_SQL = f"{BUILD_CTES_SQL} SELECT * FROM E"
INVENTOR_LASTKNOWN_LOCATION_SQL = f"""{BUILD_CTES_SQL},
cand AS (
  SELECT L.pid, L.inv_id, L.inv_str, L.location_id, D.grant_date
  FROM PIL L JOIN (SELECT DISTINCT pid, grant_date FROM U) D ON D.pid = L.pid),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY inv_str
      ORDER BY grant_date DESC NULLS LAST, pid ASC, location_id ASC NULLS LAST) AS rn
    FROM cand) WHERE rn = 1)
SELECT b.inv_id, b.inv_str, I.name_first, I.name_last, g.city, g.state, g.country
FROM best b LEFT JOIN geo_location g ON g.id = b.location_id JOIN I ON I.inv_id = b.inv_id"""
PATENT_CPC_SQL = f"{BUILD_CTES_SQL} SELECT patent_no, subsection_id, group_id, pid FROM PC"
PATENT_CPC3_SQL = f'{BUILD_CTES_SQL} SELECT pid, patent_number, "class", class_id FROM PC3'
PATENT_CPC4_SQL = f'{BUILD_CTES_SQL} SELECT pid, patent_number, "class", class_id FROM PC4'
CPC3_PATENT_INFO_SQL = (
    f"{BUILD_CTES_SQL} SELECT pid, app_date, grant_date, patent_forward_citations, class_id, "
    "title FROM R3"
)
CPC4_PATENT_INFO_SQL = (
    f"{BUILD_CTES_SQL} SELECT pid, app_date, grant_date, patent_forward_citations, class_id, "
    "title FROM R4"
)
CPC3_PATENT_INFO_GRANT_DATE_TOP5_SQL = _patent_top5_sql(3, "grant_date DESC NULLS LAST")
CPC4_PATENT_INFO_GRANT_DATE_TOP5_SQL = _patent_top5_sql(4, "grant_date DESC NULLS LAST")
CPC3_PATENT_INFO_CITATION_TOP5_SQL = _patent_top5_sql(3, "patent_forward_citations DESC")
CPC4_PATENT_INFO_CITATION_TOP5_SQL = _patent_top5_sql(4, "patent_forward_citations DESC")
CPC3_ASSIGNEE_CNTS_SQL = _assignee_cnts_sql(3, top5=False)
CPC3_ASSIGNEE_CNTS_TOP5_SQL = _assignee_cnts_sql(3, top5=True)
CPC4_ASSIGNEE_CNTS_SQL = _assignee_cnts_sql(4, top5=False)
CPC4_ASSIGNEE_CNTS_TOP5_SQL = _assignee_cnts_sql(4, top5=True)
CPC3_INVENTOR_CNTS_SQL = _inventor_cnts_sql(3, top5=False)
CPC3_INVENTOR_CNTS_TOP5_SQL = _inventor_cnts_sql(3, top5=True)
CPC4_INVENTOR_CNTS_SQL = _inventor_cnts_sql(4, top5=False)
CPC4_INVENTOR_CNTS_TOP5_SQL = _inventor_cnts_sql(4, top5=True)
CPC3_COUNTRY_CNTS_SQL = _country_cnts_sql(3, top5=False)
CPC3_COUNTRY_CNTS_TOP5_SQL = _country_cnts_sql(3, top5=True)
CPC4_COUNTRY_CNTS_SQL = _country_cnts_sql(4, top5=False)
CPC4_COUNTRY_CNTS_TOP5_SQL = _country_cnts_sql(4, top5=True)
