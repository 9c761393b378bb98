"""Every preprocessing output equals its reference SQL on regular and odd data."""

from __future__ import annotations

import pytest

from patentlake.plans import outputs
from tests.conftest import assert_same

CASES = [
    "clean_assignee",
    "clean_inventor",
    "utility_assignee_links",
    "utility_inventor_links",
    "patent_utility_temp",
    "patent_abstract",
    "application_dates",
    "patn_citation",
    "patent_utility",
    "patent_assignee_links",
    "patent_inventor_links",
    "patent_extra_info",
    "inventor_lastknown_location",
    "patent_cpc",
    "patent_cpc3",
    "patent_cpc4",
    "cpc3_patent_info",
    "cpc4_patent_info",
    "cpc3_patent_info_grant_date_top5",
    "cpc3_patent_info_citation_top5",
    "cpc4_patent_info_grant_date_top5",
    "cpc4_patent_info_citation_top5",
    "cpc3_assignee_cnts",
    "cpc3_assignee_cnts_top5",
    "cpc4_assignee_cnts",
    "cpc4_assignee_cnts_top5",
    "cpc3_inventor_cnts",
    "cpc3_inventor_cnts_top5",
    "cpc4_inventor_cnts",
    "cpc4_inventor_cnts_top5",
    "cpc3_country_cnts",
    "cpc3_country_cnts_top5",
    "cpc4_country_cnts",
    "cpc4_country_cnts_top5",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_output_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_dir

    root = data_dir(folder)
    df = getattr(outputs, name)(spark, root)
    sql = getattr(outputs, f"{name.upper()}_SQL")
    assert_same(df, root, sql)
