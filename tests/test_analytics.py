"""Analytics jobs equal their reference SQL on regular and odd data."""

from __future__ import annotations

import pytest

from patentlake.plans import analytics
from tests.conftest import assert_same, data_dir

CASES = [
    "assignee_forward_citations",
    "inventor_patent_counts",
    "assignee_lastknown_location",
    "inventor_country_mobility",
    "first_inventor_country_counts",
    "class_grant_year_counts",
    "class_citation_totals",
    "class_concentration",
    "assignee_top_classes",
    "unknown_class_codes",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analytics_match_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(analytics, name)(spark, root)
    assert_same(df, root, getattr(analytics, f"{name.upper()}_SQL"))
