"""Network and citation-window jobs equal their reference SQL."""

from __future__ import annotations

import pytest

from patentlake.plans import networks
from tests.conftest import assert_same, data_dir

CASES = [
    "coinventor_pairs",
    "inventor_assignee_edges",
    "citing_cited_class_flows",
    "forward_citations_5y",
    "assignee_self_citations",
    "class_cooccurrence",
    "assignee_citation_flows",
    "citation_lag_by_class",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_networks_match_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(networks, name)(spark, root)
    assert_same(df, root, getattr(networks, f"{name.upper()}_SQL"))
