"""Physical-plan checks: pruned scans, partial top-k, no Python or cartesian steps."""

from __future__ import annotations

import pytest

from patentlake.plans import analytics, networks, outputs, quality, recommendations
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.mark.parametrize("name", [n for n in dir(outputs) if n.startswith("cpc") and n.islower()])
def test_build_outputs_stay_in_the_jvm(spark, root, name):
    plan = _plan(getattr(outputs, name)(spark, root))
    for step in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert step not in plan, (name, step)


@pytest.mark.parametrize("name", [
    "cpc3_assignee_cnts_top5", "cpc4_patent_info_grant_date_top5", "cpc3_country_cnts_top5",
    "inventor_lastknown_location",
])
def test_rankings_limit_each_group_before_the_shuffle(spark, root, name):
    plan = _plan(getattr(outputs, name)(spark, root))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_scans_read_only_the_needed_columns(spark, root):
    plan = _plan(outputs.patent_utility(spark, root))
    patent_scan = [line for line in plan.splitlines() if "patent.parquet" in line][0]
    assert "abstract" not in patent_scan and "title" in patent_scan
    assert "EqualTo(type,utility)" in patent_scan


@pytest.mark.parametrize("job", [
    analytics.class_concentration, networks.citing_cited_class_flows, networks.coinventor_pairs,
])
def test_no_cross_products_in_analytics(spark, root, job):
    plan = _plan(job(spark, root))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_classification_rows_are_deduplicated_before_their_shuffle(spark, root):
    plan = _plan(outputs.patent_cpc(spark, root)).splitlines()
    scan = next(i for i, line in enumerate(plan) if "cpc_current.parquet" in line)
    above_scan = plan[:scan]
    exchange = max(i for i, line in enumerate(above_scan) if "Exchange" in line)
    between = "\n".join(plan[exchange + 1:scan])
    assert "HashAggregate" in between, "no map-side de-duplication below the shuffle"


def test_dangling_links_are_found_in_one_pass_without_sorting_links(spark, root):
    plan = _plan(quality.dangling_link_report(spark, root))
    assert plan.count("patent_inventor.parquet") == plan.count("patent_assignee.parquet") == 1
    assert "ShuffledHashJoin" in plan


def test_texts_are_cut_into_terms_once(spark, root):
    plan = _plan(recommendations.class_distinctive_terms(spark, root))
    assert plan.count("ArrowEvalPython") == 1
