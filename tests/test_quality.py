"""Quality reports equal their reference SQL on regular and odd data."""

from __future__ import annotations

import pytest

from patentlake.plans import quality
from tests.conftest import assert_same, data_dir

CASES = [
    "patents_without_application",
    "dangling_link_report",
    "repeated_rows_report",
    "patent_number_report",
    "source_quality_report",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(quality, name)(spark, root)
    assert_same(df, root, getattr(quality, f"{name.upper()}_SQL"))


def test_quality_counters_are_consistent(spark):
    df = quality.source_quality_report(spark, data_dir("odd"))
    bad = df.where("null_count + empty_count + blank_count > rows").count()
    assert bad == 0
