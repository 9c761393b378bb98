"""Column expressions on edge-case values."""

from __future__ import annotations

from pyspark.sql import functions as F

from patentlake.functions.ids import (
    grant_year,
    has_non_utility_letter,
    is_float_style_number,
    is_utility_id,
    normalize_number,
)
from patentlake.functions.text import is_blank_text


def _values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_utility_ids_exclude_d_p_t_h_anywhere(spark):
    values = ["D1", "PP1", "RE1", "12H3", "d1", "123", None, "T5", "123.0"]
    assert _values(spark, values, is_utility_id) == [
        False, False, True, False, True, True, False, False, True]
    assert _values(spark, values, has_non_utility_letter) == [
        True, True, False, True, False, False, False, True, False]


def test_normalisation_only_strips_float_style_suffixes(spark):
    values = ["10000000.0", "RE31700", "0123", None, "5.00", "5.01", "5.", ".0", "12.0x"]
    assert _values(spark, values, normalize_number) == [
        "10000000", "RE31700", "0123", None, "5", "5.01", "5.", ".0", "12.0x"]
    assert _values(spark, values, is_float_style_number) == [
        True, False, False, None, True, False, False, False, False]


def test_grant_year_and_blank_text(spark):
    assert _values(spark, ["1976-01-06", "2020-06-00", None, "abcd-01-01"], grant_year) == [
        1976, 2020, None, None]
    assert _values(spark, [" ", "\t\n\r", "", " a ", None], is_blank_text) == [
        True, True, False, False, None]
