"""Counting the pairs of a many-to-many join without materialising every pair.

``count(*)`` over ``left JOIN right USING (key)`` grouped by columns of both sides equals
the sum over keys of ``count_left * count_right``.  Pre-aggregating each side by
``(key, group columns)`` before the join shrinks repeated rows to one weighted row, and the
final aggregation is partial-then-final, so a hot group is reduced on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_counts(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_groups: Sequence[str],
    right_groups: Sequence[str],
    name: str = "cnts",
) -> DataFrame:
    """Number of ``(left row, right row)`` pairs with equal ``key`` per group columns."""
    return paired_row_counts(
        row_counts(left, key, left_groups), row_counts(right, key, right_groups), key, left_groups, right_groups, name
    )


def row_counts(df: DataFrame, key: str, groups: Sequence[str]) -> DataFrame:
    """One side of :func:`paired_row_counts`: rows per ``key`` and group columns, as ``_pl_rows``."""
    return df.groupBy(key, *groups).agg(F.count(F.lit(1)).alias("_pl_rows"))


def paired_row_counts(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_groups: Sequence[str],
    right_groups: Sequence[str],
    name: str = "cnts",
) -> DataFrame:
    """:func:`paired_counts` of two sides that are counted already, so that several pairings can share them.

    Sides that are partitioned by ``key`` and persisted are joined without a shuffle.
    """
    pairs = left.withColumnRenamed("_pl_rows", "_pl_l").join(right.withColumnRenamed("_pl_rows", "_pl_r"), key)
    return pairs.groupBy(*left_groups, *right_groups).agg(F.sum(F.col("_pl_l") * F.col("_pl_r")).alias(name))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "counts") -> DataFrame:
    """Rows per key; rows with a null key form no group."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
