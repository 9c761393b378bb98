"""Top-k per group.

``row_number() <= k`` directly above the window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so a hot group sends at most ``k`` rows per input
partition across the network instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    k: int = 5,
) -> DataFrame:
    """Keep at most ``k`` rows per group, first by ``order``; ties never extend the list.

    ``order`` must make the ranking deterministic (end it with a unique key) when the
    result has to be reproducible.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("_pl_rank", F.row_number().over(w)).where(F.col("_pl_rank") <= k).drop(
        "_pl_rank"
    )


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The single first row per ``key`` under ``order`` (for example the newest link)."""
    return top_k_per_group(df, key, order, k=1)
