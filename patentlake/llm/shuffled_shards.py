"""A uniform shuffle of a table into shards whose sizes differ by at most one row.

How many rows each input partition sends to each shard is drawn exactly, from the
hypergeometric distribution that a uniform shuffle of all rows would give.  Every partition
then only has to permute its own rows and deal them out by those counts.  Within a shard,
rows get random places and are ordered by them, in blocks small enough for one task.

The permuted input is written once to the shared checkpoint folder.  Later steps read that
copy, so a task that is repeated after losing an executor sees the same order as the first.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentlake.runtime import work_dir

MATRIX_BYTES = 64 << 20


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good + bad`` are good.

    Works by inversion over all counts within twelve standard deviations of the mean, so it
    has no upper limit on the numbers of items.
    """
    total = good + bad
    if draws == 0 or good == 0:
        return 0
    mean = draws * (good / total)
    spread = 12 * np.sqrt(mean * (bad / total) * ((total - draws) / max(total - 1, 1))) + 12
    low = int(max(0, draws - bad, np.floor(mean - spread)))
    high = int(min(good, draws, np.ceil(mean + spread)))
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard: partition sums and shard sizes are exact."""
    rng = np.random.default_rng(seed)
    total = sum(partition_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for p, rows in enumerate(partition_rows):
        left, others = rows, sum(room)
        for s in range(shards):
            others -= room[s]
            matrix[p, s] = draw_hypergeometric(rng, room[s], others, left)
            left -= matrix[p, s]
        room = [r - int(m) for r, m in zip(room, matrix[p], strict=True)]
    return matrix


def shuffle_into_shards(
    df: DataFrame, shards: int = 8, seed: int = 17, block_rows: int = 10_000
) -> DataFrame:
    """All rows of ``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0).

    Every assignment of rows to places is equally likely.  Equal rows are separate rows.
    Columns of ``df`` named ``shard`` or ``slot`` are replaced.  An empty table stays empty.
    """
    spark = df.sparkSession
    folder = work_dir(spark, "shuffled-shards")
    local_row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    (
        df.drop("shard", "slot")
        .select(F.struct("*").alias("row"), F.rand(seed).alias("key"))
        .sortWithinPartitions("key")
        .select("row", F.spark_partition_id().alias("part"), local_row.alias("rank"),
                F.rand(seed + 1).alias("place"))
        .write.parquet(folder)
    )
    staged = spark.read.parquet(folder)
    parts = sorted(staged.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect())
    matrix = communication_matrix([p["n"] for p in parts], shards, seed)
    limits = json.dumps([
        {"part": p["part"], "limits": row} for p, row in zip(parts, matrix.cumsum(axis=1).tolist(), strict=True)
    ])
    schema = "array<struct<part: int, limits: array<bigint>>>"
    deal = spark.range(1).select(F.inline(F.from_json(F.lit(limits), schema)))
    if matrix.nbytes <= MATRIX_BYTES:
        deal = F.broadcast(deal)
    blocks = max(1, -(-sum(p["n"] for p in parts) // (shards * block_rows)))
    placed = (
        staged.join(deal, "part")
        .withColumn("shard", F.size(F.filter("limits", lambda x: x <= F.col("rank"))))
        .withColumn("block", F.floor(F.col("place") * blocks).cast("int"))
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    order = Window.partitionBy("shard", "block").orderBy("place", "part", "rank")
    return (
        placed.join(starts, ["shard", "block"])
        .withColumn("slot", F.col("start") + F.row_number().over(order) - 1)
        .select("row.*", "shard", "slot")
    )
