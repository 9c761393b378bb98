"""Graph algorithms over edge DataFrames, iterated as Spark jobs.

Both algorithms keep one row per node and one per edge, and every round is a join plus an
aggregation, so no task ever holds a whole graph.  Each round's result is checkpointed into
the session's shared checkpoint folder, which cuts the lineage (a lost executor recomputes
one round, not all of them) and keeps query plans small.

Hot nodes (one patent cited by a large share of all rows) are handled by the partial
aggregation of ``min``/``sum`` before the shuffle and by adaptive execution's skew-join
splitting on the node-keyed joins.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentlake.runtime import checkpoint_dir


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``src, dst`` pairs in both directions, without self-loops."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Weakly connected components: ``node, component`` with the least node of each.

    Labels start as the node itself and only decrease.  Each round offers the least label
    among a node's neighbours to the node and also to the node that its current label names,
    then replaces every label by the label of the node it names.  The second offer joins whole
    trees of labels at once, so rounds grow with the logarithm of the longest path.  At the
    fixed point every edge joins equal labels, and the only label left in a component is its
    least node.  Ordering is Spark's, which for text is code-point order.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    # Stored but not pre-partitioned: a node holding a large share of all edges then sits in
    # a shuffle each round, where adaptive execution can split it.
    e = undirected_edges(edges, src, dst).checkpoint()
    labels = e.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    while True:
        offers = (
            e.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("offer")), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("offer").alias("offer"))
        )
        near = labels.join(offers, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("label")
        )
        # The old label comes with the node's own row only; offers to other nodes carry none.
        passed_on = near.select(F.col("old").alias("node"), F.lit(None).alias("old"), "label")
        lowered = near.unionByName(passed_on).groupBy("node").agg(
            F.max("old").alias("old"), F.min("label").alias("label")
        )
        parents = lowered.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        jumped = lowered.join(parents, "label").select(
            "node", "old", F.least("label", "parent").alias("label")
        ).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tolerance: float = 1e-12,
    checkpoint_every: int = 3,
    weight: str | None = None,
) -> DataFrame:
    """PageRank over directed edges without self-loops: ``node, rank``.

    ``r(v) = (1-d)/N + d * (sum over u->v of r(u) * w(u,v) + D/N)`` where ``D`` is the
    rank held by nodes without out-edges; ranks sum to 1.  Without ``weight`` every
    distinct edge has ``w(u,v) = 1/outdeg(u)``; with it, the weights of repeated edges add
    up and ``w(u,v)`` is the edge's share of all weight leaving ``u``.  Power iteration from the uniform
    vector stops when the L1 change of one round is below ``tolerance``; the distance to
    the exact solution is then below ``tolerance * d / (1 - d)``.

    The weighted edge table is hash-partitioned by source once and cached, so each
    round shuffles only the rank vector (one row per node) and the partially aggregated
    contributions - never the edges.  The old rank of each node goes through the same aggregation,
    so a round's change needs no further join.  Lineage is cut every ``checkpoint_every`` rounds.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    strength = F.col(weight).cast("double") if weight else F.lit(1.0)
    picked = edges.select(
        F.col(src).alias("src"), F.col(dst).alias("dst"), strength.alias("strength")
    ).where(F.col("src") != F.col("dst"))
    if weight:
        e = picked.groupBy("src", "dst").agg(F.sum("strength").alias("strength"))
    else:
        e = picked.select("src", "dst").distinct().withColumn("strength", F.lit(1.0))
    out_degree = e.groupBy("src").agg(F.sum("strength").alias("deg"))
    # Persisted rather than checkpointed: the cache keeps the hash partitioning by source,
    # and a lost block is recomputed from a short lineage (one scan, one aggregation).
    weighted = (
        e.join(out_degree, "src")
        .select("src", "dst", (F.col("strength") / F.col("deg")).alias("w"))
        .repartition("src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    nodes = (
        weighted.select(F.col("src").alias("node"))
        .unionByName(weighted.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_degree.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.col("has_out").isNull().alias("dangling"), F.lit(0.0).alias("c"))
        .checkpoint()
    )
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("dangling").cast("long")).alias("d")).first()
    n = int(stats["n"])
    if n == 0:
        return nodes.select("node", F.col("c").alias("rank"))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = float(stats["d"] or 0) / n
    base = (1.0 - damping) / n
    # The change of a round is at most ``damping`` times that of the round before, and 2 at first.
    rounds = math.ceil(math.log(tolerance / 2) / math.log(damping)) + 1
    for iteration in range(1, rounds + 1):
        # Above the broadcast threshold the join reuses the edges' partitioning by source and
        # shuffles only the rank vector; below it, the planner broadcasts the smaller side.
        inflow = weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src").select(
            F.col("dst").alias("node"), F.lit(None).cast("boolean").alias("dangling"),
            F.lit(None).cast("double").alias("old"), (F.col("rank") * F.col("w")).alias("c"),
        )
        before = ranks.select("node", "dangling", F.col("rank").alias("old"), F.lit(0.0).alias("c"))
        new_ranks = (
            before.unionByName(inflow)
            .groupBy("node")
            .agg(F.max("dangling").alias("dangling"), F.max("old").alias("old"), F.sum("c").alias("inflow"))
            .select(
                "node",
                "dangling",
                "old",
                (F.lit(base) + F.lit(damping) * (F.col("inflow") + F.lit(dangling_mass / n))).alias("rank"),
            )
        )
        if iteration % checkpoint_every == 0:
            new_ranks = new_ranks.checkpoint()
        else:
            new_ranks = new_ranks.persist(StorageLevel.MEMORY_AND_DISK)
        step = new_ranks.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dmass"),
        ).first()
        ranks.unpersist()
        ranks = new_ranks
        dangling_mass = float(step["dmass"] or 0.0)
        if float(step["delta"]) < tolerance:
            break
    result = ranks.select("node", "rank").checkpoint()
    ranks.unpersist()
    weighted.unpersist()
    return result
