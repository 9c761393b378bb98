"""A hash tree over the rows of a table, and the version of it that every changed row makes.

Each group of rows (such as a language) has its own tree.  Its leaves are the digests of its
rows in key order; two neighbouring nodes become one, and a node left over at the end of a level
goes up alone.  The roots of all groups, in group order, are the leaves of the tree above them.

Trees are persistent: a changed leaf never alters a stored node.  It makes a version of its own
that shares all other nodes and copies only the ancestors of the leaf.  Nodes are worked out in
aligned blocks of ``BLOCK_LEVELS`` levels, one small group of rows each.  What a version copies in
a block ends at the root of the block, and is carried on in the layer of blocks above, which is
smaller by a factor of 1,024.  So no task and no machine ever holds a whole tree.

Places in a tree come from a sort into files and the row counts of these files, and every layer
is stored in the shared checkpoint folder: a lost executor repeats only its own tasks.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlake.runtime import work_dir
from patentlake.sources.tables import ROW, with_row_position

BLOCK_LEVELS = 10


def row_digest(*values: Column) -> Column:
    """Digest of a row: ``-`` for every null, else byte count, colon and text of the value."""
    texts = [value.cast("string") for value in values]
    sized = (F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts)
    return F.sha2(F.concat(*(F.coalesce(s, F.lit("-")) for s in sized)), 256)


def _block_paths(block: pa.Table) -> pa.Table:
    """Add to every node of a block its siblings on the way up, and the root of the block.

    A sibling is null where the node goes up alone.
    """
    block = block.sort_by("place")
    nodes = block["node"].to_pylist()
    siblings: list[list[str | None]] = [[] for _ in nodes]
    for level in range(min(BLOCK_LEVELS, (block["nodes"][0].as_py() - 1).bit_length())):
        for place, path in enumerate(siblings):
            other = place >> level ^ 1
            path.append(nodes[other] if other < len(nodes) else None)
        nodes = [sha256("".join(nodes[k:k + 2]).encode()).hexdigest() for k in range(0, len(nodes), 2)]
    return block.append_column("siblings", pa.array(siblings, pa.list_(pa.string()))).append_column(
        "top", pa.array(nodes * block.num_rows, pa.string())
    )


def _ancestors(node: Column, place: Column, siblings: Column) -> Column:
    """The digests above ``node``, nearest first, after ``node`` itself."""

    def up(path: Column, sibling: Column) -> Column:
        own, at = F.element_at(path["nodes"], -1), path["place"]
        pair = F.when(at % 2 == 0, F.concat(own, sibling)).otherwise(F.concat(sibling, own))
        above = F.array(F.sha2(F.coalesce(pair, own), 256))
        return F.struct(F.concat(path["nodes"], above).alias("nodes"), F.shiftright(at, 1).alias("place"))

    start = F.struct(F.array(node).alias("nodes"), place.alias("place"))
    kind = "struct<nodes: array<string>, place: bigint>"
    return F.aggregate(siblings, start.cast(kind), lambda path, s: up(path, s).cast(kind))["nodes"]


def _in_order(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their place in ``tree`` and its number of ``nodes``, by sorted files.

    Equal rows are told apart by where they were read, so that many copies fill many files.
    """
    (
        rows.withColumn("read", F.monotonically_increasing_id())
        .repartitionByRange(*order, "read").sortWithinPartitions(*order, "read").drop("read")
        .write.parquet(folder)
    )
    placed = with_row_position(rows.sparkSession.read.parquet(folder))
    trees = placed.groupBy("tree").agg(F.min(ROW).alias("first"), F.count(F.lit(1)).alias("nodes"))
    return placed.join(trees, "tree").withColumn("place", F.col(ROW) - F.col("first")).drop(ROW, "first")


def _layers(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Blocks of all trees from the leaves up, until every tree has one node.

    ``nodes`` has ``tree``, ``place``, ``nodes`` (their number in the tree), ``node`` and any others.
    """
    spark = nodes.sparkSession
    most = nodes.agg(F.max("nodes")).first()[0] or 1
    layers = []
    while not layers or most > 1:
        path = f"{folder}/{len(layers)}"
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
        # One key, so that blocks are dealt out one by one and not all of a large tree together.
        blocks = nodes.groupBy(F.struct("tree", F.shiftright("place", BLOCK_LEVELS)).alias("block"))
        (
            blocks.applyInArrow(_block_paths, f"{fields}, siblings array<string>, top string")
            .write.option("compression", "zstd").parquet(path)
        )
        layers.append(spark.read.parquet(path))
        size = 1 << BLOCK_LEVELS
        nodes = layers[-1].where(F.col("place") % size == 0).select(
            "tree", F.shiftright("place", BLOCK_LEVELS).alias("place"),
            F.ceil(F.col("nodes") / size).alias("nodes"), F.col("top").alias("node"),
        )
        most = -(-most // size)
    return layers


def _climbed(rows: DataFrame) -> DataFrame:
    """Carry every row to the root of the block whose siblings ``beside`` it holds.

    ``found`` becomes the root that the row's present digest gives, and a changed row copies the
    ancestors on its way.
    """
    copied = F.slice("path", 2, F.size("path"))
    return rows.withColumn("path", _ancestors(F.col("found"), F.col("place"), F.col("beside"))).withColumns({
        "place": F.shiftright("place", BLOCK_LEVELS),
        "siblings": F.concat("siblings", "beside"),
        "found": F.element_at("path", -1),
        "copies": F.concat("copies", copied),
    }).drop("path", "beside")


def _through(rows: DataFrame, layers: list[DataFrame]) -> DataFrame:
    """Carry every row on through ``layers``; its node in the first is at ``tree`` and ``place``."""
    for layer in layers:
        step = layer.select("tree", "place", F.col("siblings").alias("beside"), "top")
        rows = _climbed(rows.drop("top").join(step, ["tree", "place"]))
    return rows


def hash_tree(rows: DataFrame) -> DataFrame:
    """Prove every row of ``group, key, leaf, current`` against the root of the whole table.

    ``leaf`` is the digest that the tree is built from, ``current`` the digest of the row as it is
    now.  Returned are ``group``, ``key``, ``leaf`` and

    * ``subroot``, ``root``: root of the row's group, and of all groups;
    * ``siblings``: the nodes beside the way from the leaf to ``root``, null where there is none;
    * ``found``: the root that ``current`` and the siblings give, equal to ``root`` if nothing changed;
    * ``copies``: the ancestors that the version of a changed row copies, up to its own root (null
      for unchanged rows).

    Groups come in text order, null first.  Within a group rows are ordered by key, null first,
    then by leaf; equal rows are leaves of their own.  An empty table gives no rows.
    """
    folder = work_dir(rows.sparkSession, "hash-tree")
    # A null group and the group '' are different trees; this keeps both apart and in order.
    named = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    rows.select("group", "key", "leaf", "current", named.alias("tree")).write.parquet(f"{folder}/rows")
    staged = rows.sparkSession.read.parquet(f"{folder}/rows")
    leaves = _in_order(staged, ["tree", "key", "leaf"], f"{folder}/leaves")
    first, *upper = _layers(leaves.withColumnRenamed("leaf", "node"), f"{folder}/layers")
    roots = [first, *upper][-1].where(F.col("place") == 0)
    groups = _in_order(
        roots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("node")),
        ["tree", "of"], f"{folder}/groups",
    )
    above = _layers(groups, f"{folder}/above")

    none = F.array().cast("array<string>")
    start = first.select(
        "group", "key", F.col("node").alias("leaf"), "tree", "place", F.col("current").alias("found"),
        F.col("siblings").alias("beside"), none.alias("siblings"),
        F.when(F.col("current") != F.col("node"), none).alias("copies"), "top",
    )
    in_group = _through(_climbed(start), upper).withColumnRenamed("top", "subroot").drop("place")
    placed = in_group.join(groups.select(F.col("of").alias("tree"), "place"), "tree")
    proved = _through(placed.withColumns({"tree": F.lit(""), "top": F.lit("")}), above)
    return proved.select(
        "group", "key", "leaf", "subroot", F.col("top").alias("root"), "siblings", "found", "copies"
    )
