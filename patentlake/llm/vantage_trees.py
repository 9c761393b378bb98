"""Nearest neighbours by cosine, from vantage-point trees over shards of all vectors.

Vectors of length one are as near by cosine as by straight distance, and distances obey the
triangle inequality.  All vectors are dealt to cells around pivots, and cells to shards of a bounded
size.  Every shard is a vantage-point tree: a node holds one vector, the vantage point, and parts
the others into a nearer and a farther half.  If a query's best neighbours so far are closer than
the gap between the query and a half, or between the query and a whole cell, that part is skipped.

``factor`` relaxes this test: a part is skipped when ``factor`` times its gap is more than the
distance of the worst neighbour kept.  At 1 the search is exact; more skips more and may miss some.

The index is an ordinary table, one row per vector in the order of its tree.  A query is first
searched for in the cells around its own pivot, which gives a distance to beat.  Then it goes only to the
cells that may hold something closer.  Queries reach a shard in blocks, so neither many queries
nor many vectors at one place meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentlake.operators.ranking import top_k_per_group
from patentlake.runtime import work_dir

LEAF_ROWS = 128
QUERY_BLOCK = 2048
#: Gaps are floating-point numbers; rounding errors are far smaller than this.
SLACK = 1e-9


def table_of(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long vectors as rows of doubles, scaled by powers of two so that no square overflows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(float)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` and the same row of ``b``; equal rows give equal results."""
    squares = np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b)
    return np.einsum("ij,ij->i", a, b) / np.sqrt(squares)


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one."""
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all rows of two tables of unit vectors."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def plant(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the points as a tree, and give every vantage point the radius of its nearer half.

    A node over ``[low, high)`` has its vantage point at ``low``; the nearer half follows, then the
    farther.
    """
    order, radius = np.arange(len(points)), np.zeros(len(points))
    nodes = [(0, len(points))]
    while nodes:
        low, high = nodes.pop()
        if high - low <= LEAF_ROWS:
            continue
        apart = distances(points[order[low:low + 1]], points[order[low + 1:high]])[0]
        half = (high - low) // 2
        parted = np.argpartition(apart, half - 1)
        order[low + 1:high] = order[low + 1:high][parted]
        radius[low] = apart[parted[half - 1]]
        nodes += [(low + 1, low + 1 + half), (low + 1 + half, high)]
    return order, radius


class Search:
    """The ``k`` nearest points of one tree for a block of queries that know a distance to beat."""

    def __init__(self, points: np.ndarray, radius: np.ndarray, queries: np.ndarray, beat: np.ndarray, k: int, factor: float):
        self.points, self.radius, self.queries, self.factor = points, radius, queries, factor
        self.apart = np.repeat(beat[:, None], k, axis=1)
        self.place = np.full(self.apart.shape, -1)
        self.done = np.full(len(queries), -1)
        self.compared = 0
        everyone = np.arange(len(queries))
        self.descend(everyone)
        self.sweep(everyone)

    def offer(self, who: np.ndarray, low: int, high: int) -> None:
        """Compare queries with the points in ``[low, high)`` and keep the nearest ``k``."""
        self.compared += len(who) * (high - low)
        k = self.apart.shape[1]
        new = distances(self.queries[who], self.points[low:high])
        # Only queries that gain something are sorted again.
        gains = new.min(axis=1) <= self.apart[who, -1] + SLACK
        who, new = who[gains], new[gains]
        if new.shape[1] > k:
            best = np.argpartition(new, k - 1, axis=1)[:, :k]
            new = np.take_along_axis(new, best, axis=1)
        else:
            best = np.broadcast_to(np.arange(new.shape[1]), new.shape)
        apart = np.hstack([self.apart[who], new])
        place = np.hstack([self.place[who], low + best])
        # Of equal distances the new one goes first: a distance to beat names no point.
        order = np.lexsort((place < 0, apart), axis=1)[:, :k]
        self.apart[who] = np.take_along_axis(apart, order, axis=1)
        self.place[who] = np.take_along_axis(place, order, axis=1)

    def descend(self, who: np.ndarray) -> None:
        """Bring every query to the leaf on its own side of all vantage points."""
        nodes = [(0, len(self.points), who)]
        while nodes:
            low, high, who = nodes.pop()
            if not len(who):
                continue
            if high - low <= LEAF_ROWS:
                self.offer(who, low, high)
                self.done[who] = low
                continue
            near = distances(self.queries[who], self.points[low:low + 1])[:, 0] <= self.radius[low]
            middle = low + 1 + (high - low) // 2
            nodes += [(low + 1, middle, who[near]), (middle, high, who[~near])]

    def sweep(self, who: np.ndarray) -> None:
        """Visit all other parts that may hold a nearer point."""
        nodes = [(0, len(self.points), who, np.zeros(len(who)))]
        while nodes:
            low, high, who, gap = nodes.pop()
            open_ = self.factor * gap <= self.apart[who, -1] + SLACK
            who = who[open_]
            if high - low <= LEAF_ROWS:
                who = who[self.done[who] != low]
                if len(who):
                    self.offer(who, low, high)
                continue
            if not len(who):
                continue
            self.offer(who, low, low + 1)
            beyond = distances(self.queries[who], self.points[low:low + 1])[:, 0] - self.radius[low]
            middle = low + 1 + (high - low) // 2
            nodes += [(middle, high, who, np.maximum(0, -beyond)), (low + 1, middle, who, np.maximum(0, beyond))]


def _plant_shard(rows: pa.Table) -> pa.Table:
    """One shard of the index: its rows in the order of the tree."""
    order, radius = plant(unit(table_of(rows["vector"])))
    return rows.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order)))).append_column(
        "radius", pa.array(radius)
    )


def _search_shard(k: int, factor: float):
    """Find the ``k`` nearest vectors of one shard for a block of queries."""

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        if asked.num_rows and shard.num_rows:
            points, queries = table_of(shard["vector"]), table_of(asked["vector"])
            found = Search(unit(points), shard["radius"].to_numpy(), unit(queries), asked["beat"].to_numpy(), k, factor)
            who, which = np.nonzero(found.place >= 0)
            place, apart = found.place[who, which], found.apart[who, which]
            score = cosines(queries[who], points[place])
        else:
            who = place = np.zeros(0, int)
            apart = score = np.zeros(0)
        return pa.table({
            "query_id": asked["query_id"].take(pa.array(who)), "part": asked["part"].take(pa.array(who)),
            "ids": shard["ids"].take(pa.array(place)), "apart": apart, "score": score,
        })

    return search


class VantageIndex:
    """All vectors of a table ``id, vector`` in vantage-point trees, stored in the shared folder.

    Rows without an id, and vectors that are null, zero, of another ``length`` or hold null or
    non-finite components take no part.  Rows with one id count once, with their least vector.

    Equal vectors are one entry with their ``most`` smallest ids, which is all that a search for
    fewer neighbours can return.  ``shard_rows`` bounds a tree.  Pivots, at most ``most_pivots``,
    are chosen by hash and go to every task; a crowded cell is split into several shards.
    """

    def __init__(
        self, vectors: DataFrame, length: int, most: int = 6, shard_rows: int = 16_384, most_pivots: int = 1024
    ):
        self.spark, self.most = vectors.sparkSession, most
        self.folder = work_dir(self.spark, "vantage-trees")
        usable = (F.size("vector") == length) & F.exists("vector", lambda x: x != 0) & F.forall(
            "vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
        )
        self.items = self._stored("items", (
            vectors.where(F.col("id").isNotNull() & usable).groupBy("id").agg(F.min("vector").alias("vector"))
        ))
        distinct = self._stored("distinct", (
            top_k_per_group(self.items, "vector", [F.col("id").asc()], most)
            .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        ))
        wanted = min(most_pivots, -(-distinct.count() // shard_rows))
        chosen = distinct.orderBy(F.xxhash64("vector"), "vector").limit(wanted).select("vector").toArrow()
        self.pivots = unit(table_of(chosen["vector"])) if wanted else np.zeros((0, length))
        celled = self._stored("celled", self._in_cells(distinct))
        cells = celled.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("off").alias("reach")).collect()
        self.reach, self.parts = np.full(wanted, -1.0), np.ones(wanted, int)
        for cell in cells:
            self.reach[cell["cell"]], self.parts[cell["cell"]] = cell["reach"], -(-cell["n"] // shard_rows)
        part = F.pmod(F.xxhash64("vector"), self._by_cell(self.parts))
        kind = dict(celled.dtypes)
        self.trees = self._stored("trees", (
            celled.select("cell", part.cast("int").alias("part"), "ids", "vector")
            .groupBy("cell", "part").applyInArrow(
                _plant_shard, f"cell int, part int, ids {kind['ids']}, vector {kind['vector']}, place long, radius double"
            )
        ))

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _by_cell(self, values: np.ndarray) -> Column:
        """The value of each row's cell."""
        return F.element_at(F.lit([int(v) for v in values] or [1]), F.col("cell") + 1)

    def _in_cells(self, df: DataFrame) -> DataFrame:
        """Add the ``cell`` of the nearest pivot and how far ``off`` that is."""
        pivots = self.pivots

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low in range(0, batch.num_rows, QUERY_BLOCK):
                    rows = batch.slice(low, QUERY_BLOCK)
                    apart = distances(unit(table_of(rows["vector"])), pivots)
                    yield rows.append_column("cell", pa.array(apart.argmin(axis=1), pa.int32())).append_column(
                        "off", pa.array(apart.min(axis=1))
                    )

        fields = ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
        return df.mapInArrow(place, f"{fields}, cell int, off double")

    def _other_cells(self, asked: DataFrame, factor: float) -> DataFrame:
        """One row for every further cell that may hold a neighbour closer than ``beat``."""
        pivots, reach = self.pivots, self.reach

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low in range(0, batch.num_rows, QUERY_BLOCK):
                    rows = batch.slice(low, QUERY_BLOCK)
                    apart = distances(unit(table_of(rows["vector"])), pivots)
                    home, beat = rows["cell"].to_numpy(), rows["beat"].to_numpy()
                    # A cell lies within its reach, and on its own side of the border between pivots.
                    border = (apart - rows["off"].to_numpy()[:, None]) / 2
                    gap = np.maximum(np.maximum(apart - reach, border), 0)
                    visit = (factor * gap <= beat[:, None] + SLACK) & (reach >= 0)
                    visit[np.arange(len(home)), home] = False
                    who, cell = np.nonzero(visit)
                    found = rows.take(pa.array(who))
                    yield found.set_column(
                        found.schema.get_field_index("cell"), "cell", pa.array(cell, pa.int32())
                    )

        return asked.mapInArrow(route, asked.schema)

    def _searched(self, asked: DataFrame, name: str, k: int, factor: float) -> DataFrame:
        """The nearest vectors of every shard in the cells that ``asked`` names."""
        counts = {r["cell"]: r["count"] for r in asked.groupBy("cell").count().collect()}
        blocks = np.array([-(-counts.get(cell, 0) // QUERY_BLOCK) for cell in range(len(self.parts))], int)
        block = F.pmod(F.xxhash64("query_id"), F.greatest(self._by_cell(blocks), F.lit(1))).cast("int")
        targets = asked.withColumns({
            "block": block, "part": F.explode(F.sequence(F.lit(0), self._by_cell(self.parts).cast("int") - 1)),
        })
        # A shard is read once for each block of queries; cells without queries are not read.
        shards = self.trees.where(self._by_cell(blocks) > 0).withColumn(
            "block", F.explode(F.sequence(F.lit(0), self._by_cell(blocks).cast("int") - 1))
        )
        kind = dict(self.trees.dtypes)["ids"]
        key = ["cell", "part", "block"]
        return self._stored(name, (
            targets.groupBy(*key).cogroup(shards.groupBy(*key)).applyInArrow(
                _search_shard(k, factor),
                f"query_id {kind[len('array<'):-1]}, part int, ids {kind}, apart double, score double",
            )
        ))

    def nearest(self, queries: Column, k: int = 5, factor: float = 1.0) -> DataFrame:
        """The ``k`` nearest other rows of every indexed row for which ``queries`` holds.

        Returns ``query_id, rank`` (from 1)``, id, score`` (the cosine), nearest first and ties by
        the smaller id; fewer than ``k`` where there are no more rows.
        """
        if k >= self.most:
            raise ValueError(f"an index that keeps {self.most} ids of equal vectors finds at most {self.most - 1} neighbours")
        asked = self._stored(f"asked-{k}-{factor}", self._in_cells(
            self.items.where(queries).select(F.col("id").alias("query_id"), "vector")
        ))
        farthest = F.lit(3.0)
        near = self._searched(asked.withColumn("beat", farthest), f"near-{k}-{factor}", k + 1, factor)
        beat = (
            near.groupBy("query_id", "part").agg(F.max("apart").alias("worst"), F.count(F.lit(1)).alias("n"))
            .groupBy("query_id").agg(F.min(F.when(F.col("n") > k, F.col("worst")).otherwise(farthest)).alias("beat"))
        )
        others = self._stored(f"others-{k}-{factor}", self._other_cells(asked.join(beat, "query_id"), factor))
        found = near.unionByName(self._searched(others, f"far-{k}-{factor}", k + 1, factor))
        pairs = found.select("query_id", F.explode("ids").alias("id"), "score").where("id != query_id")
        order = [F.col("score").desc(), F.col("id").asc()]
        best = top_k_per_group(pairs, "query_id", order, k)
        return best.select(
            "query_id", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)).alias("rank"), "id", "score"
        )
