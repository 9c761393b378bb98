"""Group vectors of whole numbers around centroids, exactly, with few distances (Shallot search).

Every vector remembers its nearest and second-nearest centroid, an upper bound on its distance to
the nearest and a lower bound on that to all others.  When centroids move, the bounds give way by
as much.  While they do not meet, the vector stays where it is and no distance is worked out.

Otherwise the search starts from the closer of the two remembered centroids and looks at that
centroid's neighbours in order of their distance from it.  Only those within the sum of the
vector's distances to the start and to the second-nearest centroid so far can matter, and that
ball shrinks while the search finds closer ones.  Survivors are compared by squared distances in
integers, so ties and near-ties are decided exactly.

Centroids are few (``k`` times the length of a vector) and go to every task.  Vectors stay in
Spark: a round reads the vectors and bounds that the last one stored in the shared checkpoint
folder, and sums the vectors of each cluster before anything reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlake.runtime import work_dir

#: Whole-number components are held within this limit, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Bounds are floating-point numbers; this much more than their rounding errors is left between them.
SLACK = 1e-9


def whole_numbers(vector: str | Column, length: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null unless there are ``length`` finite ones.

    Results beyond ``LARGEST`` are held at it.
    """
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))

    def whole(x: Column) -> Column:
        scaled = F.floor(F.lit(float(scale)) * x.cast("double"))
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), scaled)).cast("int")

    return F.when((F.size(v) == length) & finite, F.transform(v, whole))


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Row-wise squared distances of two integer tables."""
    apart = points - others
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """Centroids, with every one's neighbours in order of distance."""

    def __init__(self, rows: list[list[int]]):
        self.rows = np.array(rows, np.int64)
        apart = np.sqrt(np.array([squared_distances(self.rows, row) for row in self.rows], float))
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)

    def nearest(
        self, points: np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nearest and second-nearest centroid of every point, with their squared distances.

        ``first`` and ``second`` are two different guesses.  The smaller number wins ties.
        """
        one, two = squared_distances(points, self.rows[first]), squared_distances(points, self.rows[second])
        swap = (two < one) | ((two == one) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        one, two = np.where(swap, two, one), np.where(swap, one, two)
        start, known, from_start = first.copy(), second.copy(), np.sqrt(one.astype(float))
        left = np.arange(len(points))
        for rank in range(len(self.rows)):
            ball = (from_start[left] + np.sqrt(two[left].astype(float))) * (1 + SLACK) + SLACK
            left = left[self.apart[start[left], rank] <= ball]
            if not len(left):
                break
            other = self.neighbours[start[left], rank]
            new = (other != start[left]) & (other != known[left])
            at, other = left[new], other[new]
            apart = squared_distances(points[at], self.rows[other])
            wins = (apart < one[at]) | ((apart == one[at]) & (other < first[at]))
            places = ~wins & ((apart < two[at]) | ((apart == two[at]) & (other < second[at])))
            won, placed = at[wins], at[places]
            second[won], two[won] = first[won], one[won]
            first[won], one[won] = other[wins], apart[wins]
            second[placed], two[placed] = other[places], apart[places]
        return first, second, one, two


def reassign(
    centroids: Centroids, moved: np.ndarray, points: np.ndarray,
    first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest and second centroid and both bounds, after each centroid ``moved`` so far."""
    farthest = np.argsort(moved)[::-1][:2]
    upper = upper + moved[first]
    # The most that any centroid but the vector's own has moved.
    lower = lower - moved[np.where(first == farthest[0], farthest[-1], farthest[0])]

    def unsure(rows: np.ndarray) -> np.ndarray:
        return rows[upper[rows] * (1 + SLACK) + SLACK >= lower[rows]]

    rows = unsure(np.arange(len(points)))
    upper[rows] = np.sqrt(squared_distances(points[rows], centroids.rows[first[rows]]).astype(float))
    rows = unsure(rows)
    found = centroids.nearest(points[rows], first[rows], second[rows])
    first, second = first.copy(), second.copy()
    first[rows], second[rows], upper[rows], lower[rows] = found[0], found[1], np.sqrt(found[2]), np.sqrt(found[3])
    return first, second, upper, lower


def _assigned(state: DataFrame, rows: list[list[int]], moved: list[float]) -> DataFrame:
    """``state`` with every vector's clusters, bounds and squared distance brought up to date."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(rows)
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            if len(rows) == 1:
                first = second = np.zeros(len(points), np.int64)
                upper = lower = np.zeros(len(points))
            else:
                known = [batch[c].to_numpy(zero_copy_only=False) for c in ("cluster", "second", "upper", "lower")]
                first, second, upper, lower = reassign(centroids, np.array(moved), points, *known)
            new = {
                "cluster": first, "second": second, "upper": upper, "lower": lower,
                "distance": squared_distances(points, centroids.rows[first]),
            }
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[c]) if c in new else batch[c] for c in batch.schema.names], batch.schema.names
            )

    return state.mapInArrow(assign, state.schema)


def _moved_centroids(state: DataFrame, rows: list[list[int]]) -> list[list[int]]:
    """The rounded-down mean of every cluster; empty clusters keep their centroid."""
    sums = state.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(F.col("point")[k].cast("long")).alias(f"s{k}") for k in range(len(rows[0]))),
    )
    new = list(rows)
    for found in sums.collect():
        new[found["cluster"]] = [found[f"s{k}"] // found["n"] for k in range(len(rows[0]))]
    return new


def cluster_vectors(vectors: DataFrame, first: Column, k: int = 16, rounds: int = 3) -> DataFrame:
    """Assign every row of ``id, point`` to one of ``k`` clusters.

    The ``k`` rows that come first by ``first`` (ties: by ``point``) are the centroids to begin
    with; fewer rows give fewer clusters, and an empty table gives no rows.  Each round assigns all
    vectors to their nearest centroid and moves centroids to the rounded-down mean of their
    vectors; then vectors are assigned once more.  Repeated rows count as often as they occur.

    Added are ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (its sums
    over the cluster and over all) and ``centroid``.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "centroid-clusters")
    chosen = vectors.orderBy(first, "point").limit(k).select("point").collect()
    rows = [list(row["point"]) for row in chosen]
    state = vectors.select(
        "id", "point", F.lit(0).cast("long").alias("cluster"), F.lit(1).cast("long").alias("second"),
        # Nothing is known yet: the bounds meet for every vector.
        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"), F.lit(0).cast("long").alias("distance"),
    )
    moved = [0.0] * len(rows)
    for turn in range(rounds + 1 if rows else 0):
        _assigned(state, rows, moved).write.parquet(f"{folder}/{turn}")
        state = spark.read.parquet(f"{folder}/{turn}")
        if turn < rounds:
            new = _moved_centroids(state, rows)
            moved = np.sqrt(squared_distances(np.array(new), np.array(rows)).astype(float)).tolist()
            rows = new
    sums = {r["cluster"]: r["s"] for r in state.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    clusters = spark.createDataFrame(
        [(c, s, sum(sums.values()), rows[c]) for c, s in sums.items()],
        "cluster long, cluster_inertia long, inertia long, centroid array<bigint>",
    )
    # One row for each of the k clusters.
    return state.select("id", "cluster", "distance").join(F.broadcast(clusters), "cluster")
