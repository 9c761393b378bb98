"""Near-duplicate documents by set sketches, with every link confirmed on the whole texts.

A document's set is its distinct runs of a few words, three unless asked otherwise.  For each of 128 registers, every element
gets an exponentially distributed value; the register keeps the least, rounded to a power of a
base close to 1.  Two sets agree in a register about as often as their similarity, and the
sketch of a union is the greater of both registers.

1. Texts with equal sets form a class, so copies are one node from here on.
2. Classes that agree in several registers at once share a bucket: eight where sets have to be
   85 % alike, fewer for a lower limit.  There are 40 choices of these registers, so a pair at the
   limit misses every bucket less than once in a thousand times.
3. Each member is compared with the leader of its bucket, not with all others.  The leader is
   the member that shares most buckets with others, such as the text that all were copied from.  Pairs first
   have to look similar enough by the likelihood of their registers; the whole sets then decide.
4. Links give components.  Where a bucket still holds several components, pairs between them are
   compared too, so a link between two members that are unlike their leader is not lost.  Runs of
   words that only one of them has cannot be shared.  All others are counted in 32 groups by
   their hash, and two sets share no more of a group than the smaller count.  This bound rules
   out most of these pairs before they are formed, and never one that is alike.

Stages are written to the shared checkpoint folder and read back, so a lost executor costs the
tasks it ran, and nothing larger than a count reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlake.llm import textarrays
from patentlake.llm.batches import bound_text_batches
from patentlake.operators.graph import connected_components
from patentlake.runtime import work_dir

REGISTERS, BANDS = 128, 40
BASE, RATE = 1.001, 20.0
#: How often a pair at the limit agrees in all registers of a band, at least.
BAND_CHANCE = 0.26
#: Up to so many nodes, the list of texts to compare is sent to all tasks.
BROADCAST_NODES = 4_000_000
#: Elements are counted by their hash in so many groups.
GROUPS = 32

_WORDS = textarrays.alphabet(textarrays.WHITESPACE, fold_case=True)
_FACTORS = textarrays.mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = textarrays.mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64))
_CHOICES = np.stack([np.random.default_rng(band).permutation(REGISTERS) for band in range(BANDS)])


def band_registers(percent: int) -> int:
    """How many registers a band has, so that sets ``percent`` alike share a bucket."""
    if percent >= 100:
        return REGISTERS
    return max(1, min(REGISTERS, int(np.log(BAND_CHANCE) / np.log(percent / 100))))


def estimate_margin(percent: int) -> float:
    """Five standard errors of the estimate for sets ``percent`` alike."""
    return 5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words has one element for all of them; one without words has none.
    """
    for block in textarrays.blocks(texts):
        words, first = textarrays.word_hashes(block, _WORDS)
        runs = [words]
        for k in range(1, size):
            runs.append(textarrays.mix(runs[-1][:-1]) + words[k:] if len(words) > k else words[:0])
        for begin, end in zip(first, first[1:], strict=False):
            if end - begin >= size:
                yield np.unique(runs[-1][begin:end - size + 1])
            else:
                yield runs[max(end - begin - 1, 0)][begin:min(end, begin + 1)]


def registers(elements: np.ndarray) -> np.ndarray:
    """Sketch of a set that is not empty."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(elements), 2048):
        values = np.multiply.outer(_FACTORS, elements[at:at + 2048])
        values += _SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    uniform = (least.astype(float) + 1) / 2.0**64
    value = -np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535).astype(np.uint16)


def bucket_keys(sketches: np.ndarray, size: int) -> np.ndarray:
    """One key for each sketch and band of ``size`` registers."""
    picked = sketches.astype(np.uint64)[:, _CHOICES[:, :size]]
    keys = np.zeros(picked.shape[:2], np.uint64)
    for k in range(size):
        keys = textarrays.mix(keys + picked[:, :, k] + np.uint64(1))
    return textarrays.mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of pairs of sets, from their sketches and sizes."""
    greater, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(u - v * grid), chance(v - u * grid)
    likelihood = (
        greater[:, None] * np.log(up + 1e-12)
        + less[:, None] * np.log(down + 1e-12)
        + (REGISTERS - greater - less)[:, None] * np.log(np.maximum(1 - up - down, 1e-12))
    )
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


SKETCHED = "struct<n: long, class: binary, sketch: binary, keys: array<long>, groups: array<int>>"


def _sketched(texts: pa.Array, size: int, percent: int) -> pa.Array:
    sizes, classes, sketches, groups = [], [], [], []
    for elements in shingle_sets(texts, size):
        sizes.append(len(elements))
        groups.append(np.bincount((elements % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS))
        if len(elements):
            scrambled = textarrays.mix(elements * np.uint64(3))
            both = np.array([elements.sum(dtype=np.uint64), scrambled.sum(dtype=np.uint64)])
            classes.append(both.tobytes())
            sketches.append(registers(elements))
        else:
            classes.append(None)
            sketches.append(np.zeros(REGISTERS, np.uint16))
    stacked = np.stack(sketches) if sketches else np.zeros((0, REGISTERS), np.uint16)
    keys = bucket_keys(stacked, band_registers(percent)).ravel()
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
            pa.array([s.tobytes() for s in stacked], pa.binary()),
            pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, BANDS, dtype=np.int32), pa.array(keys)),
            pa.array(groups, pa.list_(pa.int32())),
        ],
        ["n", "class", "sketch", "keys", "groups"],
    )


def _estimated(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    if len(a) == 0:
        return pa.array([], pa.float64())
    x, y = (np.frombuffer(b"".join(s.to_pylist()), np.uint16).reshape(-1, REGISTERS) for s in (a, b))
    return pa.array(estimate(x, y, size_a.to_numpy(), size_b.to_numpy()))


def _alike(a: pa.Array, b: pa.Array, size: int, percent: int) -> pa.Array:
    out = []
    for x, y in zip(shingle_sets(a, size), shingle_sets(b, size), strict=True):
        union = len(np.unique(np.concatenate([x, y])))
        out.append(100 * (len(x) + len(y) - union) >= percent * union)
    return pa.array(out, pa.bool_())


def _elements(texts: pa.Array, size: int) -> pa.Array:
    return pa.array([s.view(np.int64) for s in shingle_sets(texts, size)], pa.list_(pa.int64()))


def _sketcher(size: int, percent: int) -> Callable[..., Column]:
    def sketch(texts: pa.Array) -> pa.Array:
        return _sketched(texts, size, percent)

    return F.arrow_udf(sketch, SKETCHED)


def _comparer(size: int, percent: int) -> Callable[..., Column]:
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return _alike(a, b, size, percent)

    return F.arrow_udf(compare, "boolean")


def _lister(size: int) -> Callable[..., Column]:
    def list_elements(texts: pa.Array) -> pa.Array:
        return _elements(texts, size)

    return F.arrow_udf(list_elements, "array<long>")


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _texts_of(places: DataFrame, rows: DataFrame) -> DataFrame:
    """``place, text`` of the rows at some places."""
    wanted = places.distinct().checkpoint()
    if wanted.count() <= BROADCAST_NODES:  # 8 bytes each; beyond, texts are shuffled to them
        wanted = F.broadcast(wanted)
    return rows.select("place", "text").join(wanted, "place", "leftsemi")


def _shareable(members: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """``node, n, common, groups``: set size, and the elements that occur in another of the nodes.

    ``common`` counts these elements, ``groups`` counts them by group.
    """
    nodes = members.select("node").distinct()
    elements = _lister(size)("text")
    sets = _texts_of(nodes.select(F.col("node").alias("place")), rows).select("place", elements.alias("set"))
    group = F.pmod("element", F.lit(GROUPS))
    own = (
        sets.select("place", F.explode("set").alias("element"))
        .groupBy("element").agg(F.count(F.lit(1)).alias("times"), F.min("place").alias("node"))
        .where("times = 1").groupBy("node")
        .agg(F.array(*(F.count_if(group == g).cast("int") for g in range(GROUPS))).alias("own"))
    )
    sizes = rows.select(F.col("place").alias("node"), "n", "groups").join(nodes, "node", "leftsemi")
    shared = F.when(F.col("own").isNull(), F.col("groups")).otherwise(F.zip_with("groups", "own", lambda a, b: a - b))
    return sizes.join(own, "node", "left").select("node", "n", shared.alias("groups")).withColumn(
        "common", F.aggregate("groups", F.lit(0), lambda total, count: total + count)
    )


def _links(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the distinct pairs ``a, b`` of nodes whose sets are alike."""

    def side(name: str) -> DataFrame:
        return nodes.select(
            F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}")
        )

    estimated = F.arrow_udf(_estimated, "double")
    sizes_fit = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    likely = (
        pairs.join(side("a"), "a").join(side("b"), "b").where(sizes_fit)
        .where(estimated("sketch_a", "sketch_b", "n_a", "n_b") >= percent / 100 - estimate_margin(percent))
        .select("a", "b")
    ).checkpoint()
    texts = _texts_of(likely.select(F.explode(F.array("a", "b")).alias("place")), rows)
    return (
        likely.join(texts.select(F.col("place").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("place").alias("b"), F.col("text").alias("text_b")), "b")
        .where(_comparer(size, percent)("text_a", "text_b"))
        .select("a", "b")
        .checkpoint()
    )


def near_duplicates(
    df: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 3, least_percent: int = 85
) -> DataFrame:
    """All rows of ``df`` with ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their sets of runs of ``shingle_words`` words are at least
    ``least_percent`` alike: shared elements in a hundred of all elements.
    ``component_id`` is the least key among the documents that links reach, itself included.
    Exactly one row of each component is kept: the one with that key, the first of several
    equal ones.  Rows without words are linked with nothing and kept.  A null key counts as
    greater than all others.  Columns of ``df`` with the new names are replaced.
    """
    bound_text_batches(df.sparkSession)
    folder = work_dir(df.sparkSession, "near-duplicates")
    added = ("n_shingles", "component_id", "kept")
    stored = _stored(
        df.drop(*added).select(F.struct("*").alias("row"), _sketcher(shingle_words, least_percent)(F.col(text)).alias("s"))
        .select("row", "s.*", F.monotonically_increasing_id().alias("place")),
        f"{folder}/rows",
    )
    rows = stored.select(
        "place", "class", "n", "sketch", "keys", "groups", F.col(f"row.{text}").alias("text"), F.col(f"row.{key}").alias("id")
    )
    # A node stands for all texts with equal sets; its number is the place of the first of them.
    firsts = rows.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("place").alias("node"))
    nodes = _stored(
        firsts.join(rows.select(F.col("place").alias("node"), "n", "sketch", "keys"), "node"), f"{folder}/nodes"
    )
    members = nodes.select("node", F.explode("keys").alias("key"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = _stored(members.join(sizes, "key"), f"{folder}/shared")
    reach = shared.groupBy("node").agg(F.sum("size").alias("reach"))
    reaching = shared.select("key", "node").join(reach, "node")
    leaders = reaching.groupBy("key").agg(F.max(F.struct("reach", "node"))["node"].alias("leader"))
    buckets = _stored(shared.select("key", "node").join(leaders, "key"), f"{folder}/buckets")
    pairs = buckets.where("node != leader").select(
        F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")
    ).distinct()
    links = _links(pairs, nodes, rows, shingle_words, least_percent)
    found = connected_components(links, "a", "b")

    component = F.coalesce("component", "node").alias("component")
    placed = buckets.join(found, "node", "left").select("key", "node", component)
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    unsettled = placed.join(mixed.where("low != high").select("key"), "key", "leftsemi").checkpoint()
    open_buckets = unsettled.join(_shareable(unsettled, rows, shingle_words), "node").checkpoint()
    x, y = open_buckets.alias("x"), open_buckets.alias("y")
    in_groups = "aggregate(zip_with(x.groups, y.groups, (a, b) -> least(a, b)), 0, (total, count) -> total + count)"
    could_link = " AND ".join(
        f"{100 + least_percent} * {most} >= {least_percent} * (x.n + y.n)"
        for most in ("least(x.common, y.common)", in_groups)
    )
    across = x.join(y, F.expr(f"x.key = y.key AND x.component < y.component AND {could_link}")).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    ).distinct()
    unseen = across.join(pairs, ["a", "b"], "leftanti")
    late = _links(unseen, nodes, rows, shingle_words, least_percent)
    if not late.isEmpty():
        found = connected_components(links.unionByName(late), "a", "b")

    of_class = nodes.select("class", "node").join(found, "node", "left").select("class", component)
    own = rows.select("place", "id", "n", "class").join(of_class, "class", "left")
    rank = F.struct(F.col("id").isNull().alias("last"), "id", "place")
    first = own.where(F.col("component").isNotNull()).groupBy("component").agg(F.min(rank).alias("first"))
    alone = F.col("first").isNull()
    verdicts = own.join(first, "component", "left").select(
        "place",
        F.col("n").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (alone | (F.col("place") == F.col("first.place"))).alias("kept"),
    )
    return stored.select("row", "place").join(verdicts, "place").select("row.*", *added)
