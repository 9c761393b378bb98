"""Find benchmark passages in documents, also where a few words were changed.

Passages and documents are compared as words in lower case without punctuation, by edit
distance.  Edit distance is hard to index, so each window of a passage's size takes a random
walk: at every step it shows its current word, and the word decides by a fixed coin whether the
walk moves on.  Two windows with few edits between them fall back into step after each edit and
then show the same words, so they agree in many places of the walk.  Comparing a few places at a
time, from several steps on, finds such pairs.  Which steps it takes to find ``TARGET`` of all copies
with the most edits allowed is worked out for passages of each length, by editing some of them at
random.  The exact edit distance then decides.

Windows in which too few words occur in any passage cannot match and skip the walk.

Short passages are looked up as exact runs of words.  From ``LEAST_EDITED`` words on one edit is
allowed: it leaves one half of the passage as it was, so both halves are looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentlake.llm import textarrays
from patentlake.llm.batches import bound_text_batches

#: Places of a walk that are compared together, and the steps between them: near enough that walks
#: in step at the first mostly still are at the last, and far enough apart to show different words.
#: Closer ones follow if the others do not find enough, as on short walks.
PLACES, STRIDES = 4, (3, 2, 1)
#: Share of copies with the most edits allowed that the walks shall find.
TARGET = 0.9
#: Passages with fewer words than this are found without edits only.
LEAST_EDITED = 5
#: Edits allowed for each word of a passage.
EDIT_RATE = 0.2
#: Passages of a group are at most this much longer than its shortest.
SPREAD = 1.5

_WORDS = textarrays.alphabet(textarrays.PUNCTUATION)
FOUND = "array<struct<item_id: long, word: int, edits: int, words: int>>"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return textarrays.word_hashes(pc.utf8_lower(texts), _WORDS)


def least_edits(item: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Edit distance of ``item`` to the closest stretch of words in each row of ``regions``."""
    places = np.arange(regions.shape[1] + 1, dtype=np.int32)
    cost = np.zeros((len(regions), len(places)), np.int32)
    for k, word in enumerate(item, 1):
        changed = cost[:, :-1] + (regions != word)
        cost += 1
        np.minimum(cost[:, 1:], changed, out=cost[:, 1:])
        cost[:, 0] = k
        cost = np.minimum.accumulate(cost - places, axis=1) + places
    return cost.min(axis=1)


@dataclass
class Walk:
    """Passages of similar length, and how walks over texts of their size go."""

    items: list[int]
    shortest: int
    #: One odd number for each step; its product with a word's value has the coin as its first bit.
    coins: np.ndarray
    #: The steps that each repeat compares.
    places: np.ndarray

    def shown(self, values: np.ndarray, begin: np.ndarray) -> Iterator[np.ndarray]:
        """The value that walks from each ``begin`` show at every step."""
        at = begin.astype(np.int64)
        for coin in self.coins:
            value = values[at]
            yield value
            at += (value * coin >> np.uint64(63)).view(np.int64)

    def keys(self, values: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Keys (repeat, window) of walks from each ``begin``; texts are padded with zeros."""
        keys = np.zeros((len(self.places), len(begin)), np.uint32)
        for step, value in enumerate(self.shown(values, begin)):
            repeats = np.flatnonzero((self.places == step).any(axis=1))
            if len(repeats):
                word = (value >> np.uint64(32)).astype(np.uint32)
                for repeat in repeats:
                    keys[repeat] *= np.uint32(0x9E3779B1)
                    keys[repeat] += word
        return keys


def edited(words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """``words`` with so many of them replaced, dropped or put in, by unknown words."""
    words = list(words)
    for place in rng.choice(len(words), edits, replace=False)[np.argsort(rng.random(edits))]:
        place = min(int(place), len(words) - 1)
        kind = rng.integers(4)
        words[place:place + (kind != 0)] = [] if kind == 1 else [0]
    return np.array(words, np.int64)


def padded(words: np.ndarray, first: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Words with ``gap`` zeros after each text, and the new place of each word."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(words)) + owner * gap
    out = np.zeros(len(words) + (len(first) - 1) * gap, words.dtype)
    out[place] = words
    return out, place


def run_keys(codes: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of ``size`` words."""
    codes = codes.astype(np.uint64)
    runs = len(codes) - size + 1
    keys = codes[:runs]
    for k in range(1, size):
        keys = textarrays.mix(keys) + codes[k:k + runs]
    return keys


class Passages:
    """An index over benchmark passages that finds them in text columns.

    Passages under ``least_words`` words are looked up by runs of words, others by walks.
    """

    def __init__(self, item_ids: list[int], texts: pa.Array, least_words: int = 8):
        hashes, first = _words(texts)
        chosen = [k for k in range(len(texts)) if first[k + 1] > first[k]]
        self.item_ids = [item_ids[k] for k in chosen]
        self.vocabulary = np.unique(hashes)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.vocabulary >> np.uint64(48)] = True
        self.items = [
            np.searchsorted(self.vocabulary, hashes[first[k]:first[k + 1]]) + 1 for k in chosen
        ]
        # What each word shows on a walk; unknown words all show the same.
        self.values = np.append(np.uint64(0xD1B54A32D192ED03), textarrays.mix(self.vocabulary))
        self.groups: list[Walk] = []
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        rng = np.random.default_rng(5)
        by_length = sorted(range(len(self.items)), key=lambda k: len(self.items[k]))
        #: For each number of words of short passages: their keys, and the passages of each key.
        self.short: list[tuple[int, np.ndarray, list[list[int]]]] = []
        for size in range(1, least_words):
            of_key: dict[int, list[int]] = {}
            for k in by_length:
                if len(self.items[k]) == size:
                    of_key.setdefault(int(run_keys(self.items[k], size)[0]), []).append(k)
            if of_key:
                self.short.append((size, np.array(sorted(of_key), np.uint64), [of_key[x] for x in sorted(of_key)]))
        #: Halves of short passages that may have an edit: size, where they begin, keys and passages.
        self.halves: list[tuple[int, int, np.ndarray, list[list[int]]]] = []
        for size in range(LEAST_EDITED, least_words):
            for low, high in ((0, size // 2), (size // 2, size)):
                of_key = {}
                for k in by_length:
                    if len(self.items[k]) == size:
                        of_key.setdefault(int(run_keys(self.items[k][low:high], high - low)[0]), []).append(k)
                if of_key:
                    self.halves.append(
                        (high - low, low, np.array(sorted(of_key), np.uint64), [of_key[x] for x in sorted(of_key)])
                    )
        by_length = [k for k in by_length if len(self.items[k]) >= least_words]
        while by_length:
            shortest = len(self.items[by_length[0]])
            group = [k for k in by_length if len(self.items[k]) < SPREAD * shortest]
            by_length = by_length[len(group):]
            steps = int(1.5 * shortest)
            coins = rng.integers(0, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1)
            walk = Walk(group, shortest, coins, np.zeros((0, PLACES), int))
            walk.places = self._places(walk, rng)
            repeats = len(walk.places)
            starts = np.cumsum([0, *(len(self.items[k]) for k in group)])
            words, place = padded(np.concatenate([self.items[k] for k in group]), starts, steps)
            keys = walk.keys(self.values[words], place[starts[:-1]])
            order = np.argsort(keys, axis=1)
            maybe = np.zeros((repeats, 1 << 16), bool)
            for repeat in range(repeats):
                maybe[repeat, keys[repeat] >> np.uint32(16)] = True
            self.groups.append(walk)
            self.tables.append((np.take_along_axis(keys, order, axis=1), order, maybe))

    def _places(self, walk: Walk, rng: np.random.Generator, trials: int = 1000) -> np.ndarray:
        """Places to compare so that ``TARGET`` of passages with the most edits allowed are found."""
        originals = [self.items[k] for k in rng.choice(walk.items, trials)]
        copies = [edited(words, int(EDIT_RATE * len(words)), rng) for words in originals]
        shown = []
        for texts in (originals, copies):
            starts = np.cumsum([0, *map(len, texts)])
            words, place = padded(np.concatenate(texts), starts, len(walk.coins))
            shown.append(np.stack(list(walk.shown(self.values[words], place[starts[:-1]]))))
        alike = shown[0] == shown[1]
        places, missed = [], np.ones(trials, bool)
        for stride in STRIDES:
            choices = np.arange(len(walk.coins) - (PLACES - 1) * stride)[:, None] + stride * np.arange(PLACES)
            finds = alike[choices].all(axis=1)
            while missed.mean() > 1 - TARGET:
                best = int((finds & missed).sum(axis=1).argmax())
                if not (finds[best] & missed).any():
                    break
                places.append(choices[best])
                missed &= ~finds[best]
        return np.stack(places)

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary, 0 for others."""
        codes = np.zeros(len(hashes), np.int64)
        known = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[known]), len(self.vocabulary) - 1)
        codes[known] = np.where(self.vocabulary[place] == hashes[known], place + 1, 0)
        return codes

    def _candidates(self, codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Passages, and the words from which on a walk agrees with theirs."""
        total = np.append(0, np.cumsum(codes > 0))
        ends = np.repeat(first[1:], np.diff(first))
        words, place = padded(codes, first, max((len(walk.coins) for walk in self.groups), default=0))
        values = self.values[words]
        for walk, (keys, order, maybe) in zip(self.groups, self.tables, strict=True):
            begin = np.arange(len(codes))
            least = walk.shortest * (1 - EDIT_RATE * SPREAD)
            begin = begin[total[np.minimum(begin + walk.shortest, ends)] - total[:-1] >= least]
            for at in range(0, len(begin), 1 << 15):
                some = begin[at:at + (1 << 15)]
                walked = walk.keys(values, place[some])
                for repeat in range(len(walked)):
                    hit = np.flatnonzero(maybe[repeat, walked[repeat] >> np.uint32(16)])
                    low = np.searchsorted(keys[repeat], walked[repeat, hit], side="left")
                    high = np.searchsorted(keys[repeat], walked[repeat, hit], side="right")
                    for k in range(int((high - low).max(initial=0))):
                        there = low + k < high
                        found = order[repeat, low[there] + k]
                        for item in np.unique(found):
                            yield walk.items[item], some[hit[there][found == item]]

    def _edited_short(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Short passages, the words where one of their halves begins, and where in them that is."""
        for size, low, keys, items in self.halves:
            if len(codes) < size:
                continue
            runs = run_keys(codes, size)
            at = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == runs)
            for key in np.unique(at[hit]):
                begin = hit[at[hit] == key]
                for item in items[key]:
                    yield item, begin, low

    def _find_short(
        self, codes: np.ndarray, owner: np.ndarray, first: np.ndarray, found: list[dict[int, tuple[int, int]]]
    ) -> None:
        """Add the first exact copy of each short passage in each text."""
        for size, keys, items in self.short:
            begin = np.flatnonzero(codes[:max(0, len(codes) - size + 1)])
            begin = begin[begin + size <= first[owner[begin] + 1]]
            if not len(begin):
                continue
            runs = run_keys(codes, size)[begin]
            at = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == runs)
            once = hit[np.unique(owner[begin[hit]] * len(keys) + at[hit], return_index=True)[1]]
            for place, key in zip(begin[once], at[once], strict=True):
                for item in items[key]:
                    found[owner[place]][item] = (0, int(place - first[owner[place]]))

    def find(self, texts: pa.Array) -> pa.Array:
        """For each text the passages in it: item, a word near its start, the edits, and its words."""
        rows: list[list[dict]] = []
        for block in textarrays.blocks(texts, textarrays.SEGMENT):
            hashes, first = _words(block)
            found: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(block))]
            if len(hashes) and self.items:
                codes = self._codes(hashes)
                owner = np.repeat(np.arange(len(block)), np.diff(first))
                near: dict[int, list[np.ndarray]] = {}
                for item, begin in self._candidates(codes, first):
                    near.setdefault(item, []).append(begin)
                for item, begin, low in self._edited_short(codes):
                    # The passage began in the same text.
                    near.setdefault(item, []).append(np.maximum(begin - low, first[owner[begin]]))
                for item, begins in near.items():
                    self._verify(item, np.concatenate(begins), codes, owner, first, found)
                self._find_short(codes, owner, first, found)
            rows += [
                [
                    {"item_id": self.item_ids[k], "word": w, "edits": e, "words": len(self.items[k])}
                    for k, (e, w) in sorted(x.items())
                ]
                for x in found
            ]
        kind = pa.list_(pa.struct(
            [("item_id", pa.int64()), ("word", pa.int32()), ("edits", pa.int32()), ("words", pa.int32())]
        ))
        return pa.array(rows, kind)

    def _verify(
        self, item: int, begins: np.ndarray, codes: np.ndarray, owner: np.ndarray, first: np.ndarray,
        found: list[dict[int, tuple[int, int]]],
    ) -> None:
        """Keep the closest stretch in each text, if it has few enough edits."""
        words = self.items[item]
        size, slack = len(words), int(EDIT_RATE * len(words)) + 1
        in_item = np.zeros(len(self.vocabulary) + 1, bool)
        in_item[words] = True
        window = np.clip(begins[:, None] + np.arange(-slack, size + slack), 0, len(codes) - 1)
        begins = begins[in_item[codes[window]].sum(axis=1) >= size * (1 - EDIT_RATE)]
        if not len(begins):
            return
        tile = np.unique(np.stack([owner[begins], (begins - first[owner[begins]]) // size]), axis=1)
        start = first[tile[0]] + tile[1] * size - slack
        at = start[:, None] + np.arange(2 * size + 3 * slack)
        inside = (at >= first[tile[0]][:, None]) & (at < first[tile[0] + 1][:, None])
        regions = np.where(inside, codes[np.clip(at, 0, len(codes) - 1)], 0)
        enough = np.flatnonzero(in_item[regions].sum(axis=1) >= size * (1 - EDIT_RATE))
        tile, regions = tile[:, enough], regions[enough]
        for text, place, edits in zip(tile[0], tile[1] * size, least_edits(words, regions), strict=True):
            if edits <= EDIT_RATE * size:
                found[text][item] = min(found[text].get(item, (size, 0)), (int(edits), int(place)))


def _finder(index: Broadcast[Passages]) -> Callable[..., Column]:
    def find(texts: pa.Array) -> pa.Array:
        return index.value.find(texts)

    return F.arrow_udf(find, FOUND)


def passages_in(text: str | Column, benchmark: DataFrame, block_items: int = 20_000) -> Column:
    """The benchmark passages found in each text, as ``FOUND``; an empty array if there are none.

    ``benchmark`` has ``item_id`` and ``text``.  It is the stated set of queries: it is read on
    the driver and goes to the tasks in blocks of ``block_items`` passages, each of which is
    held against all texts in the same pass over them.  Null and empty texts contain nothing.
    ``words`` is the length of the passage: a match of very few words may be chance.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL").toArrow()
    bound_text_batches(benchmark.sparkSession)
    context = benchmark.sparkSession.sparkContext
    found = []
    for at in range(0, max(1, len(items)), block_items):
        block = items.slice(at, block_items).combine_chunks()
        texts = block["text"].combine_chunks() if len(block) else pa.array([], pa.string())
        index = context.broadcast(Passages(block["item_id"].to_pylist(), texts))

        found.append(_finder(index)(text))
    return F.concat(*found)
