"""Arrow text columns as numpy arrays: one hash per word, without a Python object per word.

An *alphabet* gives every byte a random 64-bit value, or 0 where the byte separates words.
A word's hash depends on its bytes and their order only, so it is the same in every text,
task and run.  Work goes through the text in segments of about 256 kB, so temporary
arrays stay small however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 18
WHITESPACE = bytes([32, *range(9, 14)])
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def alphabet(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """Byte values for hashing; ``fold_case`` gives A-Z the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text begins and the last one ends."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.dtype(np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = np.frombuffer(
        texts.buffers()[1], kind, len(texts) + 1, texts.offset * kind.itemsize
    ).astype(np.int64)
    if offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, size: int = 2 * SEGMENT) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes of text; a longer text is a slice alone."""
    _, offsets = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield texts.slice(begin, end - begin)
        begin = end


def segments(
    data: np.ndarray, offsets: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut the bytes between words: position, bytes and word starts of each segment."""
    begin = 0
    while begin < len(data):
        end = min(begin + SEGMENT, len(data))
        while end < len(data) and values[data[end]]:
            gap = values[data[end:end + 4096]] == 0
            end += int(gap.argmax()) if gap.any() else len(gap)
        part = data[begin:end]
        inside = values[part] != 0
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        cuts = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        start[cuts] = inside[cuts]
        yield begin, part, np.flatnonzero(start)
        begin = end


def placed_words(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the byte where each begins."""
    data, offsets = text_bytes(texts)
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for begin, part, starts in segments(data, offsets, values):
        if len(starts):
            size = max(SEGMENT, 1 << len(part).bit_length())
            terms = values[part] * _powers(size, _BASE)[:len(part)]
            sums = np.add.reduceat(terms, starts) * _powers(size, _BASE_INVERSE)[starts]
            hashes.append(mix(sums))
            places.append(starts + begin)
    return np.concatenate(hashes), np.concatenate(places)


def word_hashes(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (and the end)."""
    hashes, places = placed_words(texts, values)
    return hashes, np.searchsorted(places, text_bytes(texts)[1])
