"""Tokenize each distinct piece of text once.

Most of a corpus is made of words that occur again and again.  Where a tokenizer never merges
across certain boundaries, a text's tokens are those of its pieces, one after another.  Arrow
finds the distinct pieces of a block of text; their hashes are looked up among those of the known
ones, whose text decides.  Only pieces that a worker has not met yet go to the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patentlake.llm.textarrays import text_bytes

Tokens = tuple[np.ndarray, np.ndarray]
#: Bytes of text to look up at once.
BLOCK = 1 << 21


def joined(ids: Sequence[Sequence[int]]) -> Tokens:
    """Ids of many texts as one array, and how many each text has."""
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum())), counts


def listed(texts: Sequence[Sequence[str]]) -> tuple[pa.Array, np.ndarray]:
    """Lists of pieces as ``PieceTokens`` takes them."""
    ends = np.cumsum([0, *map(len, texts)])
    return pa.array(chain.from_iterable(texts), pa.string(), size=int(ends[-1])), ends


def cut_before_spaces(texts: pa.Array, separators: bytes, no_start: bytes = b"") -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts, and the index of each text's first piece (and the end).

    Texts are cut before every separator, unless it ends the text or one of the bytes
    ``no_start`` follows.  The pieces share the memory of the texts.
    """
    data, offsets = text_bytes(texts)
    separates, starts = np.zeros(256, bool), np.ones(256, bool)
    separates[list(separators)], starts[list(no_start)] = True, False
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = separates[data[:-1]] & starts[data[1:]]
    filled = offsets[1:] > offsets[:-1]
    cut[offsets[1:][filled] - 1] = False
    cut[offsets] = True
    places = np.flatnonzero(cut)
    first = np.searchsorted(places, offsets)
    pieces = pa.StringArray.from_buffers(
        len(places) - 1, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))
    )
    return pieces, first


class PieceTokens:
    """Token ids of pieces, in one growing array with a range for each piece.

    ``encode`` gives the ids of a list of pieces, as ``joined`` does.  A piece takes about 40
    bytes.  Beyond ``max_pieces`` the memory is cleared and filled anew, which costs time but
    never changes a result.
    """

    def __init__(self, encode: Callable[[list[str]], Tokens], max_pieces: int = 1_000_000):
        self._encode, self._max = encode, max_pieces
        self._clear()

    def _clear(self) -> None:
        self._known = pa.array([], pa.string())
        # Hashes of the known pieces in order, and the place of each piece.
        self._hashes, self._at = np.empty(0, np.int64), np.empty(0, np.int32)
        self._ids = np.empty(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Places of distinct pieces among the known ones, with unknown ones learned first."""
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        hashes = np.fromiter(map(hash, texts), np.int64, len(texts))
        places = np.append(self._at, 0)[np.searchsorted(self._hashes, hashes)]
        known = np.zeros(len(texts), bool)
        if len(self._known):
            known = pc.equal(self._known.take(pa.array(places)), pieces).to_numpy(zero_copy_only=False)
        new = np.flatnonzero(~known)
        if len(new):
            ids, counts = self._encode([texts[k] for k in new])
            places[new] = np.arange(len(self._known), len(self._known) + len(new))
            self._known = pa.concat_arrays([self._known, pieces.take(pa.array(new))])
            new = new[np.argsort(hashes[new])]
            gaps = np.searchsorted(self._hashes, hashes[new])
            self._hashes = np.insert(self._hashes, gaps, hashes[new])
            self._at = np.insert(self._at, gaps, places[new])
            self._ids = np.append(self._ids, ids)
            self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(counts))
        return places

    def __call__(self, pieces: pa.Array, first: np.ndarray) -> Tokens:
        """Ids of all texts and how many each has; ``first`` has each text's first piece, and the end."""
        if len(self._known) > self._max:
            self._clear()
            pa.default_memory_pool().release_unused()
        coded = pieces.dictionary_encode()
        index = self._places(coded.dictionary)[coded.indices.to_numpy()]
        begin = self._ends[index]
        length = self._ends[index + 1] - begin
        ends = np.cumsum(length)
        ids = self._ids[np.repeat(begin - (ends - length), length) + np.arange(length.sum())]
        return ids, np.diff(np.append(0, ends)[first])
