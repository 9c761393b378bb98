"""Byte-level BPE encoding and decoding of text columns.

The vocabulary comes as a file of ranks: one token's bytes (base64) and its id on each line.
The tokenizers library works on characters, so every byte stands for one printable character
there; ``BYTE_CHARACTERS`` has the standard assignment.  Merges are recovered from the ranks:
the last merge that makes a token joins the two tokens that its bytes form just before it.

Tokens never reach over the start of a word, so texts are cut before single spaces that stand
in front of a word, and each distinct piece is encoded once (see ``piecewise``).

A token can end inside a character.  Decoding joins the bytes of all tokens before reading
characters, so split characters come back whole; ids that leave a broken character at the end
give the replacement character there.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from patentlake.llm import textarrays
from patentlake.llm.batches import bound_text_batches
from patentlake.llm.piecewise import BLOCK, PieceTokens, Tokens, cut_before_spaces, joined

#: How the published vocabulary splits text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
#: The character that stands for each byte: itself if printable, else one from 256 on.
BYTE_CHARACTERS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(_OTHERS)}

#: ASCII white space, and the first bytes of all other white space.
_MAY_BE_SPACE = bytes([*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts that a token of several bytes is merged from."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:], strict=False)]
        at = min(range(len(joined)), key=joined.__getitem__)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def model_definition(ranks: dict[bytes, int]) -> tuple[dict[str, int], list[tuple[str, str]]]:
    """Vocabulary and merges in the characters that stand for bytes."""

    def shown(token: bytes) -> str:
        return "".join(BYTE_CHARACTERS[b] for b in token)

    by_rank = sorted(ranks, key=ranks.__getitem__)
    merges = [tuple(map(shown, last_merge(t, ranks))) for t in by_rank if len(t) > 1]
    return {shown(t): ranks[t] for t in by_rank}, merges


#: Pieces that a worker remembers.  Workers outlive a stage, and so does what they remember.
KNOWN_PIECES = 200_000
_models: dict[str, PieceTokens] = {}


def piece_tokens(vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> PieceTokens:
    """Encoder of texts cut before words: pieces are split by the pattern, then merged."""
    from tokenizers import models

    model = models.BPE(vocab=vocabulary, merges=merges, cache_capacity=0)
    pattern = regex.compile(SPLIT_PATTERN)

    def encode(pieces: list[str]) -> Tokens:
        return joined([
            array("i", [t.id for m in pattern.findall(p) for t in model.tokenize(_as_characters(m))]) for p in pieces
        ])

    return PieceTokens(encode, KNOWN_PIECES)


def _as_characters(text: str) -> str:
    return text.encode().decode("latin-1").translate(BYTE_CHARACTERS)


def cut_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of texts that share no token, as ``PieceTokens`` takes them."""
    return cut_before_spaces(texts, b" ", no_start=_MAY_BE_SPACE)


def decoded(ids: np.ndarray, ends: np.ndarray, tokens: pa.Array) -> pa.Array:
    """Texts of rows of ids; ``ends`` has the end of each row after a 0, ``tokens`` the bytes of each id."""
    found = tokens.take(pa.array(ids))
    places = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1)[ends]
    rows = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(places), found.buffers()[2]])
    try:
        return rows.cast(pa.string())
    except pa.ArrowInvalid:  # broken characters
        return pa.array([row.decode("utf-8", "replace") for row in rows.to_pylist()], pa.string())


class ByteVocabulary:
    """Encodes and decodes text columns by one rank file; built on the driver, sent to tasks."""

    def __init__(self, spark: SparkSession, path: str):
        bound_text_batches(spark)
        ranks = read_ranks(path)
        # Equal vocabularies share a key, so workers keep one model however often it is sent to them.
        self._key = hashlib.sha256(repr(ranks).encode()).hexdigest()
        self._definition = spark.sparkContext.broadcast(model_definition(ranks))
        by_rank = sorted(ranks, key=ranks.__getitem__)
        self._bytes = spark.sparkContext.broadcast(by_rank)

    def _encoder(self) -> Callable[[pa.Array], Iterator[Tokens]]:
        definition, key = self._definition, self._key

        def encoded(texts: pa.Array) -> Iterator[Tokens]:
            if key not in _models:
                _models.clear()
                _models[key] = piece_tokens(*definition.value)
            for block in textarrays.blocks(texts, BLOCK):
                ids, counts = _models[key](*cut_before_words(block))
                yield ids, np.append(0, np.cumsum(counts)).astype(np.int32)

        return encoded

    def encode(self, text: str | Column) -> Column:
        """Token ids of each text; null and empty texts have none."""
        encoded = self._encoder()

        def ids(texts: pa.Array) -> pa.Array:
            parts = [pa.ListArray.from_arrays(ends, pa.array(found)) for found, ends in encoded(texts)]
            return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

        return F.arrow_udf(ids, "array<int>")(text)

    def encode_and_decode(self, text: str | Column) -> Column:
        """``ids`` as ``encode`` gives them and ``text`` as ``decode`` restores it from them.

        Both in one Python worker, where two columns would take two at a time.
        """
        encoded, vocabulary = self._encoder(), self._bytes

        def both(texts: pa.Array) -> pa.Array:
            tokens = pa.array(vocabulary.value, pa.binary())
            parts = [
                pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(ends, pa.array(ids)), decoded(ids, ends, tokens)], ["ids", "text"]
                )
                for ids, ends in encoded(texts)
            ]
            kind = pa.struct({"ids": pa.list_(pa.int32()), "text": pa.string()})
            return pa.concat_arrays(parts) if parts else pa.array([], kind)

        return F.arrow_udf(both, "struct<ids: array<int>, text: string>")(text)

    def starts(self, ids: str | Column) -> Column:
        """For each token, the character (from 0) in which its first byte lies."""
        vocabulary = self._bytes

        def places(rows: pa.Array) -> pa.Array:
            tokens = vocabulary.value
            out = []
            for row in rows.to_pylist():
                found = [tokens[i] for i in row or ()]
                data = np.frombuffer(b"".join(found), np.uint8)
                begin = np.cumsum([0, *map(len, found)])[:-1]
                out.append((np.cumsum((data & 0xC0) != 0x80) - 1)[begin] if found else [])
            return pa.array(out, pa.list_(pa.int32()))

        return F.arrow_udf(places, "array<int>")(ids)

    def decode(self, ids: str | Column) -> Column:
        """The text of each row of ids; null rows give empty text."""
        vocabulary = self._bytes

        def texts(rows: pa.Array) -> pa.Array:
            ends = np.cumsum([0, *(n or 0 for n in rows.value_lengths().to_pylist())])
            flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
            return decoded(flat, ends, pa.array(vocabulary.value, pa.binary()))

        return F.arrow_udf(texts, "string")(ids)
