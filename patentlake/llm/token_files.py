"""Token ids as binary files from which single documents can be read.

A file is a series of independent zstandard frames in the public seekable format: a last,
skippable frame lists the sizes and a checksum of all others, so any zstandard reader can
decompress the file, and a reader that wants one document decompresses one frame.  The last
data frame is an index with the id, length and frame of every document; the others hold ids,
two bytes each if the vocabulary allows and else four, of whole documents in order.

Each task writes one file under a name of its own and reports it in the manifest.  Files of
tasks that were lost or ran twice are in no manifest and are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentlake.llm import textarrays
from patentlake.llm.batches import bound_text_batches
from patentlake.llm.piecewise import BLOCK, PieceTokens, Tokens, cut_before_spaces, joined, listed

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
INDEX = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("n_tokens", "<i8"), ("frame", "<u4")])
SEEK = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
FRAME_TOKENS = 1 << 18


class TokenFileWriter:
    """Writes documents one after another; ``close`` adds the index and the seek table."""

    def __init__(self, out: pa.NativeFile, vocabulary: int):
        self._out, self._kind = out, np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
        self._packer = zstandard.ZstdCompressor(level=3)
        self._seek: list[tuple[int, int, int]] = []
        self._index: list[np.ndarray] = []
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0

    def _frame(self, data: bytes) -> None:
        packed = self._packer.compress(data)
        self._seek.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self._out.write(packed)

    def _flush(self) -> None:
        if self._waiting:
            self._frame(np.concatenate(self._waiting).astype(self._kind).tobytes())
            self._waiting, self._n_waiting = [], 0

    def write(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        rows = np.zeros(len(counts), INDEX)
        rows["known"] = np.asarray(doc_ids.is_valid())
        rows["doc_id"] = np.asarray(doc_ids.fill_null(0))
        rows["n_tokens"] = counts
        ends = np.cumsum(counts)
        begin = 0
        while begin < len(counts):
            used = ends[begin - 1] if begin else 0
            end = int(np.searchsorted(ends, used + FRAME_TOKENS - self._n_waiting, side="right"))
            end = max(end, begin + (not self._n_waiting))
            rows["frame"][begin:end] = len(self._seek)
            if end > begin:
                self._waiting.append(ids[used:ends[end - 1]])
                self._n_waiting += len(self._waiting[-1])
            if end < len(counts):
                self._flush()
            begin = end
        self._index.append(rows)

    def close(self) -> None:
        self._flush()
        self._frame(np.concatenate([np.zeros(0, INDEX), *self._index]).tobytes())
        table = np.array(self._seek, SEEK).tobytes()
        footer = struct.pack("<IBI", len(self._seek), CHECKSUMS, SEEKABLE)
        self._out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self._out.close()


class TokenFile:
    """Reads the index of a token file at once and its frames when asked."""

    def __init__(self, source: pa.NativeFile, vocabulary: int):
        self._source, self._kind = source, np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
        end = source.size()
        frames, kind, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
        if (kind, magic) != (CHECKSUMS, SEEKABLE):
            raise ValueError("not a token file: it has no seek table with checksums at its end")
        table = frames * SEEK.itemsize
        self._seek = np.frombuffer(source.read_at(table, end - 9 - table), SEEK)
        self._begin = np.append(0, np.cumsum(self._seek["packed"], dtype=np.int64))
        self.index = np.frombuffer(self._frame(frames - 1), INDEX)

    def _frame(self, number: int) -> bytes:
        entry = self._seek[number]
        packed = self._source.read_at(int(entry["packed"]), int(self._begin[number]))
        data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(entry["size"]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entry["check"]:
            raise ValueError(f"frame {number} is damaged: its checksum differs")
        return data

    def frames(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index rows and ids of each data frame."""
        cuts = np.searchsorted(self.index["frame"], np.arange(len(self._seek)))
        for number in range(len(self._seek) - 1):
            yield self.index[cuts[number]:cuts[number + 1]], np.frombuffer(self._frame(number), self._kind)

    def document(self, row: int) -> np.ndarray:
        """Ids of the document at a row of the index; decompresses its frame only."""
        frame = self.index["frame"][row]
        first = int(np.searchsorted(self.index["frame"], frame))
        begin = int(self.index["n_tokens"][first:row].sum())
        ids = np.frombuffer(self._frame(int(frame)), self._kind)
        return ids[begin:begin + int(self.index["n_tokens"][row])]


#: Marks that these tokenizers always split from a letter or digit before them.
MARKS = ",.;:!?|%$#&*"


def word_and_marks(word: str) -> list[str]:
    """A word and the marks at its end, if they share no token; ASCII in lower case, without spaces around."""
    if word.isascii():
        word = word.strip(" \t\n\v\f\r").lower()
    core = word.rstrip(MARKS)
    return [core, word[len(core):]] if len(core) < len(word) and core[-1:].lower()[-1:].isalnum() else [word]


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> PieceTokens:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode(words: list[str]) -> Tokens:
        return joined([array("i", tokenizer.encode(word, add_special_tokens=False).ids) for word in words])

    cores = PieceTokens(encode)
    return PieceTokens(lambda words: cores(*listed([word_and_marks(word) for word in words])))


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, text: str = "text"
) -> DataFrame:
    """Encode all documents in ascending ``doc_id`` order into files under ``folder``.

    The tokenizer must ignore case, drop white space and never merge across it or between a word
    and the marks after it, so each distinct word is encoded once.  ``end_id`` follows every document; null text is empty.  Null ids come first,
    and documents with equal ids are ordered by a hash of their text.  Returns the manifest:
    ``part, path, documents, tokens`` of each file, which is also stored in the folder.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    vocabulary, spark = tokenizer.get_vocab_size(), documents.sparkSession
    bound_text_batches(spark)
    definition = spark.sparkContext.broadcast(tokenizer.to_str())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(definition.value)
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base)
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        writer, n_documents, n_tokens = None, 0, 0
        for batch in batches:
            writer = writer or TokenFileWriter(
                files.open_output_stream(f"{base}/{name}", compression=None), vocabulary
            )
            done = 0
            for block in textarrays.blocks(batch.column("text"), BLOCK):
                ids, counts = words(*cut_before_spaces(block, textarrays.WHITESPACE))
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                writer.write(batch.column("doc_id").slice(done, len(block)), ids, counts)
                done += len(block)
                n_tokens += int(counts.sum())
            n_documents += batch.num_rows
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"],
                "documents": [n_documents], "tokens": [n_tokens],
            })

    order = [F.col("doc_id"), F.col("tie")]
    (
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")
        )
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
        .mapInArrow(write, "part int, path string, documents long, tokens long")
        .write.parquet(f"{folder}/manifest")
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame, vocabulary: int) -> DataFrame:
    """All documents of the files in a manifest: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before.  Files are read by as many tasks as there
    are files, frame by frame.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select(
        "part", "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, path = fs.FileSystem.from_uri(row["path"])
                at = row["start"]
                with files.open_input_file(path) as source:
                    for index, ids in TokenFile(source, vocabulary).frames():
                        ends = np.cumsum(index["n_tokens"])
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(index["doc_id"], mask=index["known"] == 0),
                            "start": at + ends - index["n_tokens"],
                            "ids": pa.ListArray.from_arrays(
                                np.append(0, ends).astype(np.int32), pa.array(ids.astype(np.int32))
                            ),
                        })
                        at += len(ids)

    return placed.repartition(max(1, manifest.count()), "part").mapInArrow(
        read, "doc_id long, start long, ids array<int>"
    )


def ids_checksum(ids: str | Column) -> Column:
    """Unsigned crc32 of each row of ids, as little-endian unsigned 32-bit integers."""

    def checksum(rows: pa.Array) -> pa.Array:
        data = memoryview(np.ascontiguousarray(rows.flatten().to_numpy(zero_copy_only=False), "<u4")).cast("B")
        ends = 4 * np.cumsum([0, *(n or 0 for n in rows.value_lengths().to_pylist())])
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())

    return F.arrow_udf(checksum, "long")(ids)
