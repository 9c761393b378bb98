"""Ingest of zipped tab-separated bulk files into staged Parquet tables.

Bulk sources arrive as ``<name>.tsv.zip`` archives holding a ``<name>.tsv`` member: UTF-8,
tab-separated, a header line, fields with a tab, line break or quote wrapped in double
quotes with inner quotes doubled, and null written as an empty field.

A deflate stream cannot be split, so one task inflates each member.  That is all it does: it
cuts the text at record ends and numbers the records (``_row``; a quoted line break does not start
a record).  The records are stored as they are, and then parsed into typed tables by as many tasks
as their size asks for.  All members are read at the same time.

The driver only opens each archive's directory and the member's header line, to fail
early - naming the missing member or column - before any task starts.

Archives are opened with Arrow's file systems inside the tasks, so on a cluster give the
archive folder as a full URI (``hdfs://...``, ``s3://...``); a path without a scheme is read
from each machine's local disk.
"""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.sources.tables import (
    POSITIONED_TABLES, ROW, SOURCE_COLUMNS, SOURCE_TABLES, column_type, table_path, typed,
)
from patentlake.sources.tsv import READ_OPTIONS

PIECE_BYTES = 8 << 20

#: A quote opens a field only at its start; elsewhere in an unquoted field it is a character.
_FIELD = rb'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^\t\r\n]*+'
#: As many whole records as there are; a carriage return at the end may still get its newline.
_RECORD = _FIELD + rb"(?:\t" + _FIELD + rb")*+"
_RECORDS = re.compile(rb"(?:" + _RECORD + rb"(?:\r?\n|\r(?=[^\n])))*+")
_ONE_RECORD = re.compile(rb"(" + _RECORD + rb")(?:\r?\n|\r|\Z)")


def archive_path(archive_root: str, name: str) -> str:
    return f"{archive_root.rstrip('/')}/{name}.tsv.zip"


def _open_binary(path: str):
    """A seekable binary file for a local path or any URI Arrow's file systems know."""
    from pyarrow import fs as pafs

    if "://" in path and not path.startswith("file:"):
        filesystem, inner = pafs.FileSystem.from_uri(path)
        return filesystem.open_input_file(inner)
    local = path[len("file:"):] if path.startswith("file:") else path
    while local.startswith("//"):
        local = local[1:]
    return open(local, "rb")


def _split_header(line: bytes) -> list[str]:
    text = line.decode("utf-8-sig").rstrip("\r\n")
    return [h[1:-1].replace('""', '"') if len(h) >= 2 and h[0] == h[-1] == '"' else h
            for h in text.split("\t")]


def inspect_member(path: str, member: str) -> list[str]:
    """The header of ``member`` in the archive at ``path``; raises naming what is missing."""
    try:
        raw = _open_binary(path)
    except (FileNotFoundError, OSError) as exc:
        raise FileNotFoundError(f"archive {path} not found (member {member})") from exc
    with raw, zipfile.ZipFile(raw) as archive:
        if member not in archive.namelist():
            raise FileNotFoundError(f"member {member} missing from archive {path}")
        with archive.open(member) as fh:
            return _split_header(fh.readline())


def whole_records(stream: BinaryIO, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """Cut a stream at record ends into pieces of about ``size`` bytes.

    A piece grows until it holds a whole record, however long that is.
    """
    rest = b""
    while more := stream.read(max(size, len(rest))):
        rest += more
        end = _RECORDS.match(rest).end()
        if end:
            yield rest[:end]
            rest = rest[end:]
    if rest:
        yield rest


def split_records(piece: bytes) -> list[bytes]:
    """The records of a piece without their line ends; blank lines are none."""
    lines = [m[1] for m in _ONE_RECORD.finditer(piece)] if b'"' in piece else piece.splitlines()
    return [line for line in lines if line]


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: inflate each listed member into ``_row, record``."""
    for batch in batches:
        for task in batch.to_pylist():
            with _open_binary(task["archive"]) as raw, zipfile.ZipFile(raw) as archive:
                with archive.open(task["member"]) as fh:
                    fh.readline()
                    offset = 0
                    for piece in whole_records(fh):
                        records = split_records(piece)
                        yield pa.RecordBatch.from_pydict({
                            ROW: pa.array(range(offset, offset + len(records)), pa.int64()),
                            "record": pa.array(records, pa.binary()).cast(pa.string()),
                        })
                        offset += len(records)


def parsed_records(records: DataFrame, name: str, header: Sequence[str]) -> DataFrame:
    """The typed source table ``name`` from the ``record`` texts of a member with this header.

    Columns are bound by name; known columns that the member lacks are null.
    """
    # Names may repeat or differ in case only, so fields are addressed by place.
    fields = ", ".join(f"f{k} string" for k in range(len(header)))
    options = {k: v for k, v in READ_OPTIONS.items() if k not in ("header", "encoding")}
    parsed = records.select(ROW, F.from_csv("record", fields, options).alias("fields"))
    columns = [
        F.col(f"fields.f{header.index(c)}").alias(c) if c in header
        else F.lit(None).cast(column_type(name, c)).alias(c)
        for c in SOURCE_COLUMNS[name]
    ]
    return typed(name, parsed.select(*([ROW] if name in POSITIONED_TABLES else []), *columns))


def ingest_archives(
    spark: SparkSession,
    archive_root: str,
    stage_root: str,
    tables: Iterable[str] = SOURCE_TABLES,
    required: Mapping[str, Sequence[str]] = SOURCE_COLUMNS,
    delivered_names: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Stage ``<archive_root>/<name>.tsv.zip`` of each table as ``<stage_root>/<name>.parquet``.

    Returns the staged tables: typed columns bound by header name, text never trimmed, empty
    fields null, and ``_row`` on the positioned tables.  Columns that are not ``required`` may be
    missing and are null then.  ``delivered_names`` says which tables arrive under other names.
    """
    names = list(dict.fromkeys(tables))
    tasks, headers = [], {}
    for name in names:
        delivered = (delivered_names or {}).get(name, name)
        path, member = archive_path(archive_root, delivered), f"{delivered}.tsv"
        headers[name] = inspect_member(path, member)
        missing = [c for c in required[name] if c not in headers[name]]
        if missing:
            raise ValueError(f"member {member} of {path} lacks required column(s): {', '.join(missing)}")
        tasks.append((name, path, member))

    def stage(task: tuple[str, str, str]) -> None:
        name, records_path = task[0], f"{stage_root.rstrip('/')}/_records/{task[0]}"
        (
            # Each member has a write of its own: one write split by table would sort the records by
            # table first, so a whole member in the memory of one task.
            spark.createDataFrame([task], "table string, archive string, member string").coalesce(1)
            .mapInArrow(_read_members, f"{ROW} long, record string")
            # Small row groups, so that many tasks can share one member's records.
            .write.option("parquet.block.size", 16 << 20).parquet(records_path)
        )
        records = spark.read.schema(f"{ROW} long, record string").parquet(records_path)
        parsed_records(records, name, headers[name]).write.parquet(table_path(stage_root, name))

    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        list(pool.map(stage, tasks))
    return {name: spark.read.parquet(table_path(stage_root, name)) for name in names}
