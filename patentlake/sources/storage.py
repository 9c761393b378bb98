"""Small file-system checks on the cluster's storage, through Hadoop's FileSystem API.

Used to recognise finished outputs (a ``_SUCCESS`` marker written at job commit), to list
committed versions of stored tables, to read and create small marker files, and to move finished
folders into place.  Nothing here replaces data, and only folders of the running job are removed.

The checks go through the session's Hadoop ``FileSystem`` rather than a Python file-system
library, so a path resolves exactly as it did when Spark wrote it: a path without a scheme
resolves against the cluster's ``fs.defaultFS``, and the same credentials and connector
settings apply.  These calls run on the Spark driver only.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a place that must be free."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"cannot move {source}: {target} exists")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the running job itself has written and that nothing refers to."""
    fs, p = _fs_and_path(spark, folder)
    fs.delete(p, True)


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if it exists (never replaces a file)."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or ``None`` when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files at or under ``paths``."""
    digest = hashlib.sha256()
    for path in paths:
        fs, p = _fs_and_path(spark, path)
        found = []
        files = fs.listFiles(p, True) if fs.exists(p) else None
        while files is not None and files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        digest.update("\n".join([path, *sorted(found)]).encode())
    return digest.hexdigest()
