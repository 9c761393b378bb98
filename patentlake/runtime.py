"""Session-level helpers: where durable intermediate data may be written.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and incremental jobs keep
state between runs.  Both need a folder that every executor can reach, so the engine only
ever writes to the folder named by the session's ``spark.checkpoint.dir`` (or one already
registered on the SparkContext).  A private temporary folder is created only when neither
is set and Spark runs in local mode, where the driver's disk *is* the shared disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it on the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: iterative and incremental jobs need a "
                "folder shared by all executors (for example on HDFS or object storage)"
            )
        configured = tempfile.mkdtemp(prefix="patentlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/patentlake/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path for ``file:`` or plain paths, else ``None``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)
