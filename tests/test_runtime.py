"""Where durable intermediate data goes."""

from __future__ import annotations

from patentlake.runtime import checkpoint_dir, local_path, work_dir


def test_checkpoint_dir_is_the_sessions_folder(spark):
    registered = spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir(spark) == registered


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark).rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_local_path_handles_file_uris_and_remote_paths():
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("hdfs://nn/data") is None
