"""Helpers for paths and small metadata files on any file system Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List sorted entry names, excluding those Spark treats as hidden. A missing directory yields an empty list."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small metadata file. Raise ``FileExistsError`` if it already exists."""
    fs, target_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = resolve_hadoop_path(spark, f"{folder}/_draft-{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(
            f"{folder}/{name} was written by another job in the meantime"
        )
