"""Helpers built on the Hadoop FileSystem API, for local, HDFS and object-store paths."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and the fully qualified Hadoop ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the input ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def has_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any direct child of ``directory`` matches a glob pattern."""
    fs, hadoop_path = resolve_path(spark, f"{directory}/{pattern}")
    return len(fs.globStatus(hadoop_path) or ()) > 0


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories; an existing file is unchanged."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write a small file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()
