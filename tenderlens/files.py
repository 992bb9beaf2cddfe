"""Lightweight metadata operations on any Hadoop-compatible file system."""

import math

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def count_splits(spark: SparkSession, path: str) -> int:
    """Return the number of input splits for a file at Spark's maximum split size."""
    file_system, hadoop_path = _resolve_path(spark, path)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return math.ceil(file_system.getFileStatus(hadoop_path).getLen() / split_bytes)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory within the same file system."""
    file_system, source_path = _resolve_path(spark, source)
    if not file_system.rename(source_path, _resolve_path(spark, destination)[1]):
        raise OSError(f"Could not move {source} to {destination}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only on uniquely named ones the job has just created."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
