"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted glob matches under ``folder``, or an empty list if it does not exist."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    file_system, hadoop_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(status.getPath().toString() for status in matches)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def create_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new directory under ``parent`` that is deleted when the application exits."""
    file_system, hadoop_path = _resolve(spark, f"{parent}/{name}")
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{parent}/{name}")
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()
