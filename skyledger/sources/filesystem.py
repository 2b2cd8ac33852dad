"""Utilities for listing directories and handling small marker files on any Spark-supported file system."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_MOUNTED = "file:"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path, for use in Python workers, which have no JVM access."""
    return FileSystem.from_uri(
        re.sub("^s3a:", "s3:", qualified_path.removeprefix(_MOUNTED))
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the total size of a directory's contents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM to make one Py4J call instead of three per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory, raising ``OSError`` if the target exists or the rename fails."""
    fs, source_path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}.")


class FileInfo(NamedTuple):
    """Metadata for a listed file. ``modified`` is in epoch milliseconds."""

    name: str
    size: int
    modified: int


def list_files(spark: SparkSession, folder: str) -> Iterator[FileInfo]:
    """List the files in a directory, non-recursively."""
    folder = qualify_path(spark, folder)
    if folder.startswith(_MOUNTED):
        # List mounted directories directly to avoid several JVM calls per file.
        for entry in os.scandir(folder.removeprefix(_MOUNTED)):
            if entry.is_file():
                yield FileInfo(
                    entry.name,
                    entry.stat().st_size,
                    entry.stat().st_mtime_ns // 1_000_000,
                )
    else:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        for status in fs.listStatus(hadoop_path):
            if status.isFile():
                yield FileInfo(
                    status.getPath().getName(),
                    status.getLen(),
                    status.getModificationTime(),
                )


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if the path already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
