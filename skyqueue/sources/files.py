"""Hadoop FileSystem helpers that work on any file system Spark is configured for."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession


class FolderEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    path: str


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, path: str) -> list[FolderEntry]:
    """List a folder's direct children, sorted by name. A file lists itself; a missing path gives an empty list."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string to avoid several Py4J calls per path.
    children = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(children).mkString("\0")
    )
    return sorted(
        FolderEntry(child.rsplit("/", 1)[-1], child)
        for child in joined_paths.split("\0")
        if child
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a path. Fails if the destination already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, destination_path = _resolve_path(spark, destination)
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"Cannot rename {source} to {destination}")


def escape_glob(path: str) -> str:
    """Escape the characters that Spark readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
