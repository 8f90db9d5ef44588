"""Hadoop FileSystem API helpers for small metadata files on any storage that Spark can access."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Makes Spark write a ``_SUCCESS`` marker to the output directory once the whole write is committed.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a location to its Hadoop `FileSystem` and `Path`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = locate(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, path = locate(spark, location)
    return fs.getContentSummary(path).getLength()


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    return max(matches(spark, pattern), default=None)


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a small JSON file."""
    fs, path = locate(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, location: str, value: Any) -> None:
    """Atomically create a small JSON file. An existing file is never overwritten."""
    parent_dir, file_name = location.rsplit("/", 1)
    temp_location = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    fs, path = locate(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    move(spark, temp_location, location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, raising `FileExistsError` if `target` already exists."""
    fs, target_path = locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def replace_directory(
    spark: SparkSession, source: str, target: str, backup: str
) -> None:
    """Move a directory to `target`, first moving any existing one to `backup`. Restore the backup on failure."""
    target_existed = exists(spark, target)
    if target_existed:
        move(spark, target, backup)
    try:
        move(spark, source, target)
    except BaseException:
        if target_existed:
            move(spark, backup, target)
        raise
