"""File utilities for any Hadoop-compatible file system."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def from_uri(uri: str) -> str:
    """Convert an input file URI reported by Spark to the format returned by `qualify_path`."""
    scheme, host, path, *_ = urlsplit(uri)
    return f"{scheme}:{'//' if host else ''}{host}{unquote(path)}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in sorted order."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of each path matching a glob pattern, sorted by path."""
    return [status.getPath().getName() for status in _glob_status(spark, pattern)]


def sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the size in bytes of each file matching a glob pattern."""
    return [status.getLen() for status in _glob_status(spark, pattern)]


def glob_last_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last result of `glob_names`, if any, without fetching the others from the JVM."""
    statuses = _glob_status(spark, pattern)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising `FileExistsError` if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            # A POSIX rename overwrites its target; with a hard link, only one concurrent writer can succeed.
            os.link(
                *(
                    fs.makeQualified(p).toUri().getPath()
                    for p in (temp_path, hadoop_path)
                )
            )
        elif fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_path, False)


def remove_file(spark: SparkSession, path: str) -> None:
    """Delete a single file written by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, False)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it recursively on exit."""
    path = posixpath.join(parent, f"temporary-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
