"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return sum(
        fs.getContentSummary(match.getPath()).getLength()
        for match in fs.globStatus(hadoop_path) or []
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def max_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the lexicographically last path matching a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def describe_files(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Return sorted (path, size, modification time) tuples for files matching a glob, recursing into folders."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    files = []
    stack = list(fs.globStatus(hadoop_path) or [])
    while stack:
        status = stack.pop()
        if status.isDirectory():
            stack.extend(fs.listStatus(status.getPath()))
        else:
            files.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return sorted(files)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_filesystem(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode("utf-8"))
    if not move_if_absent(spark, temp_path, path):
        raise FileExistsError(f"Another writer has created {path}")


def move_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target`` unless ``target`` exists. Return whether the rename succeeded."""
    fs, target_path = _resolve_filesystem(spark, target)
    return not fs.exists(target_path) and fs.rename(
        _resolve_filesystem(spark, source)[1], target_path
    )


def _create_unique_folder(spark: SparkSession, prefix: str):
    folder = prefix + uuid.uuid4().hex
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder, fs, hadoop_path


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder named ``prefix`` plus a unique suffix, deleted when the application exits."""
    folder, fs, hadoop_path = _create_unique_folder(spark, prefix)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a folder named ``prefix`` plus a unique suffix, deleted when the context exits."""
    folder, fs, hadoop_path = _create_unique_folder(spark, prefix)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
