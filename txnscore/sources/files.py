"""File utilities for any Hadoop-compatible file system that the session can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with `prefix`, or an empty list if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def check_safe_to_overwrite(
    spark: SparkSession, path: str, allowed_prefixes: tuple[str, ...]
) -> None:
    """Raise unless every entry is hidden or has an allowed prefix, to avoid overwriting a mistyped path."""
    for name in list_names(spark, path):
        if not name.startswith(("_", ".", *allowed_prefixes)):
            raise FileExistsError(f"won't replace {path}, which holds {name}")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"could not move {source} to {destination}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a new directory under `parent` and delete it recursively on exit."""
    path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
