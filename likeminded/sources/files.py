"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

import atexit
from collections.abc import Iterator
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# Writer options that force a _SUCCESS marker on completion, regardless of cluster configuration.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local file system rather than in distributed storage."""
    return _get_filesystem_and_path(spark, path)[0].getScheme() == "file"


def glob(spark: SparkSession, pattern: str, reverse: bool = False) -> Iterator[str]:
    """Return the paths matching ``pattern`` in lexicographic order, descending if ``reverse``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    indices = range(len(statuses))
    return (
        statuses[i].getPath().toString()
        for i in (reversed(indices) if reverse else indices)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on exit. ``path`` must be unique to this process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    @atexit.register
    def cleanup() -> None:
        # If the JVM exited first, deleteOnExit has already removed the directory.
        with suppress(Py4JError, ConnectionError):
            fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that this process created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
