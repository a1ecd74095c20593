"""Helpers for marker files and scratch directories on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def total_bytes(spark: SparkSession, file_or_dir: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _get_fs_and_path(spark, file_or_dir)
    return file_system.getContentSummary(path).getLength()


def fits_size_limit(spark: SparkSession, uris: Iterable[str], max_bytes: int) -> bool:
    """Return whether the files, given as ``inputFiles`` URIs, total at most ``max_bytes``."""
    sizes = (total_bytes(spark, unquote(uri)) for uri in uris)
    return all(running_total <= max_bytes for running_total in accumulate(sizes))


def write_text_atomically(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a text file atomically by writing a temporary file and renaming it."""
    file_system, path = _get_fs_and_path(spark, file_path)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"Could not create {file_path}")


def remove_scratch_dir_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Mark a scratch directory created by this run for deletion when the application exits."""
    file_system, path = _get_fs_and_path(spark, scratch_dir)
    file_system.deleteOnExit(path)


def remove_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    file_system, path = _get_fs_and_path(spark, scratch_dir)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _get_fs_and_path(spark, file_path)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
