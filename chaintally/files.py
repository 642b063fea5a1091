"""File utilities built on the Hadoop FileSystem API, for any file system that Spark can write to."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_subdirectories(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target`, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"{source} could not be moved to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def get_file_signature(spark: SparkSession, path: str) -> str | None:
    """Return a signature of the file's modification time and size for change detection, or None for a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        None
        if status.isDirectory()
        else f"{status.getModificationTime()}-{status.getLen()}"
    )


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set modification times in `folder` to increase in file name order, if the file system supports it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    now_ms = time.time_ns() // 1_000_000
    paths = sorted(
        (status.getPath() for status in fs.listStatus(hadoop_path)),
        key=str,
        reverse=True,
    )
    for seconds_ago, path in enumerate(paths):
        fs.setTimes(path, now_ms - 1000 * seconds_ago, -1)


class TemporaryFolder:
    """A uniquely named directory under `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._file_system, self._location = _resolve_hadoop_path(
            spark, f"{parent}/chaintally-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        self.path: str = self._location.toString()

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)
