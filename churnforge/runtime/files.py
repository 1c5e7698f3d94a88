"""Hadoop FileSystem helpers for marker files and small documents on local disk, HDFS or an object store."""

from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    path: str
    length: int
    modified_millis: int


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for `path`, which is independent of the working directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """The names directly inside `folder`; none if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def walk(spark: SparkSession, path: str) -> Iterator[StoredFile]:
    """Recursively yield every file at or under `path`, including hidden files that Spark's readers skip."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        status = entries.next()
        if status.isDirectory():
            yield from walk(spark, status.getPath().toString())
        else:
            yield StoredFile(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )


def total_bytes(spark: SparkSession, directory: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a new UTF-8 file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, length: int) -> bytes:
    """Read up to `length` bytes from the start of a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def remove_temp_folder(
    spark: SparkSession, directory: str, at_exit: bool = False
) -> None:
    """Delete a randomly named temporary directory created by this run, immediately or on application exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if at_exit:
        file_system.deleteOnExit(hadoop_path)
    else:
        file_system.delete(hadoop_path, True)
