"""File utilities for any Hadoop-compatible file system available to the session (local, HDFS, object stores)."""

import re
import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, in the form Spark uses to report file paths."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths under ``folder`` that match a glob pattern, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _locate(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    split_paths = (
        status.getPath().toString().split("/")
        for status in file_system.globStatus(hadoop_path) or ()
    )
    return sorted(
        "/".join(segments[-1 - pattern.count("/") :]) for segments in split_paths
    )


def get_change_token(spark: SparkSession, path: str) -> str:
    """Return a token that changes when the file or directory at ``path`` is overwritten or appended to."""
    file_system, hadoop_path = _locate(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    summary = file_system.getContentSummary(hadoop_path)
    return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _locate(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    move(spark, temp_path, path)


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    (file_system, source_path), (_, target_path) = _locate(spark, source), _locate(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be renamed to {target}.")


def delete_directory(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory written by this run."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)
