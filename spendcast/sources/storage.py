"""Hadoop FileSystem helpers that work on any storage Spark can write to. None of them deletes files."""

import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that fails if the output path already exists."""
    return rows.write.mode("errorifexists")


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Commit the staging directory `draft` with a single rename to `path`, which must not exist."""
    file_system, location = _resolve_hadoop_path(spark, path)
    if file_system.exists(location) or not file_system.rename(
        _resolve_hadoop_path(spark, draft)[1], location
    ):
        raise FileExistsError(
            f"Could not publish {path}; is another job writing this table?"
        )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.exists(location)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.isFile(location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(location).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(location).getLength()


def find_last_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last name matching a Hadoop glob, without fetching other matches from the JVM."""
    file_system, location = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(location)
    return statuses[-1].getPath().getName() if statuses else None


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it doesn't exist."""
    file_system, location = _resolve_hadoop_path(spark, path)
    if not file_system.exists(location):
        return ""
    stream = file_system.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, location = _resolve_hadoop_path(spark, path)
    stream = file_system.create(location, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute location (local mount, HDFS, S3 or GCS) to an Arrow file system and path for use in tasks."""
    scheme, _, remainder = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", location), safe="/:@") if remainder else location
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location
