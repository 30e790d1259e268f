"""Path utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tillwatch.errors import MissingInputError


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the files and folders that match a path or glob."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in file_system.globStatus(path) or ()]


def count(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a path or glob."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(path) or ())


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob."""
    return count(spark, pattern) > 0


def require_path(spark: SparkSession, pattern: str, description: str) -> None:
    """Raise ``MissingInputError`` unless the path exists."""
    if not exists(spark, pattern):
        raise MissingInputError(f"No {description} found at {pattern}")


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the location's URL-encoded absolute path, without the scheme or authority."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().getRawPath()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file unless it exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
    folder = f"{parent}/tillwatch-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
