"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` with its scheme, resolved against the working directory."""
    file_system, path = get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths in ``folder``, or an empty list if it does not exist."""
    file_system, path = get_filesystem_and_path(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(status.getPath().toString() for status in statuses)


def read_parquet_schema(spark: SparkSession, location: str) -> str:
    """Read the schema from the footer of a table's first Parquet file, without a Spark job.

    Returns the schema as a string, or an empty string if there is no data file.
    """
    file_system, path = get_filesystem_and_path(spark, location)
    if file_system.isDirectory(path):
        entries = file_system.listStatusIterator(path)
        path = None
        while path is None and entries.hasNext():
            entry = entries.next().getPath()
            path = None if entry.getName().startswith(("_", ".")) else entry
        return "" if path is None else read_parquet_schema(spark, path.toString())
    if not file_system.exists(path):
        return ""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        reader.readFooter(file_system.getConf(), path)
        .getFileMetaData()
        .getSchema()
        .toString()
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, path = get_filesystem_and_path(spark, location)
    file_system.create(path, False).close()


def move(spark: SparkSession, location: str, destination: str) -> None:
    """Rename a file or folder, creating the destination's parent folders."""
    file_system, path = get_filesystem_and_path(spark, location)
    _, target = get_filesystem_and_path(spark, destination)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(path, target):
        raise OSError(f"Could not move {location} to {destination}")
