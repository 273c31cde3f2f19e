"""File and directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory`` (non-recursive), or an empty list if it does not exist."""
    file_system, path = hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def folder_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Return the total size in bytes of each immediate subdirectory of ``directory``."""
    file_system, path = hadoop_path(spark, directory)
    subdirs = [
        status.getPath()
        for status in file_system.listStatus(path)
        if status.isDirectory()
    ]
    return {
        path.getName(): file_system.getContentSummary(path).getLength()
        for path in subdirs
    }


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file by writing a temporary file and renaming it, so readers never see a partial write."""
    temp_location = f"{location}.{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, temp_location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())
    rename(spark, temp_location, location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (file_system, source_path), (_, target_path) = hadoop_path(
        spark, source
    ), hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not rename {source} to {target}")


def generate_run_name() -> str:
    """Return a unique directory name that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
