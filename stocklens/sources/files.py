"""Small-file operations that Spark's readers do not provide, for any Hadoop file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for readers that do not know the cluster's default file system."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if there is no match."""
    file_system, hadoop_path = _resolve(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        match.getPath().getName() for match in file_system.globStatus(hadoop_path) or []
    ]


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    file_system, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run in the meantime")


def remove(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
