"""Small-file I/O on Spark's configured Hadoop file system: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from textgate.errors import InputError


def join(base_path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def generate_unique_name(prefix: str) -> str:
    """Generate a unique file or directory name to avoid collisions between writers."""
    return f"{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise `InputError` if the path does not exist."""
    if not exists(spark, path):
        raise InputError(f"Input not found: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Check whether an existing path is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted, non-hidden entry names, or an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_files(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list non-hidden files as paths relative to `directory`."""
    relative_paths = []
    for name in list_names(spark, directory):
        if is_directory(spark, join(directory, name)):
            relative_paths += [
                join(name, subpath)
                for subpath in list_files(spark, join(directory, name))
            ]
        else:
            relative_paths.append(name)
    return relative_paths


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Raises `FileExistsError` instead of overwriting."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = resolve_hadoop_path(
        spark, join(hadoop_path.getParent().toString(), generate_unique_name("_draft"))
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Serialize a value as JSON and write it with `write_bytes`."""
    write_bytes(spark, path, json.dumps(content, indent=2, sort_keys=True).encode())


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
