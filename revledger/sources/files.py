"""File system helpers built on the Hadoop FileSystem API, so they work on any storage Spark can read.

A job deletes only its own staging directories. Those left by a killed job are hidden from readers.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def make_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, which must not exist yet."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, which must not exist yet."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


@contextmanager
def staging_for(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique hidden staging path next to ``folder``, and delete anything left there on exit."""
    staging = posixpath.join(
        posixpath.dirname(folder.rstrip("/")), f".staging-{uuid.uuid4().hex}"
    )
    try:
        yield staging
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging)
        fs.delete(hadoop_path, True)


def move_into_place(spark: SparkSession, staging: str, folder: str) -> None:
    """Atomically rename ``staging`` to ``folder``. If writers race, all but one get ``FileExistsError``.

    Requires atomic directory renames, as on HDFS, POSIX and object stores with a hierarchical namespace.
    """
    fs, source = _resolve_hadoop_path(spark, staging)
    _, target = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(target.getParent())
    renamed = not fs.exists(target) and fs.rename(source, target)
    if not fs.exists(target):
        raise OSError(f"could not rename {staging} to {folder}")
    # If a concurrent writer creates the target between the check and the rename, Hadoop nests the source inside it.
    if not renamed or exists(spark, f"{folder}/{source.getName()}"):
        raise FileExistsError(folder)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
