"""Hadoop FileSystem helpers for folder listings and small marker files."""

from __future__ import annotations

import uuid
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@cache
def _get_hadoop_handles(spark: SparkSession) -> tuple[JavaClass, JavaObject]:
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` equals or is inside ``folder``, comparing fully qualified paths."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def check_safe_to_overwrite(
    spark: SparkSession, folder: str, *further_entries: str
) -> None:
    """Raise if the folder contains anything but Spark output or ``further_entries``. Guards against mistyped paths."""
    for name in list_names(spark, folder):
        if not name.startswith(("part-", "_", ".")) and name not in further_entries:
            raise FileExistsError(
                f"{folder} will not be replaced: it holds {name}, which no job wrote"
            )


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller named and created during this run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if the target already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small text file. Fails if it already exists."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_completion_markers(spark: SparkSession, table: str) -> set[str]:
    """Return the names of the steps marked as complete for a table."""
    return {
        name
        for name in list_names(spark, f"{table}/_finished")
        if not name.startswith(".")
    }


def mark(spark: SparkSession, table: str, step: str) -> None:
    """Write a completion marker for a step to ``_finished``, which readers of the table ignore."""
    path = f"{table}/_finished/{step}"
    if not exists(spark, path):
        create_text(spark, path)
