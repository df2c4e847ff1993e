"""Hadoop FileSystem helpers and scratch directories shared across the cluster."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its URI scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths resolve to the same location, following local symlinks."""

    def resolve_path(raw_path: str) -> str:
        qualified = qualify_path(spark, raw_path)
        return (
            os.path.realpath(qualified.removeprefix("file:"))
            if qualified.startswith("file:")
            else qualified
        )

    return resolve_path(path) == resolve_path(other_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return sorted entry names, with a trailing slash on subdirectories, or an empty list if `path` is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        entry.getPath().getName() + "/" * entry.isDirectory() for entry in entries
    )


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    return [
        name.removesuffix("/") for name in list_dir(spark, path) if name.endswith("/")
    ]


def get_path_fingerprint(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the modification time and size, used to detect that a file or directory was rewritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raises `FileExistsError` if it already exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors."""
    return f"{_get_shared_dir(spark)}/tallymart/{prefix}-{uuid.uuid4().hex}"


class ScratchDirectory:
    """A new, empty temporary directory on shared storage, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.path = new_shared_path(spark, "scratch")
        self._file_system, self._made = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


def _get_shared_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_temp_dir()
    raise RuntimeError(
        f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
    )


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tallymart-")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@functools.lru_cache(maxsize=4)
def _get_hadoop_handles(spark: SparkSession) -> tuple[JavaClass, JavaObject]:
    """Return Hadoop's `Path` class and configuration. Cached because each name segment costs a JVM call."""
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()
