"""Materialization and caching of intermediate results for reuse."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tallymart.sources.folders import ScratchDirectory

_SCRATCH_DIRS: WeakKeyDictionary[DataFrame, ScratchDirectory] = WeakKeyDictionary()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame as Parquet to a scratch directory on the cluster's shared storage, and read it back.

    The copy survives executor loss. Its file sizes also give Spark a realistic size estimate, so a
    later join broadcasts it only if it fits.
    """
    spark = frame.sparkSession
    scratch_dir = ScratchDirectory(spark)
    frame.write.parquet(f"{scratch_dir.path}/rows")
    materialized = spark.read.schema(frame.schema).parquet(f"{scratch_dir.path}/rows")
    _SCRATCH_DIRS[materialized] = scratch_dir
    return materialized


def release(*frames: DataFrame) -> None:
    """Delete the scratch files of `materialize` results that will not be read again. Other DataFrames are ignored."""
    for frame in frames:
        if scratch_dir := _SCRATCH_DIRS.pop(frame, None):
            scratch_dir.remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame on the executors for the duration of the `with` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
