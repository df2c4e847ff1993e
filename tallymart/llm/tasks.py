"""Helpers for running NumPy code on size-bounded text batches and materializing intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tallymart
from tallymart.llm.arrays import find_runs
from tallymart.operators.lineage import materialize
from tallymart.sources.folders import ScratchDirectory, write_bytes

# Target bytes of text per NumPy call. Documents are never split, so peak memory scales with the longest one.
SLICE_BYTES = 1 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and cap Arrow batches at 8 MB unless a limit is already configured."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "8m")
    if spark.sparkContext in _PREPARED_CONTEXTS:
        return
    package_dir = Path(tallymart.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{ScratchDirectory(spark).path}/tallymart-workers.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a generator function to record batch slices, each with about `SLICE_BYTES` in the `text` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield from func(batch[row_slice])

    prepare_workers(docs.sparkSession)
    return docs.mapInArrow(process_batches, schema)


def with_text_columns(
    docs: DataFrame,
    func: Callable[..., Mapping[str, object]],
    schema: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to slices of `input_cols`, the first of which must be text."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in text_slices(columns[0])
        )
        return pa.concat_arrays(
            [pa.record_batch(dict(result)).to_struct_array() for result in results]
        )

    prepare_workers(docs.sparkSession)
    batch_udf = F.arrow_udf(process_batch, schema)
    result_col = unique_column_name(docs, "result")
    output_cols = {name: F.col(result_col)[name] for name in batch_udf.returnType.names}
    return (
        docs.withColumn(result_col, batch_udf(*input_cols))
        .withColumns(output_cols)
        .drop(result_col)
    )


def join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table with one row per key, using null-safe equality and replacing same-named columns.

    Spark broadcasts the lookup table only if it is small enough, and otherwise splits skewed partitions.
    """
    lookup_key = unique_column_name(df, join_key)
    base_df = df.drop(*(name for name in lookup_df.columns if name != join_key))
    return base_df.join(
        lookup_df.withColumnRenamed(join_key, lookup_key),
        F.col(join_key).eqNullSafe(F.col(lookup_key)),
        "left",
    ).drop(lookup_key)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from rows with a non-null id."""
    return docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage with `materialize`, and delete its shuffle files once the write completes."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about `SLICE_BYTES` each, without splitting any text."""
    # Allocate and free a large block so that glibc reuses array memory between slices, instead of returning it
    # to the OS and page-faulting it back in.
    np.empty(31 << 20, np.uint8)
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts, row_counts = find_runs(np.cumsum(byte_lengths) // SLICE_BYTES)
    return map(slice, starts.tolist(), (starts + row_counts).tolist())
