"""Shuffle the per-word hashes of a corpus as one array per bucket instead of one row per hash.

A Spark row costs several times as much as an eight-byte hash, in both space and time. The hashes that a batch of
documents sends to a bucket are therefore packed together, and each bucket is processed by one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    to_list_array,
    flatten_lists,
    mix64,
    distinct_mask,
    find_runs,
    salt_hashes_by_row,
)
from tallymart.llm.tasks import map_texts

# Target bytes of text per bucket, about a million words.
BUCKET_BYTES = 8 << 20
# Number of buffered entries that triggers compaction, so that task memory scales only with the distinct keys.
COMPACTION_THRESHOLD = 1 << 21

Columns = list[np.ndarray]


class HashedKeys(NamedTuple):
    """Hashed features of a batch: each feature's source row, its hash, and the hash that determines its bucket."""

    rows: np.ndarray
    hashes: np.ndarray
    routes: np.ndarray


def estimate_bucket_count(docs: DataFrame) -> int:
    """Return a bucket count based on the total text size, and no lower than the default parallelism."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        total_bytes // BUCKET_BYTES + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hashes.view(np.uint64) % np.uint64(num_buckets)).astype(np.int32)


def pack_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group entries into one row per `bucket`, with a list of values for each column."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(bucket_ids[order])
    list_columns = {
        name: to_list_array(lengths, values[order]) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[order[starts]], **list_columns})


def unpack_buckets(batch: pa.RecordBatch, *column_names: str) -> Columns:
    """Flatten the given list columns of a batch produced by `pack_buckets`."""
    return [flatten_lists(batch[name])[1] for name in column_names]


def concat_parts(parts: list[Columns]) -> Columns:
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def reduce_parts(
    parts: Iterable[Columns], reduce_fn: Callable[[Columns], Columns]
) -> Iterator[Columns]:
    """Reduce all parts to one, compacting periodically to limit memory use. Yields nothing if there are no parts."""
    buffer: list[Columns] = []
    for part in parts:
        buffer.append(part)
        if _should_compact(buffer):
            buffer = [reduce_fn(concat_parts(buffer))]
    if buffer:
        yield reduce_fn(concat_parts(buffer))


def find_shared_keys(
    docs: DataFrame,
    key_fn: Callable[[pa.RecordBatch], HashedKeys],
    num_buckets: int,
    later_only: bool = False,
) -> DataFrame:
    """Return each `doc_id` with its `keys` that also occur in another document or, with `later_only`, in a
    document with a smaller id. Documents with no such keys are omitted.

    Within an input batch or a bucket, only the smallest document id per key is kept for further comparison; the
    others are already resolved. Even a hot key in a third of all documents is therefore shuffled to its bucket once
    per batch and takes one entry of memory there. Hashes are only compared within a batch or a bucket, so with
    independent routing hashes the false positive probability is about 2**-43 per key, regardless of corpus size.
    """

    def map_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, hashes, routes = key_fn(batch)
        ids = batch["doc_id"].to_numpy()[rows]
        keys = hashes.view(np.int64)
        is_first, is_shared = _flag_first_and_shared(ids, keys, later_only)
        for mask, routing_hashes, is_resolved in (
            (is_first, routes[is_first], False),
            (is_shared, mix64(ids[is_shared]), True),
        ):
            packed = pack_buckets(
                hash_to_bucket(routing_hashes, num_buckets),
                ids=ids[mask],
                keys=keys[mask],
            )
            yield packed.append_column("settled", pa.repeat(is_resolved, len(packed)))

    def pack_by_doc_id(ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        return pack_buckets(hash_to_bucket(mix64(ids), num_buckets), ids=ids, keys=keys)

    def resolve_shared_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = [[np.zeros(0, np.int64)] * 2]

        def compact_buffer() -> pa.RecordBatch:
            ids, keys = concat_parts(buffer)
            buffer.clear()
            is_first, is_shared = _flag_first_and_shared(ids, keys, later_only)
            buffer.append([ids[is_first], keys[is_first]])
            return pack_by_doc_id(ids[is_shared], keys[is_shared])

        for batch in batches:
            is_resolved = batch["settled"].to_numpy(zero_copy_only=False)
            yield pack_by_doc_id(
                *unpack_buckets(batch.filter(is_resolved), "ids", "keys")
            )
            buffer.append(unpack_buckets(batch.filter(~is_resolved), "ids", "keys"))
            if _should_compact(buffer):
                yield compact_buffer()
        yield compact_buffer()

    def group_keys_by_doc(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, keys in reduce_parts(
            (unpack_buckets(batch, "ids", "keys") for batch in batches),
            _deduplicate_entries,
        ):
            order = np.argsort(ids, kind="stable")
            starts, lengths = find_runs(ids[order])
            yield pa.record_batch(
                {
                    "doc_id": ids[order[starts]],
                    "keys": to_list_array(lengths, keys[order]),
                }
            )

    # Sort for determinism: a retried task must form the same batches to emit the same entries.
    sorted_docs = docs.sortWithinPartitions("doc_id")
    return (
        map_texts(
            sorted_docs,
            map_keys,
            "bucket int, ids array<long>, keys array<long>, settled boolean",
        )
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(
            resolve_shared_keys, "bucket int, ids array<long>, keys array<long>"
        )
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(group_keys_by_doc, "doc_id long, keys array<long>")
    )


def _flag_first_and_shared(
    ids: np.ndarray, keys: np.ndarray, later_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one entry per key with its smallest document id, and the entries known to be shared."""
    order = np.argsort(keys)
    _, lengths = find_runs(keys[order])
    dup_indices = order[np.repeat(lengths > 1, lengths)]
    lengths = lengths[lengths > 1]
    dup_doc_ids = ids[dup_indices]
    starts = np.cumsum(lengths) - lengths
    is_later = dup_doc_ids != np.repeat(
        np.minimum.reduceat(dup_doc_ids, starts), lengths
    )

    is_first = np.ones(len(keys), bool)
    is_shared = np.zeros(len(keys), bool)
    is_first[dup_indices] = False
    is_first[np.maximum.reduceat(np.where(is_later, -1, dup_indices), starts)] = True
    is_shared[dup_indices] = (
        is_later
        if later_only
        else np.repeat(np.logical_or.reduceat(is_later, starts), lengths)
    )
    return is_first, is_shared


def _deduplicate_entries(columns: Columns) -> Columns:
    mask = distinct_mask(salt_hashes_by_row(*columns))
    return [column[mask] for column in columns]


def _should_compact(parts: list[Columns]) -> bool:
    """Check whether the buffer has reached the threshold, excluding the first part, which is already compacted."""
    return sum(len(part[0]) for part in parts[1:]) >= COMPACTION_THRESHOLD
