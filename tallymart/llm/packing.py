"""Bin-pack document pieces into fixed-length sequences and report the optimality gap.

Pieces are hash-partitioned into partitions of bounded size and packed with best-fit decreasing. Dual feasible
functions (Fekete and Schepers, "New classes of fast lower bounds for bin packing problems", 2001) give a lower
bound on each partition's sequence count. A partition that meets its bound is optimal and is finalized. In the
others, full sequences are finalized and the rest are reshuffled across partitions and repacked.
"""

from __future__ import annotations

import bisect
import logging
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import lengths_to_offsets, find_runs
from tallymart.llm.tasks import (
    join_lookup,
    prepare_workers,
    materialize_and_cleanup,
    unique_column_name,
)
from tallymart.operators.grouping import union_all
from tallymart.operators.lineage import release

log = logging.getLogger(__name__)

# The lower bound tries rounding lengths down to halves, thirds, etc. of the capacity, up to this many steps.
MAX_STEPS = 32

_PACKED_SCHEMA = (
    "item long, length long, sequence_id long, offset long, room long, gap long"
)


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_size: int = 20_000,
    exchanges: int = 3,
) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and an `offset` within that sequence, contiguous from 0.

    `gap` is the sequence count of the row's partition minus its lower bound; 0 proves that partition optimal.
    Partitions hold about `partition_size` pieces. They are reshuffled up to `exchanges` times, stopping early
    when no sequences are saved, and a worse packing is never accepted. Duplicate rows are packed independently.
    Rows whose length is null, below 1 or above `capacity` cannot be packed and get nulls.
    """
    prepare_workers(pieces.sparkSession)
    item_col = unique_column_name(pieces, "item")
    indexed_df = materialize_and_cleanup(
        pieces.withColumn(item_col, F.monotonically_increasing_id())
    )
    singletons_df = indexed_df.select(
        F.col(item_col).alias("item"),
        F.col("length").cast("long"),
        F.col(item_col).alias("sequence_id"),
    )

    def repack_partition(partition: pa.Table) -> pa.Table:
        return _repack(partition, capacity)

    finalized_dfs = [
        singletons_df.filter(F.col("length") == capacity).selectExpr(
            "*", "0L AS offset", "0L AS room", "0L AS gap"
        )
    ]
    pending_df = singletons_df.filter(F.col("length").between(1, capacity - 1))
    piece_count = sequence_count = pending_df.count()
    is_pending = F.expr("gap > 0 AND room > 0")
    materialized_dfs = []
    for iteration in range(exchanges + 1):
        partition_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(iteration)),
            F.lit(piece_count // partition_size + 1),
        )
        packed_df = materialize_and_cleanup(
            pending_df.withColumn("partition", partition_id)
            .groupBy("partition")
            .applyInArrow(repack_partition, _PACKED_SCHEMA)
        )
        materialized_dfs.append(packed_df)
        finalized_dfs.append(packed_df.filter(~is_pending))
        pending_df = packed_df.filter(is_pending)
        is_sequence_start = F.col("offset") == 0
        sequences_saved, piece_count, sequence_count = packed_df.agg(
            sequence_count - F.count_if(is_sequence_start),
            F.count_if(is_pending),
            F.count_if(is_pending & is_sequence_start),
        ).first()
        log.info(
            "packing turn %d saved %d sequences; %d are neither full nor certified",
            iteration,
            sequences_saved,
            sequence_count,
        )
        if piece_count == 0 or (iteration > 0 and sequences_saved == 0):
            break

    assignments_df = materialize_and_cleanup(
        union_all([*finalized_dfs, pending_df]).select(
            F.col("item").alias(item_col), "sequence_id", "offset", "gap"
        )
    )
    release(*materialized_dfs)
    return join_lookup(indexed_df, assignments_df, item_col).drop(item_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`, with `length`, `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items longest first in the bin that leaves the least free space."""
    bin_ids = np.empty(len(lengths), np.int64)
    num_bins = 0
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit_index = bisect.bisect_left(free_spaces, length)
        if best_fit_index == len(free_spaces):
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        bin_ids[index] = bin_id
        if not bins_by_free_space[free_space - length]:
            bisect.insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the tightest lower bound on the bin count from two families of dual feasible functions.

    These functions transform lengths so that items that fit in one bin still do, so the sum of the transformed
    lengths bounds the number of bins.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = lengths_to_offsets(sorted_lengths)
    # Lengths below a threshold count as zero; those leaving less free space than the threshold count as a full bin.
    thresholds = np.unique(
        np.append(
            sorted_lengths[2 * sorted_lengths <= capacity], [0, (capacity + 1) // 2]
        )
    )
    small_end = np.searchsorted(sorted_lengths, thresholds)
    large_start = np.searchsorted(sorted_lengths, capacity - thresholds, "right")
    bounds = [
        -(-(prefix_sums[large_start] - prefix_sums[small_end]) // capacity)
        + len(sorted_lengths)
        - large_start
    ]
    for steps in range(1, MAX_STEPS + 1):
        quotients, remainders = np.divmod(sorted_lengths * (steps + 1), capacity)
        rounded_lengths = np.where(
            remainders == 0, sorted_lengths * steps, quotients * capacity
        )
        bounds.append([-(-rounded_lengths.sum() // (capacity * steps))])
    return int(np.concatenate(bounds).max())


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition if that reduces its sequence count. Each sequence takes the id of its first item."""
    sorted_table = partition.sort_by("item")
    item_ids, lengths, previous_bin_ids = (
        sorted_table[name].to_numpy() for name in ("item", "length", "sequence_id")
    )
    candidate_bin_ids = best_fit_decreasing(lengths, capacity)
    bin_ids = (
        candidate_bin_ids
        if candidate_bin_ids.max() + 1 < len(np.unique(previous_bin_ids))
        else previous_bin_ids
    )

    order = np.argsort(bin_ids, kind="stable")
    item_ids = item_ids[order]
    lengths = lengths[order]
    bin_starts, item_counts = find_runs(bin_ids[order])
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "item": item_ids,
            "length": lengths,
            "sequence_id": np.repeat(item_ids[bin_starts], item_counts),
            "offset": offsets[:-1] - np.repeat(offsets[bin_starts], item_counts),
            "room": np.repeat(
                capacity - np.add.reduceat(lengths, bin_starts), item_counts
            ),
            "gap": np.full(
                len(item_ids), len(bin_starts) - lower_bound(lengths, capacity)
            ),
        }
    )
