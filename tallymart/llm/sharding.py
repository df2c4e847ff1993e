"""Assign records to weighted shards with rendezvous hashing (Thaler and Ravishankar, 1998).

Each record gets an exponentially distributed score per shard, derived from a hash of its key and the shard id,
and is assigned to the lowest-scoring shard (Schindelhauer and Schomaker, 2005). Scores are independent across
shards, so adding, removing or reweighting a shard moves records only into or out of that shard.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.tasks import unique_column_name
from tallymart.operators.ordering import RangePartitionedWindow

Shards = int | Mapping[int, float]


def shard_for_key(key_col: str, shards: Shards) -> Column:
    """Return each row's shard id, given a number of equally weighted shards or a mapping of shard id to weight.

    Keys are hashed as strings, so widening an integer type does not change assignments. All null keys map to the
    same shard.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and weights must be positive"
        )

    def score_shard(shard_id: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(F.col(key_col).cast("string"), shard_id), 12
            )
            + 0.5
        ) / 2**52
        return F.struct(
            (-F.log(uniform) / weight).alias("time"), shard_id.alias("shard")
        )

    shard_ids = F.lit(list(weights))
    shard_weights = F.lit([float(weight) for weight in weights.values()])
    return F.array_min(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]


def assign_shards(df: DataFrame, shards: Shards, key_col: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, the zero-based row number within the shard, ordered by key with nulls first.

    Rows with the same key share a shard and get consecutive slots. Each shard is numbered by multiple tasks.
    """
    window = RangePartitionedWindow(["shard"], ["key"])
    keyed_df = df.select(
        F.struct("*").alias("row"),
        shard_for_key(key_col, shards).alias("shard"),
        F.col(key_col).alias("key"),
    )
    numbered_df = window.with_totals(window.split(keyed_df), F.lit(1))
    assignment_col = unique_column_name(df, "place")
    return (
        numbered_df.select(
            "row.*", F.struct("shard", "running_total").alias(assignment_col)
        )
        .withColumns(
            {
                "shard": F.col(assignment_col)["shard"],
                "slot": F.col(assignment_col)["running_total"] - 1,
            }
        )
        .drop(assignment_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
