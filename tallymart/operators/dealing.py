"""Skew-aware partitioning by key, which keeps the rows per task bounded as the table grows.

When most grouping keys are unique, map-side aggregation saves little and holds each task's entire input in memory.
Such data is repartitioned first, into as many partitions as it needs, and aggregated after the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.grouping import union_all

GROUPING_COLUMN = "grouping_no"
PARTITION_COLUMN = "_part"

# These two settings only affect partitioning; they never change results.
ROWS_PER_TASK = 250_000
SAMPLES_PER_TASK = 200


@dataclass(frozen=True)
class SkewPartitioner:
    """Partitions rows by `key` into `tasks` partitions. `crowded` lists the hot keys, too large for a single task."""

    key: str
    tasks: int
    crowded: Sequence[object] = ()

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> SkewPartitioner:
        """Build a partitioner for materialized rows. A hot key fills half a task, so there are at most two per task."""
        row_count = rows.count()
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        if row_count <= ROWS_PER_TASK:
            return cls(key, num_cores)
        sample_fraction = min(SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
        sample_counts = (
            rows.select(key).sample(sample_fraction, seed=0).groupBy(key).count()
        )
        hot_keys = sample_counts.filter(
            F.col("count") >= sample_fraction * ROWS_PER_TASK / 2
        ).collect()
        return cls(
            key,
            num_cores * math.ceil(row_count / ROWS_PER_TASK / num_cores),
            [row[key] for row in hot_keys],
        )

    def split(self, rows: DataFrame, *salt_cols: str) -> DataFrame:
        """Repartition by key and a salt in `PARTITION_COLUMN`: a hash of `salt_cols` for hot keys, otherwise 0."""
        # Spark drops a constant salt from the grouping keys, which would then no longer match a shuffle on that salt.
        keys = [self.key, PARTITION_COLUMN] if self.crowded else [self.key]
        return rows.withColumn(PARTITION_COLUMN, self._part(salt_cols)).repartition(
            self.tasks, *keys
        )

    def aggregate(
        self, rows: DataFrame, agg_func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply an aggregation whose groups each have a single key. Only hot keys are aggregated map-side."""
        if not self.crowded:
            return agg_func(rows.repartition(self.tasks, self.key))
        non_skewed_df = rows.filter(~self._is_crowded()).repartition(
            self.tasks, self.key
        )
        return union_all(
            [agg_func(non_skewed_df), agg_func(rows.filter(self._is_crowded()))]
        )

    def count_keys(
        self,
        rows: DataFrame,
        grouping_sets: Sequence[Sequence[str]],
        name: str,
        summed: Sequence[str] = (),
    ) -> DataFrame:
        """Count the distinct non-null keys as `name` and sum the `summed` columns for each grouping set.

        `GROUPING_COLUMN` is the index into `grouping_sets`, and columns outside that set are null. Rows are
        replicated per grouping set only after the shuffle by key, whereas `cube` and `rollup` would shuffle every copy.
        """
        columns = list(
            dict.fromkeys(column for grouping in grouping_sets for column in grouping)
        )
        set_ids = {
            column: [
                i for i, grouping in enumerate(grouping_sets) if column in grouping
            ]
            for column in columns
        }
        masked = {
            column: F.when(F.col(GROUPING_COLUMN).isin(set_ids[column]), F.col(column))
            for column in columns
        }
        sums = [F.sum(column).alias(column) for column in summed]

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            expanded = df.withColumn(
                GROUPING_COLUMN, F.explode(F.lit(list(range(len(grouping_sets)))))
            ).withColumns(masked)
            group_cols = [self.key, GROUPING_COLUMN, *columns]
            return (
                expanded.groupBy(group_cols).agg(*sums)
                if sums
                else expanded.select(group_cols).distinct()
            )

        return (
            self.aggregate(rows, aggregate_by_key)
            .groupBy(GROUPING_COLUMN, *columns)
            .agg(F.count(self.key).alias(name), *sums)
        )

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, *salt_cols: str
    ) -> DataFrame:
        """Join `rows` to a lookup table with one row for each of their keys, including null, salting as in `split`."""
        all_salts = F.sequence(
            F.lit(0), F.when(self._is_crowded(), self.tasks - 1).otherwise(0)
        )

        def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
            # A struct join key is null-safe, and lets the join reuse this shuffle.
            salted = df.withColumn(PARTITION_COLUMN, salt).withColumn(
                "_hand", F.struct(self.key, PARTITION_COLUMN)
            )
            return salted.drop(self.key, PARTITION_COLUMN).repartition(
                self.tasks, "_hand"
            )

        joined = repartition_with_salt(rows, self._part(salt_cols)).join(
            repartition_with_salt(lookup_df, F.explode(all_salts)).hint("shuffle_hash"),
            "_hand",
        )
        return joined.withColumn(self.key, F.col("_hand")[self.key]).drop("_hand")

    def _part(self, salt_cols: Sequence[str]) -> Column:
        return F.when(
            self._is_crowded(), F.pmod(F.hash(*salt_cols), F.lit(self.tasks))
        ).otherwise(0)

    def _is_crowded(self) -> Column:
        is_hot_key = F.col(self.key).isin(
            [value for value in self.crowded if value is not None]
        )
        return (
            F.isnull(self.key) | is_hot_key
            if None in self.crowded
            else F.isnotnull(self.key) & is_hot_key
        )
