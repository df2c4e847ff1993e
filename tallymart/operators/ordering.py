"""Exact window functions over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymart.operators.joins import lookup
from tallymart.operators.lineage import materialize

RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class RangePartitionedWindow:
    """A `PARTITION BY group ORDER BY order` window that distributes large groups across tasks.

    `split` range-partitions the rows by group and order. The other methods take its result, apply a regular
    window within each range, and correct it with aggregates from the group's other ranges. Each boundary
    splits at most one group, so there are at most two corrections per range and they are safe to broadcast.

    The sort order is ascending with nulls first, and the order columns must be unique within a group.
    """

    group: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add each row's partition ID.

        Spark picks the boundaries by sampling, so the result is materialized to keep them stable.
        """
        partitioned = df.repartitionByRange(*self.group, *self.order)
        return materialize(partitioned.withColumn(RANGE_COLUMN, F.spark_partition_id()))

    def with_totals(self, partitioned: DataFrame, value: Column) -> DataFrame:
        """Add `running_total` (including the current row) and `group_total` of `value`, which must be non-null."""
        group_window = Window.partitionBy(*self.group)
        corrections = (
            partitioned.groupBy(RANGE_COLUMN, *self.group)
            .agg(F.sum(value).alias("_own"))
            .select(
                RANGE_COLUMN,
                *self.group,
                (
                    F.sum("_own").over(group_window.orderBy(RANGE_COLUMN))
                    - F.col("_own")
                ).alias("_before"),
                (F.sum("_own").over(group_window) - F.col("_own")).alias("_elsewhere"),
            )
            .filter("_before != 0 OR _elsewhere != 0")
        )
        running_window = self._inside_range().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self._inside_range().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            "running_total": F.sum(value).over(running_window)
            + F.coalesce("_before", F.lit(0)),
            "group_total": F.sum(value).over(full_window)
            + F.coalesce("_elsewhere", F.lit(0)),
        }
        return (
            self._corrected(partitioned, corrections)
            .withColumns(totals)
            .drop("_before", "_elsewhere")
        )

    def with_previous(
        self, partitioned: DataFrame, value: Column, name: str
    ) -> DataFrame:
        """Add the previous row's `value`, or null for a group's first row. `value` must be non-null."""
        return self._with_neighbour(
            partitioned, value, name, F.max_by(value, F.struct(*self.order)), 1
        )

    def with_next(self, partitioned: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the next row's `value`, or null for a group's last row. `value` must be non-null."""
        return self._with_neighbour(
            partitioned, value, name, F.min_by(value, F.struct(*self.order)), -1
        )

    def _with_neighbour(
        self, df: DataFrame, value: Column, name: str, boundary_agg: Column, offset: int
    ) -> DataFrame:
        group_window = Window.partitionBy(*self.group).orderBy(RANGE_COLUMN)
        corrections = (
            df.groupBy(RANGE_COLUMN, *self.group)
            .agg(boundary_agg.alias("_edge"))
            .withColumn("_edge", F.lag("_edge", offset).over(group_window))
            .filter("_edge IS NOT NULL")
        )
        adjacent_value = F.coalesce(
            F.lag(value, offset).over(self._inside_range()), "_edge"
        )
        return (
            self._corrected(df, corrections)
            .withColumn(name, adjacent_value)
            .drop("_edge")
        )

    def _inside_range(self) -> WindowSpec:
        return Window.partitionBy(RANGE_COLUMN, *self.group).orderBy(*self.order)

    def _corrected(self, partitioned: DataFrame, corrections: DataFrame) -> DataFrame:
        return lookup(
            partitioned,
            F.broadcast(corrections),
            [RANGE_COLUMN, *self.group],
            "left",
            match_nulls=True,
        )


def ntile_from_position(position: str, count: str, num_tiles: int) -> Column:
    """Compute `ntile(num_tiles)` from a row's 1-based `position` among `count` rows. Larger tiles come first."""
    bounds = [
        f"{i} * ({count} div {num_tiles}) + least({i}, {count} % {num_tiles})"
        for i in range(num_tiles)
    ]
    return F.expr(" + ".join(f"int({position} > {bound})" for bound in bounds))
