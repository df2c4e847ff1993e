"""Per-group aggregations and top-N selections that reduce the data before the shuffle."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def drop_null_rows(frame: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, the filter is pushed down to the Parquet scan."""
    return frame.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def repartition_across_cores(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores ahead of a fan-out; Spark would otherwise coalesce the small partitions."""
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism, *keys)


def merge_summaries(summaries: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge summaries that each have one row per group into a single row per group. Null keys match each other."""
    unioned = union_all(summaries)
    return unioned.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in keys]
    )


def summarize(
    frame: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Aggregate `measures` per group, and compute exact distinct counts for the columns in `distinct`.

    With several distinct counts in one aggregation, Spark expands each row once per count and shuffles every
    measure with all those copies. Counting each column separately shuffles only the keys and that column, and
    column pruning keeps repeated reads small. The partial results are then merged into one row per group.
    """
    grouped = frame.groupBy(*keys)
    summaries = [
        grouped.agg(*[measure.alias(name) for name, measure in measures.items()])
    ]
    summaries += [
        grouped.agg(F.count_distinct(column).alias(name))
        for name, column in distinct.items()
    ]
    return merge_summaries(summaries, keys)


def top_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep the first `count` rows of each group, numbered from 1 in the column `rank`.

    For counts up to 1,000 Spark also applies the limit before the shuffle, so a skewed group is reduced
    map-side.
    """
    ranked = frame.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank) <= count)


def first_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row of each group."""
    return top_per_group(frame, keys, order, 1, "_rank").drop("_rank")


def fill_missing_months(
    frame: DataFrame, month_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill each group's missing months, from the group's first month to the last month in `frame`.

    The input must be a monthly summary small enough for one task. All its other columns are treated as measures.
    """
    gap_end = F.add_months(
        F.lead(month_col).over(Window.partitionBy(*group_cols).orderBy(month_col)), -1
    )
    fill_until = F.coalesce(gap_end, F.max(month_col).over(Window.partitionBy()))
    months = F.sequence(month_col, "_until", F.expr("INTERVAL 1 MONTH"))
    measure_cols = [
        name for name in frame.columns if name not in (month_col, *group_cols)
    ]
    return (
        frame.withColumn("_until", fill_until)
        .select(
            *group_cols, *measure_cols, F.posexplode(months).alias("_step", month_col)
        )
        .selectExpr(
            *group_cols,
            month_col,
            *[f"IF(_step = 0, {name}, 0) AS {name}" for name in measure_cols],
        )
    )
