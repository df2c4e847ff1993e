"""Joins for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table that has few rows per join key.

    Spark broadcasts the lookup table if it is small enough. Otherwise both sides are shuffled, and adaptive query
    execution (AQE) splits the skewed partitions. AQE will not split a join that shares its shuffle with an adjacent
    aggregate; comparing with `<=>` gives the join its own shuffles, so it can always be split.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
        lookup_df = lookup_df.filter(keys_not_null)
        df = df.filter(keys_not_null) if how in ("inner", "left_semi") else df
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_value_as_of(
    df: DataFrame, changes: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """As-of join: add `value_col` from the key's latest change on or before each row's date, even if the value is null.

    A change with a null date applies from the start, and a null key matches nothing. Both sides must have at
    most one row per key and date, so that the number of dates bounds the size of each window partition.
    """
    change_events = changes.filter(F.col(key_col).isNotNull()).select(
        key_col, date_col, F.struct(value_col).alias("_change")
    )
    as_of_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col, F.isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(change_events, allowMissingColumns=True)
        .withColumn(
            value_col, F.last("_change", ignorenulls=True).over(as_of_window)[value_col]
        )
        .filter("_change IS NULL")
        .drop("_change")
    )
