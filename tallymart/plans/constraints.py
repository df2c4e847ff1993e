"""Checks of stored rows against the keys, required columns and allowed values that their table declares."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions import money
from tallymart.operators.grouping import union_all, drop_null_rows
from tallymart.sources.schemas import TableSpec


def check_unique(table: TableSpec, df: DataFrame) -> DataFrame:
    """Check that the primary key is non-null and unique, returning one row with the result and violation counts."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in table.key)
    return (
        df.groupBy(*table.key)
        .count()
        .withColumn("complete", F.expr(key_not_null))
        .agg(
            F.lit(table.name).alias("table_name"),
            F.expr("coalesce(sum(count), 0)").alias("row_count"),
            F.expr("coalesce(sum(count) FILTER (WHERE NOT complete), 0)").alias(
                "null_key_rows"
            ),
            F.expr("count_if(complete AND count > 1)").alias("repeated_keys"),
            F.expr("coalesce(sum(count - 1) FILTER (WHERE complete), 0)").alias(
                "surplus_rows"
            ),
        )
        .withColumn("passed", F.expr("null_key_rows = 0 AND repeated_keys = 0"))
    )


def check_foreign_key(sales: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """Return non-null foreign keys missing from the dimension, with the affected line count and revenue."""
    key_totals = (
        drop_null_rows(sales, column)
        .groupBy(column)
        .agg(
            F.count("*").alias("line_count"), money.total("line_total").alias("revenue")
        )
    )
    return key_totals.join(dimension, column, "left_anti").select(
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("key_value"),
        "line_count",
        "revenue",
    )


def check_domains(table: TableSpec, df: DataFrame) -> DataFrame:
    """Return one row per record and column with a value outside the allowed set. Nulls are ignored."""
    return union_all(
        df.filter(~F.col(column).isin(*allowed_values)).select(
            *table.key,
            F.lit(column).alias("column_name"),
            F.col(column).alias("bad_value"),
        )
        for column, allowed_values in table.allowed.items()
    )


def check_not_null(table: TableSpec, df: DataFrame) -> DataFrame:
    """Return one row per record and required column that is null. Empty strings are valid."""
    return union_all(
        df.filter(F.isnull(column)).select(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.concat_ws(", ", *table.key).alias("row_id"),
        )
        for column in table.required
    )


def constraint_report(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Report every violated constraint with its number of violating rows."""
    results = []
    for table, df in tables.items():
        if table.key:
            key_check = check_unique(table, df).withColumn(
                "column_name", F.lit(", ".join(table.key))
            )
            results.append(
                _format_violations(
                    table, "key", key_check, F.expr("null_key_rows + surplus_rows")
                )
            )
        if table.required:
            results.append(
                _format_violations(
                    table, "not null", check_not_null(table, df), F.lit(1)
                )
            )
        if table.allowed:
            results.append(
                _format_violations(
                    table, "allowed values", check_domains(table, df), F.lit(1)
                )
            )
        for column, dimension in table.foreign_keys.items():
            orphan_keys = check_foreign_key(df, column, tables[dimension])
            results.append(
                _format_violations(
                    table, "foreign key", orphan_keys, F.col("line_count")
                )
            )
    return (
        union_all(results)
        .groupBy("table_name", "constraint_kind", "column_name")
        .agg(F.sum("broken_rows").alias("broken_rows"))
        .filter("broken_rows > 0")
    )


def _format_violations(
    table: TableSpec, constraint: str, violations: DataFrame, row_count: Column
) -> DataFrame:
    return violations.select(
        F.lit(table.name).alias("table_name"),
        F.lit(constraint).alias("constraint_kind"),
        "column_name",
        row_count.cast("bigint").alias("broken_rows"),
    )
