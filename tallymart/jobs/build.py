"""Build the star schema from its source tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions import money
from tallymart.jobs.concurrency import map_concurrently
from tallymart.operators.grouping import merge_summaries, union_all
from tallymart.plans.constraints import constraint_report
from tallymart.sources.calendar import (
    FIRST_DAY,
    LAST_DAY,
    build_calendar,
    build_calendar_for_sales,
)
from tallymart.sources.schemas import (
    BUDGET,
    CALENDAR,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    STAR_SOURCES,
    TableSpec,
)
from tallymart.sources.warehouse import Revision, Warehouse

log = logging.getLogger(__name__)

CONSTRAINT_VIOLATIONS = "broken_constraints"

# Control total column used to reconcile each table with its source.
_CONTROL_COLUMNS = {
    CUSTOMERS: "credit_limit",
    PRODUCTS: "list_price",
    SALES: "line_total",
    BUDGET: "budget_amount",
}


def warehouse_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    fiscal_start_month: int = 1,
) -> DataFrame:
    """Build the six warehouse tables and return reconciliation metrics for the written data.

    Nothing is written if a source column is missing or has the wrong type. Nulls are filled with declared defaults.
    Rows that violate a constraint are still written, and are counted in `broken_constraints` and in the log.
    All tables are published atomically at the end, so an interrupted build leaves the existing warehouse unchanged.
    """
    warehouse = Warehouse(spark, source)
    warehouse.verify(*STAR_SOURCES)
    txn = Revision(warehouse.output(output, "warehouse"))

    table_dfs = {
        table: table.with_defaults(warehouse.read(table)) for table in STAR_SOURCES
    }
    table_dfs[CALENDAR] = build_calendar(spark, first_day, last_day, fiscal_start_month)
    outputs = {table.name: df for table, df in table_dfs.items()} | {
        CONSTRAINT_VIOLATIONS: constraint_report(table_dfs)
    }
    *written_dfs, violations_df = map_concurrently(
        spark, lambda name: txn.replace(name, outputs[name]), outputs
    )
    for name in set(txn.target.release.tables) - set(outputs):
        # Drop the replaced tables' merge state, which would otherwise prevent the same data from being merged again.
        if name.startswith(tuple(table.name for table in STAR_SOURCES)):
            txn.withdraw(name)
    txn.publish()

    for violation in violations_df.collect():
        log.warning("%s breaks its %s constraint on %s in %d rows", *violation)
    return union_all(map(control_figures, table_dfs, written_dfs))


def control_figures(table: TableSpec, rows: DataFrame) -> DataFrame:
    """Return one row of reconciliation metrics: table name, row count, null count and control total."""
    null_count_sql = " + ".join(f"int({column} IS NULL)" for column in table.columns)
    return rows.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.expr(f"coalesce(sum({null_count_sql}), 0)").alias("null_cells"),
        money.total(_CONTROL_COLUMNS.get(table, "NULL")).alias("control_total"),
    )


def build_dim_date(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    fiscal_start_month: int = 1,
) -> DataFrame:
    """Write and return a date dimension covering the default years and every year with invoices."""
    warehouse = Warehouse(spark, source)
    calendar_df = build_calendar_for_sales(warehouse.read(SALES), fiscal_start_month)
    return warehouse.output(output, "calendar").write(CALENDAR.name, calendar_df)


def apply_defaults(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fill nulls in tables that declare defaults, write those tables, and return fill counts per column."""
    warehouse = Warehouse(spark, source)
    tables = [table for table in STAR_SOURCES if table.defaults]
    warehouse.verify(*tables)
    target = warehouse.output(output, "defaults")

    def fill_defaults(table: TableSpec) -> DataFrame:
        before = warehouse.read(table)
        after = target.write(table.name, table.with_defaults(before))
        return union_all(
            _count_filled_nulls(table, column, before, after)
            for column in table.defaults
        )

    return merge_summaries(
        map_concurrently(spark, fill_defaults, tables), ["table_name", "column_name"]
    )


def _count_filled_nulls(
    table: TableSpec, column: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    key_cols = [
        F.lit(table.name).alias("table_name"),
        F.lit(column).alias("column_name"),
    ]
    null_counts_df = before.agg(
        *key_cols,
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(column)).alias("filled_rows"),
    )
    default_counts_df = after.agg(
        *key_cols,
        F.count_if(F.col(column) == table.defaults[column]).alias("default_rows"),
    )
    return union_all([null_counts_df, default_counts_df])
