"""Streaming jobs that incrementally update tables from posted invoice lines.

There is no watermark because lines can arrive months late and must still be counted. Each job resumes from the
checkpoint in its output directory and returns the table it maintains. See `run_stream` for `every`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.functions import labels, money, periods
from tallymart.operators.grouping import union_all, drop_null_rows
from tallymart.operators.joins import lookup
from tallymart.plans.budget import with_budget_month
from tallymart.sources.schemas import BUDGET, PRODUCTS, REPS, SALES
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runtime import (
    MAX_BATCH_BYTES,
    PartitionMergeSink,
    UpsertSink,
    get_checkpoint_name,
    get_current_rows,
    read_stream,
    run_stream,
)

DAILY_REVENUE = "daily_revenue"
BUDGET_ATTAINMENT = "budget_attainment"
CUSTOMER_ACTIVITY = "customer_activity"

_ACTIVITY_SCHEMA = (
    "customer_id string, first_purchase date, last_purchase date, total_orders bigint, total_spent decimal(38,2), "
    "status string, status_as_of date, batch_id bigint"
)


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally aggregate line count, units, revenue and profit by day and category.

    The measures are additive, so each batch's totals are added to the stored totals and the stream is stateless.
    This also keeps adaptive query execution enabled, which splits skewed partitions in the product join.
    """
    warehouse = Warehouse(spark, source)
    target = warehouse.output(output, "daily-revenue")
    sink = PartitionMergeSink(
        target,
        DAILY_REVENUE,
        "year",
        lambda existing_df, changes_df: _aggregate_daily_totals(
            existing_df.unionByName(changes_df)
        ),
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return _aggregate_daily_totals(
            lookup(batch_df, warehouse.read(PRODUCTS), "product_id", "left").selectExpr(
                "coalesce(year(invoice_date), 0) AS year",
                "invoice_date",
                "category",
                "1 AS line_count",
                "quantity AS units",
                "line_total AS revenue",
                f"{money.LINE_PROFIT} AS gross_profit",
            )
        )

    sales_df = read_stream(warehouse, SALES, max_batch_bytes)
    sales_df = sales_df.select(
        "invoice_date", "product_id", "quantity", "line_total", "cost_total"
    )
    writer = sales_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: sink(aggregate_batch(batch_df), batch_id)
    )
    run_stream(
        writer, target, get_checkpoint_name(DAILY_REVENUE, warehouse, SALES), every
    )
    return target.read_if_present(DAILY_REVENUE, aggregate_batch(sales_df).schema).drop(
        "year"
    )


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("year", "invoice_date", "category").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        money.total("revenue").alias("revenue"),
        money.total("gross_profit").alias("gross_profit"),
    )


def stream_budget_attainment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Maintain monthly revenue versus budget for each sales region.

    The state holds only one row per month and region, so every batch overwrites the whole table, using the
    latest budget data.
    """
    warehouse = Warehouse(spark, source)
    target = warehouse.output(output, "budget-attainment")
    group_keys = ["year", "month", "region"]

    def with_budget_attainment(totals_df: DataFrame) -> DataFrame:
        budget_df = (
            warehouse.read(BUDGET)
            .groupBy(group_keys)
            .agg(money.total("budget_amount").alias("budget"))
        )
        return (
            totals_df.join(budget_df, group_keys, "left")
            .fillna(0, "budget")
            .withColumn(
                "attainment_pct",
                F.expr("try_divide(double(actual * 100), double(budget))"),
            )
            .withColumn("reached", F.expr("budget > 0 AND actual >= budget"))
        )

    actuals_df = (
        with_budget_month(
            drop_null_rows(
                read_stream(warehouse, SALES, max_batch_bytes), "invoice_date"
            )
        )
        .join(drop_null_rows(warehouse.read(REPS), "region"), "rep_id")
        .groupBy(group_keys)
        .agg(money.total_or_zero("line_total").alias("actual"))
    )
    writer = actuals_df.writeStream.outputMode("complete").foreachBatch(
        lambda totals_df, _: target.write(
            BUDGET_ATTAINMENT, with_budget_attainment(totals_df)
        )
    )
    run_stream(
        writer, target, get_checkpoint_name(BUDGET_ATTAINMENT, warehouse, SALES), every
    )
    return target.read_if_present(
        BUDGET_ATTAINMENT, with_budget_attainment(actuals_df).schema
    )


def stream_customer_activity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    as_of: date = periods.REPORTING_DATE,
) -> DataFrame:
    """Maintain each customer's first and last purchase, order count, total spend and churn status on `as_of`.

    State is keyed by customer and invoice, and each pair counts as an order in the first batch that contains it.
    Both aggregations pre-aggregate before the shuffle, so hot customer or invoice keys do not overload one task.
    Each batch upserts only the affected customers; `customer_activity` can read the table at any time.
    """
    warehouse = Warehouse(spark, source)
    target = warehouse.output(output, "customer-activity")
    sales_df = drop_null_rows(
        read_stream(warehouse, SALES, max_batch_bytes), "customer_id"
    )
    # current_timestamp() is constant within a micro-batch and returns the same value on replay.
    new_orders_df = (
        drop_null_rows(sales_df, "invoice_id")
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("customer_id", "invoice_id")
        .agg(F.expr("bigint(min(seen_at) = max(seen_at)) AS total_orders"))
    )
    purchases_df = sales_df.selectExpr(
        "customer_id",
        "invoice_date AS first_purchase",
        "invoice_date AS last_purchase",
        "line_total AS total_spent",
    )

    def merge_activity(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return _with_churn_status(
            _aggregate_customer_totals(union_all([existing_df, changes_df])), as_of
        )

    sink = UpsertSink(target, CUSTOMER_ACTIVITY, "customer_id", merge_activity)
    writer = union_all([purchases_df, new_orders_df]).writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: sink(_aggregate_customer_totals(batch_df), batch_id)
    )
    run_stream(
        writer, target, get_checkpoint_name(CUSTOMER_ACTIVITY, warehouse, SALES), every
    )
    return customer_activity(spark, target.location, as_of).drop("status_as_of")


def customer_activity(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Read the latest row per customer from the output of `stream_customer_activity`, even while it is running.

    The stored `status` applies to `status_as_of` and can go stale without new purchases. Pass `as_of` to recompute it.
    """
    activity_df = Warehouse(spark, folder).read_if_present(
        CUSTOMER_ACTIVITY, StructType.fromDDL(_ACTIVITY_SCHEMA)
    )
    customers = get_current_rows(activity_df, "customer_id")
    return _with_churn_status(customers, as_of) if as_of else customers


def _aggregate_customer_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.expr("coalesce(sum(total_orders), 0) AS total_orders"),
        money.total("total_spent").alias("total_spent"),
    )


def _with_churn_status(customers: DataFrame, as_of: date) -> DataFrame:
    status = labels.churn_status(periods.days_before(as_of, "last_purchase"))
    return customers.withColumns({"status": status, "status_as_of": F.lit(as_of)})
