"""Base aggregates by customer, product and month, shared by most reports.

A standalone report computes only the columns it uses. Because all reports build identical plans for these
aggregates, a multi-report run can cache them once and Spark reuses the cached results for every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions import money, periods
from tallymart.operators.dealing import PARTITION_COLUMN, SkewPartitioner
from tallymart.operators.grouping import merge_summaries


def by_customer(sales: DataFrame) -> DataFrame:
    """Return `revenue`, `profit`, `valued_lines` (non-null amounts), `first_day` and `last_day` per `customer_id`."""
    return sales.groupBy("customer_id").agg(
        F.expr("sum(line_total) AS revenue"),
        money.total(money.LINE_PROFIT).alias("profit"),
        F.expr("count(line_total) AS valued_lines"),
        F.expr("min(invoice_date) AS first_day"),
        F.expr("max(invoice_date) AS last_day"),
    )


def orders_by_customer(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        F.expr("count(DISTINCT invoice_id) AS orders")
    )


def by_customer_and_month(sales: DataFrame) -> DataFrame:
    """Return `revenue` per `customer_id` and month (`period`). Filters on `is_dated` are pushed down to the scan."""
    month_cols = [
        periods.month_start().alias("period"),
        F.isnotnull("invoice_date").alias("is_dated"),
    ]
    return sales.groupBy("customer_id", *month_cols).agg(
        money.total("line_total").alias("revenue")
    )


def by_product(sales: DataFrame) -> DataFrame:
    """Return `revenue`, `profit` and `units` per `product_id`."""
    return sales.groupBy("product_id").agg(
        money.total("line_total").alias("revenue"),
        money.total(money.LINE_PROFIT).alias("profit"),
        F.expr("sum(quantity) AS units"),
    )


def orders_by_product(sales: DataFrame) -> DataFrame:
    """Count distinct orders per product, repartitioning first because nearly all product-invoice pairs are unique."""
    orders = F.expr("count(DISTINCT invoice_id) AS orders")
    partial_counts = (
        SkewPartitioner.of(sales, "product_id")
        .split(sales, "invoice_id")
        .groupBy("product_id", PARTITION_COLUMN)
        .agg(orders)
    )
    return partial_counts.groupBy("product_id").agg(F.sum("orders").alias("orders"))


def by_month(sales: DataFrame) -> DataFrame:
    """Return `revenue`, `cost` and `profit` per month (`period`). Profit only includes lines with both amounts."""
    return sales.groupBy(periods.month_start().alias("period")).agg(
        money.total("line_total").alias("revenue"),
        money.total("cost_total").alias("cost"),
        money.total(money.LINE_PROFIT).alias("profit"),
    )


def orders_by_month(sales: DataFrame) -> DataFrame:
    return sales.groupBy(periods.month_start().alias("period")).agg(
        F.expr("count(DISTINCT invoice_id) AS orders")
    )


SHARED_AGGREGATES = (
    by_customer,
    orders_by_customer,
    by_customer_and_month,
    by_product,
    by_month,
    orders_by_month,
)


def monthly_metrics(sales: DataFrame) -> DataFrame:
    """Return the `by_month` totals with distinct counts of `orders` and `customers`."""
    customer_counts = (
        by_customer_and_month(sales)
        .groupBy("period")
        .agg(F.expr("count(customer_id) AS customers"))
    )
    return merge_summaries(
        [by_month(sales), orders_by_month(sales), customer_counts], ["period"]
    )


def customer_metrics(sales: DataFrame) -> DataFrame:
    """Return the `by_customer` totals with the distinct count of `orders`."""
    return merge_summaries(
        [by_customer(sales), orders_by_customer(sales)], ["customer_id"]
    )
