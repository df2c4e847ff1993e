"""Approximate distinct counts and percentiles for fast dashboards, using small, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions import money, periods
from tallymart.operators.grouping import drop_null_rows
from tallymart.operators.joins import lookup

# Theta and HyperLogLog sketches both have a standard error of 0.8% with 2^14 entries.
SKETCH_LG_K = 14


def approx_monthly_kpis(sales: DataFrame) -> DataFrame:
    """Compute exact monthly line counts and revenue, and estimate orders, customers and products, in a single pass.

    A theta sketch keeps the smallest hashes, so its estimate depends only on the set of IDs, not on
    duplicates, row order or partitioning.
    """
    id_columns = {
        "orders": "invoice_id",
        "active_customers": "customer_id",
        "products_sold": "product_id",
    }
    return (
        sales.groupBy(periods.month_start().alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            money.total("line_total").alias("revenue"),
            *[
                F.theta_sketch_estimate(
                    F.theta_sketch_agg(_hash_id(column), SKETCH_LG_K)
                ).alias(metric)
                for metric, column in id_columns.items()
            ],
        )
        .withColumn("month", periods.month_label("month"))
    )


def approx_order_percentiles(
    sales: DataFrame,
    customers: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate order value percentiles by country and segment, with relative rank error at most `1 / accuracy`."""
    orders = (
        drop_null_rows(sales, "invoice_id", "customer_id", "line_total")
        .groupBy("invoice_id", "customer_id")
        .agg(F.sum("line_total").cast("double").alias("value"))
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        lookup(orders, customers, "customer_id")
        .groupBy("country_code", "segment")
        .agg(F.count("*").alias("orders"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{percentile}": F.get("estimates", index)
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def daily_customer_sketches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of customers (at most 16 KB) by day and category."""
    sketch = F.hll_sketch_agg(_hash_id("customer_id"), SKETCH_LG_K)
    return (
        lookup(
            drop_null_rows(sales, "invoice_date", "customer_id"), products, "product_id"
        )
        .groupBy(F.col("invoice_date").alias("day"), "category")
        .agg(F.count("*").alias("line_count"), sketch.alias("customer_sketch"))
    )


def customers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into line counts and estimated customers per category by month, quarter and year."""
    patterns = {"month": "yyyy-MM", "quarter": "yyyy-'Q'Q", "year": "yyyy"}
    return (
        sketches.withColumns(
            {
                grain: F.date_format("day", pattern)
                for grain, pattern in patterns.items()
            }
        )
        .unpivot(
            ["category", "line_count", "customer_sketch"],
            list(patterns),
            "grain",
            "period",
        )
        .groupBy("grain", "period", "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias(
                "customers"
            ),
        )
    )


def _hash_id(column: str) -> Column:
    """Hash non-null IDs so that empty strings, which sketches would otherwise skip, are counted."""
    return F.when(F.isnotnull(column), F.xxhash64(column))
