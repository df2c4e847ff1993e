"""Variance between actual and budgeted revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions import money
from tallymart.operators.grouping import merge_summaries
from tallymart.operators.joins import lookup
from tallymart.plans import totals


def budget_variance(sales: DataFrame, budget: DataFrame) -> DataFrame:
    """Compare actual and budgeted revenue for each month with sales. A missing budget defaults to 0."""
    month_keys = ["year", "month"]
    actual = totals.by_month(sales).selectExpr(
        "year(period) AS year", "month(period) AS month", "revenue AS actual"
    )
    planned = budget.groupBy(month_keys).agg(
        money.total("budget_amount").alias("budget")
    )
    joined = actual.join(planned, month_keys, "left").fillna(0, "budget")
    return _with_variance(joined.select(*month_keys, "budget", "actual")).orderBy(
        month_keys
    )


def budget_variance_drilldown(
    sales: DataFrame, budget: DataFrame, products: DataFrame, reps: DataFrame
) -> DataFrame:
    """Compare actuals and budget by month, category and sales region, including groups with only one of the two."""
    keys = ["year", "month", "category", "region"]
    enriched_sales = lookup(
        lookup(with_budget_month(sales), products, "product_id", "left"),
        reps,
        "rep_id",
        "left",
    )
    actual = enriched_sales.groupBy(keys).agg(
        money.total_or_zero("line_total").alias("actual")
    )
    planned = budget.groupBy(keys).agg(
        money.total_or_zero("budget_amount").alias("budget")
    )
    coverage = (
        F.when(F.isnull("budget"), "actual_only")
        .when(F.isnull("actual"), "budget_only")
        .otherwise("both")
    )
    merged = (
        merge_summaries([planned, actual], keys)
        .withColumn("coverage", coverage)
        .fillna(0, ["budget", "actual"])
    )
    return _with_variance(merged).select(
        *keys, "budget", "actual", "variance", "variance_pct", "coverage"
    )


def with_budget_month(sales: DataFrame) -> DataFrame:
    """Add the budget `year` and `month`, derived from the invoice date."""
    return sales.withColumns(
        {"year": F.year("invoice_date"), "month": F.month("invoice_date")}
    )


def _with_variance(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "variance": F.expr("actual - budget"),
            "variance_pct": money.growth_percent("actual", "budget"),
        }
    )
