"""Cohort analysis of customers grouped by first purchase month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions import money, periods
from tallymart.operators.grouping import fill_missing_months
from tallymart.plans.customers import customer_monthly_revenue


def cohort_retention(sales: DataFrame, max_month: int = 11) -> DataFrame:
    """Compute the percentage of each cohort that purchases in each month, from month 0 to `max_month`."""
    return (
        _with_age_and_size(_aggregate_cohort_months(sales))
        .filter(F.col("month_n") <= max_month)
        .select(
            "cohort_month",
            "cohort_size",
            "month_n",
            "active_customers",
            money.percent("active_customers", "cohort_size").alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_n")
    )


def cohort_lifetime_value(sales: DataFrame) -> DataFrame:
    """Compute cumulative revenue per customer by cohort and month, including months without purchases."""
    return (
        _with_age_and_size(
            fill_missing_months(_aggregate_cohort_months(sales), "period", ["cohort"])
        )
        .withColumn(
            "cumulative_revenue",
            F.sum("revenue").over(Window.partitionBy("cohort").orderBy("period")),
        )
        .selectExpr(
            "cohort_month",
            "month_n",
            "cohort_size",
            "revenue",
            "cumulative_revenue",
            "double(cumulative_revenue) / cohort_size AS value_per_customer",
        )
    )


def _aggregate_cohort_months(sales: DataFrame) -> DataFrame:
    return (
        customer_monthly_revenue(sales)
        .withColumn("cohort", F.min("period").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "period")
        .agg(
            F.count("*").alias("active_customers"),
            money.total_or_zero("revenue").alias("revenue"),
        )
    )


def _with_age_and_size(cohort_months: DataFrame) -> DataFrame:
    """Add the cohort's label, age in months and size.

    All members are active in a cohort's first month, so that month's active count is the cohort size.
    """
    return cohort_months.withColumns(
        {
            "cohort_month": periods.month_label("cohort"),
            "month_n": periods.months_apart("period", "cohort"),
            "cohort_size": F.first("active_customers").over(
                Window.partitionBy("cohort").orderBy("period")
            ),
        }
    )
