"""Customer churn, purchase recency and purchase frequency."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions import labels, money, periods
from tallymart.operators.grouping import drop_null_rows
from tallymart.plans import totals

NEW_CUSTOMER_STATUS = "New"


def churn_buckets(sales: DataFrame, as_of: date = periods.REPORTING_DATE) -> DataFrame:
    """Aggregate customers and revenue by churn status on `as_of`. Null customer IDs count as one customer."""
    return (
        totals.by_customer(sales)
        .select(
            periods.days_before(as_of, "last_day").alias("idle"),
            F.col("revenue").alias("spend"),
        )
        .groupBy(labels.churn_status(F.col("idle")).alias("status"))
        .agg(
            F.count("*").alias("customer_count"),
            money.average("sum(spend)", "count(spend)").alias("avg_revenue"),
            money.total("spend").alias("total_revenue_at_risk"),
            F.min("idle").alias("least_idle"),
        )
        .orderBy(F.asc_nulls_last("least_idle"))
        .drop("least_idle")
    )


def churn_status_migration(sales: DataFrame) -> DataFrame:
    """Count customers by churn status transition between consecutive month ends.

    An interval runs from a customer's last purchase in a month until their next active month. Identical intervals
    are aggregated before being exploded into months, which avoids generating a row per customer and month end.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    entry_status = F.when(F.isnull("earlier_purchase"), NEW_CUSTOMER_STATUS).otherwise(
        _churn_status_before_month("period", "earlier_purchase")
    )
    intervals = (
        drop_null_rows(sales, "customer_id", "invoice_date")
        .groupBy("customer_id", periods.month_start().alias("period"))
        .agg(F.max("invoice_date").alias("purchase"))
        .withColumns(
            {
                "earlier_purchase": F.lag("purchase").over(customer_window),
                "next": F.lead("period").over(customer_window),
            }
        )
        .groupBy("period", "purchase", "next", entry_status.alias("entered_as"))
        .count()
    )
    from_status = F.when(F.expr("month = period"), F.col("entered_as")).otherwise(
        _churn_status_before_month("month", "purchase")
    )
    return (
        intervals.withColumn(
            "until",
            F.coalesce(
                F.add_months("next", -1), F.max("period").over(Window.partitionBy())
            ),
        )
        .withColumn(
            "month", F.expr("explode(sequence(period, until, INTERVAL 1 MONTH))")
        )
        .groupBy(
            F.last_day("month").alias("month_end"),
            from_status.alias("from_status"),
            labels.churn_status(F.datediff(F.last_day("month"), "purchase")).alias(
                "to_status"
            ),
        )
        .agg(F.sum("count").alias("customers"))
    )


def _churn_status_before_month(month_start: str, last_purchase: str) -> Column:
    return labels.churn_status(F.datediff(month_start, last_purchase) - 1)


def rolling_active_customers(
    sales: DataFrame, lookback_days: Sequence[int] = (1, 30, 90, 365)
) -> DataFrame:
    """Compute exact daily active customer counts for each rolling window length in `lookback_days`.

    A purchase keeps its customer active until it leaves the window or the next purchase occurs. The counts are
    running sums of these start and end events, so the cost does not depend on the window length.
    """
    purchase_counts = _compute_purchase_gaps(sales).groupBy("day", "gap").count()
    daily_deltas = (
        purchase_counts.withColumn("span", F.explode(F.lit(list(lookback_days))))
        .selectExpr(
            "span",
            "day AS purchase_day",
            "stack(2, day, count, date_add(day, least(gap, span)), -count) AS (day, change)",
        )
        .groupBy("day")
        .agg(
            F.max("purchase_day").alias("purchase_day"),
            *[
                F.expr(f"sum(IF(span = {days}, change, 0))").alias(f"active_{days}d")
                for days in lookback_days
            ],
        )
    )
    count_columns = [f"active_{days}d" for days in lookback_days]
    day_window = Window.orderBy("day")
    end_day = F.least(
        F.date_sub(F.lead("day").over(day_window), 1),
        F.max("purchase_day").over(Window.partitionBy()),
    )
    return (
        daily_deltas.withColumns(
            {
                "until": end_day,
                **{name: F.sum(name).over(day_window) for name in count_columns},
            }
        )
        .filter("day <= until")
        .select(F.explode(F.sequence("day", "until")).alias("day"), *count_columns)
    )


def repurchase_intervals(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize days between purchases by country and segment, for calibrating churn thresholds."""
    group_keys = ["country_code", "segment"]
    is_first = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy("day")) == 1
    )
    histogram = (
        _compute_purchase_gaps(sales)
        .withColumn("is_first", is_first)
        .filter("gap IS NOT NULL")
        .join(customers, "customer_id")
        .groupBy(*group_keys, "gap")
        .agg(F.count("*").alias("count"), F.count_if("is_first").alias("customers"))
    )
    group_window = Window.partitionBy(group_keys)
    return (
        histogram.withColumn(
            "reached", F.sum("count").over(group_window.orderBy("gap"))
        )
        .withColumn("total", F.sum("count").over(group_window))
        .groupBy(group_keys)
        .agg(
            F.sum("customers").alias("repeat_customers"),
            F.sum("count").alias("gaps"),
            F.expr("sum(gap * count) / sum(count)").alias("mean_days"),
            F.expr("min(gap) FILTER (WHERE reached >= 0.5 * total)").alias(
                "median_days"
            ),
            F.expr("min(gap) FILTER (WHERE reached >= 0.9 * total)").alias("p90_days"),
            F.max("gap").alias("max_days"),
        )
    )


def _compute_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Return one row per customer and purchase `day`, with the `gap` in days to the next purchase, if any."""
    purchases = drop_null_rows(sales, "customer_id", "invoice_date").selectExpr(
        "customer_id", "invoice_date AS day"
    )
    next_day = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return purchases.distinct().withColumn("gap", F.datediff(next_day, "day"))
