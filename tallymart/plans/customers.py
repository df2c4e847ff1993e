"""Customer lifetime value and month-over-month revenue changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions import money, periods
from tallymart.operators.grouping import (
    fill_missing_months,
    first_per_group,
    union_all,
    drop_null_rows,
)
from tallymart.operators.joins import with_value_as_of
from tallymart.plans import totals


def customer_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return `revenue` by `customer_id` and month (`period`), for months with purchases.

    Each customer has at most one row per month regardless of line count, so per-customer windows stay small.
    """
    return (
        totals.by_customer_and_month(sales)
        .filter("customer_id IS NOT NULL AND is_dated")
        .drop("is_dated")
    )


def clv_by_segment(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute average customer lifetime revenue, order count, line value, profit and lifespan by segment."""
    lifetime_metrics = totals.customer_metrics(sales).withColumn(
        "lifespan", F.datediff("last_day", "first_day")
    )
    # Scale by one million before dividing to keep 12 decimal places in each customer's mean. The segment mean
    # rounds off the last three, so repeating decimals that sum to an exact half cent still round up.
    scaled_line_avg = "try_divide(revenue * 1000000, valued_lines)"
    return (
        lifetime_metrics.join(customers, "customer_id")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customer_count"),
            money.average("sum(revenue)", "count(revenue)").alias("avg_clv"),
            money.ratio("sum(orders)", "count(*)", 1).alias("avg_orders"),
            money.average(f"round(avg({scaled_line_avg}), 3)", "1000000").alias(
                "avg_order_value"
            ),
            money.average("sum(profit)", "count(profit)").alias(
                "avg_profit_per_customer"
            ),
            money.ratio("sum(lifespan)", "count(lifespan)", 0).alias(
                "avg_lifespan_days"
            ),
        )
        .orderBy(F.desc("avg_clv"), "segment")
    )


def next_month_revenue(sales: DataFrame) -> DataFrame:
    """Return each customer's monthly revenue alongside that of their previous and next active months."""
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    monthly_revenue = customer_monthly_revenue(sales).withColumn(
        "month", periods.month_label("period")
    )
    return monthly_revenue.select(
        "customer_id",
        "month",
        "revenue",
        F.lag("month").over(customer_window).alias("prev_month"),
        F.lag("revenue").over(customer_window).alias("prev_revenue"),
        F.lead("month").over(customer_window).alias("next_month"),
        F.lead("revenue").over(customer_window).alias("next_revenue"),
    )


def customer_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Break down month-over-month change into new, returned, expansion, contraction and lost customer revenue."""
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    monthly_changes = (
        customer_monthly_revenue(sales)
        .fillna(0, "revenue")
        .withColumns(
            {
                "last_period": F.lag("period").over(customer_window),
                "before": F.lag("revenue").over(customer_window),
            }
        )
        .withColumn("pause", periods.months_apart("period", "last_period") - 1)
        .groupBy("period")
        .agg(
            money.total_or_zero("revenue", where="pause IS NULL").alias("new_revenue"),
            money.total_or_zero("revenue", where="pause > 0").alias("returned_revenue"),
            money.total_or_zero(
                "greatest(revenue - before, 0)", where="pause = 0"
            ).alias("expansion"),
            money.total_or_zero("least(revenue - before, 0)", where="pause = 0").alias(
                "contraction"
            ),
            money.total_or_zero("before", where="pause = 0").alias("retained"),
            money.total_or_zero("revenue").alias("closing"),
        )
    )
    return (
        fill_missing_months(monthly_changes, "period")
        .withColumn(
            "opening", F.lag("closing", default=0).over(Window.orderBy("period"))
        )
        .select(
            periods.month_label("period").alias("month"),
            "opening",
            "new_revenue",
            "returned_revenue",
            "expansion",
            "contraction",
            F.expr("retained - opening").alias("lost_revenue"),
            "closing",
        )
    )


def segment_revenue_as_sold(
    sales: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by each customer's segment as of the end of the invoice date."""
    changes = updates.filter("NOT is_deleted").withColumn(
        "day", F.to_date("changed_at")
    )
    latest_per_day = first_per_group(
        changes, ["customer_id", "day"], [F.desc("changed_at"), F.desc("update_id")]
    )
    segment_history = union_all([customers, latest_per_day])
    daily_purchases = (
        drop_null_rows(sales, "invoice_date")
        .groupBy("customer_id", F.col("invoice_date").alias("day"))
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("revenue"))
    )
    return (
        with_value_as_of(
            daily_purchases, segment_history, "customer_id", "day", "segment"
        )
        .groupBy(periods.month_start("day").alias("month"), "segment")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("customer_id").alias("customers"),
            money.total("revenue").alias("revenue"),
        )
        .withColumn("month", periods.month_label("month"))
    )
