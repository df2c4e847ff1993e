"""Credit control checks of customer purchases against credit limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions import money
from tallymart.operators.grouping import first_per_group, union_all, drop_null_rows
from tallymart.operators.joins import with_value_as_of


def credit_limit_breaches(
    sales: DataFrame, customers: DataFrame, updates: DataFrame, term_days: int = 30
) -> DataFrame:
    """Find customers whose rolling `term_days` purchase total ever exceeded the credit limit in effect.

    Customers are checked on each purchase day. The limit comes from the latest non-delete update as of the end of
    that day, falling back to the customer dimension. A null limit is treated as 0; days with neither record are skipped.
    """
    if term_days < 1:
        raise ValueError(f"term_days must be at least 1, not {term_days}")
    changes = updates.filter("NOT is_deleted").withColumn(
        "day", F.to_date("changed_at")
    )
    changes = first_per_group(
        changes, ["customer_id", "day"], [F.desc("changed_at"), F.desc("update_id")]
    )
    limits = union_all([changes, customers]).selectExpr(
        "customer_id", "day", "coalesce(credit_limit, 0) AS limit"
    )

    # Pre-aggregate by customer and day so the date range bounds the window partition size, even for skewed accounts.
    daily_purchases = (
        drop_null_rows(sales, "customer_id", "invoice_date")
        .groupBy("customer_id", F.col("invoice_date").alias("day"))
        .agg(money.total_or_zero("line_total").alias("bought"))
    )
    term_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - term_days, 0)
    )
    return (
        with_value_as_of(daily_purchases, limits, "customer_id", "day", "limit")
        .withColumn("excess", F.sum("bought").over(term_window) - F.col("limit"))
        .filter("excess IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("checked_days"),
            F.expr("count_if(excess > 0)").alias("breach_days"),
            F.expr("min(day) FILTER (WHERE excess > 0)").alias("first_breach"),
            F.expr("max(day) FILTER (WHERE excess > 0)").alias("last_breach"),
            F.max("excess").cast(money.MONEY).alias("peak_excess"),
            F.expr("min_by(day, struct(-excess, day))").alias("peak_date"),
        )
        .filter("breach_days > 0")
    )
