"""Revenue over time: growth, running totals, moving averages, order values and currency conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions import money, periods
from tallymart.operators.grouping import merge_summaries, summarize, drop_null_rows
from tallymart.operators.joins import lookup
from tallymart.operators.ordering import RangePartitionedWindow
from tallymart.plans import totals
from tallymart.sources.schemas import HOME_CURRENCY


def monthly_revenue_yoy(
    sales: DataFrame, lag: int = 12, by_calendar: bool = False
) -> DataFrame:
    """Return monthly revenue, cost, profit, orders and customers, with year-over-year growth.

    The comparison offset is `lag` rows, so a month without sales shifts it. With `by_calendar`, the offset is
    `lag` calendar months instead.
    """
    monthly_totals = totals.monthly_metrics(sales)
    if by_calendar:
        lag_window = Window.orderBy(
            F.year("period") * 12 + F.month("period")
        ).rangeBetween(-lag, -lag)
        prior_revenue = F.when(
            F.col("period").isNotNull(), F.max("revenue").over(lag_window)
        )
    else:
        prior_revenue = F.lag("revenue", lag).over(Window.orderBy("period"))
    return (
        monthly_totals.withColumns(
            {
                "gross_profit": F.expr("revenue - cost"),
                "prev_year_revenue": prior_revenue,
            }
        )
        .orderBy("period")
        .select(
            periods.year_label("period").alias("year"),
            F.month("period").alias("month"),
            "revenue",
            "cost",
            "gross_profit",
            F.col("orders").alias("order_count"),
            F.col("customers").alias("active_customers"),
            money.percent("gross_profit", "revenue").alias("margin_pct"),
            "prev_year_revenue",
            money.growth_percent("revenue", "prev_year_revenue").alias(
                "yoy_growth_pct"
            ),
        )
    )


def quarterly_revenue_ytd(sales: DataFrame) -> DataFrame:
    """Return quarterly revenue, profit and customers, with year-to-date revenue."""
    quarter = periods.quarter_start("period").alias("period")
    amounts = (
        totals.by_month(sales)
        .groupBy(quarter)
        .agg(
            money.total("revenue").alias("revenue"),
            (money.total("revenue") - money.total("cost")).alias("gross_profit"),
        )
    )
    customers = totals.by_customer_and_month(sales).groupBy(quarter)
    metrics = merge_summaries(
        [amounts, customers.agg(F.count_distinct("customer_id").alias("customers"))],
        ["period"],
    )
    return metrics.select(
        periods.year_label("period").alias("year"),
        F.concat(F.lit("Q"), F.quarter("period")).alias("quarter"),
        "revenue",
        "gross_profit",
        "customers",
        F.sum("revenue")
        .over(Window.partitionBy(F.year("period")).orderBy("period"))
        .alias("ytd_revenue"),
        money.percent("gross_profit", "revenue").alias("margin_pct"),
    ).orderBy("year", "quarter")


def category_moving_avg(
    sales: DataFrame, products: DataFrame, months: int = 3
) -> DataFrame:
    """Return each category's monthly revenue and its moving average over the last `months` months with sales."""
    monthly = (
        lookup(sales, products, "product_id")
        .groupBy(periods.month_start().alias("period"), "category")
        .agg(money.total("line_total").alias("revenue"))
    )
    window = (
        Window.partitionBy("category")
        .orderBy("period")
        .rowsBetween(1 - months, Window.currentRow)
    )
    return (
        monthly.withColumns(
            {
                "summed": F.sum("revenue").over(window),
                "known": F.count("revenue").over(window),
            }
        )
        .orderBy("category", "period")
        .select(
            periods.month_label("period").alias("month"),
            "category",
            "revenue",
            money.average("summed", "known").alias(f"moving_avg_{months}m"),
        )
    )


def fiscal_period_revenue(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return orders, revenue, profit and fiscal year-to-date revenue for every fiscal quarter in the calendar."""
    period_cols = ["fiscal_year", "fiscal_quarter"]
    quarterly_totals = summarize(
        lookup(sales, calendar, "date_key"),
        period_cols,
        {
            "revenue": money.total("line_total"),
            "gross_profit": money.total(money.LINE_PROFIT),
        },
        distinct={"orders": "invoice_id"},
    )
    ytd_revenue = F.sum("revenue").over(
        Window.partitionBy("fiscal_year").orderBy("fiscal_quarter")
    )
    all_quarters = (
        calendar.select(period_cols)
        .distinct()
        .join(quarterly_totals, period_cols, "left")
        .fillna(0)
    )
    return all_quarters.select(
        *period_cols,
        "orders",
        "revenue",
        "gross_profit",
        ytd_revenue.alias("ytd_revenue"),
    )


def revenue_percentiles(
    sales: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return exact, linearly interpolated percentiles of order value per month.

    Spark's built-in `percentile` collects a month's values in a single task. To avoid that, count orders per value
    and derive each percentile from the cumulative count.
    """
    value_counts = (
        drop_null_rows(sales, "invoice_id", "invoice_date", "line_total")
        .groupBy(periods.month_start().alias("period"), "invoice_id")
        .agg(F.sum("line_total").alias("value"))
        .groupBy("period", "value")
        .count()
    )
    value_window = RangePartitionedWindow(["period"], ["value"])
    cumulative_counts = value_window.with_totals(
        value_window.split(value_counts), F.col("count")
    )
    return cumulative_counts.groupBy(periods.month_label("period").alias("month")).agg(
        F.sum("count").alias("orders"),
        *[
            _interpolate_percentile(percent).alias(f"p{percent}")
            for percent in percents
        ],
    )


def _interpolate_percentile(percent: int) -> Column:
    index_x100 = f"(group_total - 1) * {percent}"
    lower = F.expr(f"min(value) FILTER (WHERE running_total > {index_x100} div 100)")
    upper = F.expr(
        f"min(value) FILTER (WHERE running_total > ({index_x100} + 99) div 100)"
    )
    return (
        lower
        + (upper - lower)
        * F.expr(f"CAST(max({index_x100} % 100) * 0.01 AS decimal(2,2))")
    ).cast("double")


def revenue_in_eur(sales: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return monthly revenue per currency and its euro equivalent at the latest rate as of each invoice date.

    Each line is converted and rounded individually. Lines without a rate are counted but excluded from the
    euro total.
    """
    rates = drop_null_rows(fx_rates, "eur_rate").distinct()
    max_rate_date = rates.agg(F.max("rate_date")).first()[0]
    max_rate_date_col = F.lit(max_rate_date).cast("date")
    lines = sales.withColumns(
        {
            "currency": F.coalesce(F.upper("currency"), F.lit(HOME_CURRENCY)),
            "day": F.when(
                F.col("invoice_date").isNotNull(),
                F.least("invoice_date", max_rate_date_col),
            ),
        }
    )
    return (
        lookup(
            lines,
            _forward_fill_rates(rates, max_rate_date_col),
            ["currency", "day"],
            "left",
        )
        .withColumn(
            "eur_rate",
            F.when(F.col("currency") == HOME_CURRENCY, 1).otherwise(F.col("eur_rate")),
        )
        .groupBy(periods.month_start().alias("month"), "currency")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("eur_rate")).alias("lines_without_rate"),
            money.total("line_total").alias("revenue"),
            money.total("round(line_total * eur_rate, 2)").alias("revenue_eur"),
        )
        .withColumn("month", periods.month_label("month"))
    )


def _forward_fill_rates(rates: DataFrame, end_date: Column) -> DataFrame:
    """Forward-fill daily rates through `end_date`, turning the as-of lookup into an equi-join."""
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    intervals = rates.withColumn(
        "until", F.coalesce(F.date_sub(next_rate_date, 1), end_date)
    )
    return intervals.select(
        "currency", F.explode(F.sequence("rate_date", "until")).alias("day"), "eur_rate"
    )
