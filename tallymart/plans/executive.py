"""Executive dashboard: KPIs, monthly trends, revenue anomalies, orders and discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions import labels, money, periods
from tallymart.operators.dealing import SkewPartitioner
from tallymart.operators.grouping import merge_summaries
from tallymart.plans import totals
from tallymart.sources.schemas import HOME_CURRENCY

# Round z-scores to this many decimals so floating-point error cannot push an exact 2 above a threshold of 2.
_Z_DECIMALS = 12


def executive_kpis(sales: DataFrame) -> DataFrame:
    """Return the seven headline KPIs, one per row, with their units."""
    summaries = [
        totals.by_product(sales).agg(
            money.total("revenue").alias("revenue"),
            money.total("profit").alias("profit"),
            F.count("product_id").alias("products"),
        ),
        totals.by_customer(sales).agg(F.count("customer_id").alias("customers")),
        sales.agg(F.count_distinct("invoice_id").alias("orders")),
    ]
    kpis = [
        ("Total Revenue", F.col("revenue"), HOME_CURRENCY),
        ("Gross Profit", F.col("profit"), HOME_CURRENCY),
        ("Gross Margin %", money.percent("profit", "revenue"), "%"),
        ("Total Orders", F.col("orders"), "count"),
        ("Active Customers", F.col("customers"), "count"),
        ("Avg Order Value", money.average("revenue", "orders"), HOME_CURRENCY),
        ("Products Sold", F.col("products"), "count"),
    ]
    rows = [
        F.struct(F.lit(kpi), value.cast("double").alias("value"), F.lit(unit))
        for kpi, value, unit in kpis
    ]
    return merge_summaries(summaries, []).select(
        F.inline(F.array(*rows)).alias("kpi", "value", "unit")
    )


def month_over_month(sales: DataFrame) -> DataFrame:
    """Compute monthly sales metrics and revenue growth relative to the previous month with sales."""
    return (
        totals.monthly_metrics(sales)
        .withColumn(
            "prev_month_revenue", F.lag("revenue").over(Window.orderBy("period"))
        )
        .orderBy("period")
        .select(
            periods.month_label("period").alias("month"),
            "revenue",
            "profit",
            "orders",
            "customers",
            money.average("revenue", "orders").alias("aov"),
            "prev_month_revenue",
            money.growth_percent("revenue", "prev_month_revenue").alias(
                "mom_growth_pct"
            ),
        )
    )


def revenue_anomalies(
    sales: DataFrame, warn_z: float = 1.5, alert_z: float = 2.0, limit: int = 20
) -> DataFrame:
    """Return the top `limit` daily revenue outliers whose absolute z-score exceeds `warn_z`."""
    daily_revenue = sales.groupBy(F.col("invoice_date").alias("day")).agg(
        money.total("line_total").alias("revenue")
    )
    global_window = Window.partitionBy()
    # The deviation from the mean is scaled by the number of days to keep it an exact decimal.
    scaled_stddev = F.sqrt(F.avg(F.pow("distance", 2)).over(global_window))
    return (
        daily_revenue.filter("revenue IS NOT NULL")
        .withColumns(
            {
                "total": F.sum("revenue").over(global_window),
                "days": F.count("*").over(global_window),
            }
        )
        .withColumn("distance", F.expr("revenue * days - total"))
        .withColumn("z", F.round(F.try_divide("distance", scaled_stddev), _Z_DECIMALS))
        .filter(F.abs("z") > warn_z)
        .orderBy(F.abs("distance").desc(), "day")
        .limit(limit)
        .select(
            "day",
            "revenue",
            money.average("total", "days").alias("avg_daily"),
            F.round("z", 2).alias("z_score"),
            F.when(F.abs("z") > alert_z, "ANOMALY")
            .otherwise("WARNING")
            .alias("status"),
        )
    )


def order_velocity(sales: DataFrame) -> DataFrame:
    """Compute monthly order count, average order value and average distinct products per order.

    The averages define an order by month, invoice and customer. An invoice spanning several customers or months
    counts as multiple orders in the averages, but only once per month in `total_orders`.
    """

    def aggregate_invoices(lines: DataFrame) -> DataFrame:
        return (
            lines.groupBy("period", "invoice_id", "customer_id")
            .agg(
                F.max("is_valued").alias("is_valued"),
                F.count_distinct("product_id").alias("items"),
            )
            .groupBy("period", "invoice_id")
            .agg(
                F.count("*").alias("all_orders"),
                F.count_if("is_valued").alias("valued_orders"),
                F.sum("items").alias("items"),
            )
        )

    flagged_sales = sales.withColumns(
        {"period": periods.month_start(), "is_valued": F.isnotnull("line_total")}
    )
    count_aggs = [
        F.sum(name).alias(name) for name in ("all_orders", "valued_orders", "items")
    ]
    invoices = SkewPartitioner.of(sales, "invoice_id").aggregate(
        flagged_sales, aggregate_invoices
    )
    monthly_orders = invoices.groupBy("period").agg(
        F.count("invoice_id").alias("orders"), *count_aggs
    )
    monthly_buyers = (
        totals.by_customer_and_month(sales)
        .groupBy("period")
        .agg(
            money.total("revenue").alias("total_revenue"),
            F.count("customer_id").alias("unique_buyers"),
        )
    )
    return (
        merge_summaries([monthly_orders, monthly_buyers], ["period"])
        .orderBy("period")
        .select(
            periods.month_label("period").alias("month"),
            F.col("orders").alias("total_orders"),
            money.average("total_revenue", "valued_orders").alias("avg_order_value"),
            money.ratio("items", "all_orders", 1).alias("avg_items_per_order"),
            "unique_buyers",
            "total_revenue",
        )
    )


def discount_impact(sales: DataFrame) -> DataFrame:
    """Aggregate line count, revenue, profit and discount amount by discount band."""
    return (
        sales.groupBy(
            labels.discount_band(F.col("discount_pct")).alias("discount_band")
        )
        .agg(
            F.count("*").alias("line_items"),
            money.total("line_total").alias("revenue"),
            money.total(money.LINE_PROFIT).alias("gross_profit"),
            F.expr("sum(quantity * unit_price * discount_pct)").alias("cents_given"),
            F.min("discount_pct").alias("smallest"),
        )
        .orderBy("smallest")
        .select(
            "discount_band",
            "line_items",
            "revenue",
            "gross_profit",
            money.percent("gross_profit", "revenue").alias("margin_pct"),
            F.expr("round(cents_given) * 0.01")
            .cast(money.MONEY)
            .alias("discount_amount_given"),
        )
    )
