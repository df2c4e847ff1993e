"""Product and category performance: ABC classification, top products, growth and price-volume analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions import labels, money, periods
from tallymart.operators.dealing import GROUPING_COLUMN, SkewPartitioner
from tallymart.operators.grouping import merge_summaries, top_per_group, drop_null_rows
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import materialize
from tallymart.operators.ordering import RangePartitionedWindow
from tallymart.plans import totals

UNSOLD_CLASS = "none"


def abc_classification(
    sales: DataFrame, products: DataFrame, limits: tuple[int, int] = labels.ABC_LIMITS
) -> DataFrame:
    """Classify each sold product as A, B or C by cumulative revenue share, in descending revenue order."""
    orders = totals.orders_by_product(sales).withColumnRenamed("orders", "order_count")
    product_totals = merge_summaries([totals.by_product(sales), orders], ["product_id"])
    enriched = product_totals.join(
        products.select("product_id", "product_name", "category"), "product_id"
    )
    return (
        _with_abc_class(materialize(enriched), [], limits)
        .select(
            "product_id",
            "product_name",
            "category",
            "revenue",
            F.col("profit").alias("margin"),
            money.percent("profit", "revenue").alias("margin_pct"),
            F.col("units").alias("total_units"),
            "order_count",
            money.percent("running_total", "group_total").alias("cumulative_pct"),
            "abc_class",
        )
        .orderBy(F.desc("revenue"), "product_id")
    )


def abc_class_migration(
    sales: DataFrame, products: DataFrame, limits: tuple[int, int] = labels.ABC_LIMITS
) -> DataFrame:
    """Return the product count and revenue for each quarter-over-quarter ABC class transition."""
    quarterly_revenue = (
        drop_null_rows(sales, "invoice_date")
        .groupBy("product_id", periods.quarter_start().alias("period"))
        .agg(money.total_or_zero("line_total").alias("revenue"))
    )
    quarterly_revenue = materialize(
        lookup(quarterly_revenue, products.select("product_id"), "product_id")
    )
    min_period, max_period = quarterly_revenue.agg(
        F.min("period"), F.max("period")
    ).first()
    # Emit each product's class twice: as this quarter's to_class and as the next quarter's from_class.
    transitions = (
        _with_abc_class(quarterly_revenue, ["period"], limits)
        .selectExpr(
            "product_id",
            "stack(2, period, NULL, abc_class, revenue, add_months(period, 3), abc_class, NULL, NULL)"
            " AS (period, from_class, to_class, revenue)",
        )
        .filter(
            (F.col("period") > F.lit(min_period))
            & (F.col("period") <= F.lit(max_period))
        )
    )
    return (
        merge_summaries([transitions], ["product_id", "period"])
        .fillna(UNSOLD_CLASS, ["from_class", "to_class"])
        .groupBy(
            F.year("period").alias("year"),
            F.quarter("period").alias("quarter"),
            "from_class",
            "to_class",
        )
        .agg(
            F.count("*").alias("products"),
            money.total_or_zero("revenue").alias("revenue"),
        )
    )


def _with_abc_class(
    product_revenue: DataFrame, group_cols: Sequence[str], limits: tuple[int, int]
) -> DataFrame:
    """Classify products within each group. Equal revenues are aggregated first, so ties share a running total."""
    revenue_levels = (
        product_revenue.groupBy(*group_cols, "revenue")
        .agg(money.total_or_zero("revenue").alias("level_revenue"))
        .withColumns({"unknown": F.isnull("revenue"), "falling": -F.col("revenue")})
    )
    revenue_desc_window = RangePartitionedWindow(group_cols, ["unknown", "falling"])
    classes = revenue_desc_window.with_totals(
        revenue_desc_window.split(revenue_levels), F.col("level_revenue")
    ).select(
        *group_cols,
        "revenue",
        "running_total",
        "group_total",
        labels.abc_class(F.col("running_total"), F.col("group_total"), limits).alias(
            "abc_class"
        ),
    )
    return lookup(product_revenue, classes, [*group_cols, "revenue"], match_nulls=True)


def category_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue, margin, units, order value and rank per category. An invoice counts in each of its categories."""
    category_totals = (
        _aggregate_by_product(sales, products)
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            money.total("revenue").alias("revenue"),
            money.total("profit").alias("gross_profit"),
            F.sum("units").alias("units_sold"),
        )
    )
    lines = lookup(sales, products, "product_id")
    orders = (
        SkewPartitioner.of(sales, "invoice_id")
        .count_keys(lines, [["category"]], "orders")
        .drop(GROUPING_COLUMN)
    )
    return (
        merge_summaries([category_totals, orders], ["category"])
        .select(
            "category",
            "products",
            "revenue",
            "gross_profit",
            money.percent("gross_profit", "revenue").alias("margin_pct"),
            "units_sold",
            money.average("revenue", "orders").alias("avg_order_value"),
            F.rank().over(Window.orderBy(F.desc("revenue"))).alias("revenue_rank"),
        )
        .orderBy("revenue_rank", "category")
    )


def top_products_per_category(
    sales: DataFrame, products: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` products by revenue per category, combining products with the same name."""
    totals_by_name = (
        _aggregate_by_product(sales, products)
        .groupBy("category", "product_name")
        .agg(money.total("revenue").alias("revenue"), F.sum("units").alias("units"))
    )
    top_products = top_per_group(
        totals_by_name, ["category"], [F.desc("revenue"), "product_name"], count
    )
    return top_products.orderBy("category", "rank").drop("rank")


def product_yoy_growth(sales: DataFrame) -> DataFrame:
    """Return monthly revenue per product, with year-over-year growth by calendar month and year-to-date revenue."""
    prior_year_window = (
        Window.partitionBy("product_id")
        .orderBy(F.expr("year * 12 + month"))
        .rangeBetween(-12, -12)
    )
    return (
        drop_null_rows(sales, "product_id", "invoice_date")
        .groupBy(
            "product_id",
            F.year("invoice_date").alias("year"),
            F.month("invoice_date").alias("month"),
        )
        .agg(money.total("line_total").alias("revenue"))
        .withColumn("prev_year_revenue", F.max("revenue").over(prior_year_window))
        .withColumn(
            "yoy_growth_pct", money.growth_percent("revenue", "prev_year_revenue")
        )
        .withColumn(
            "ytd_revenue",
            F.sum("revenue").over(
                Window.partitionBy("product_id", "year").orderBy("month")
            ),
        )
    )


def price_volume_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year change in quarterly revenue into price, volume and range effects.

    Price and volume effects come from products with positive units in both quarters. The residual
    is attributed to changes in the product range.
    """
    quarter_index = F.expr("year * 4 + quarter")
    product_yoy_window = (
        Window.partitionBy("product_id").orderBy(quarter_index).rangeBetween(-4, -4)
    )
    category_yoy_window = (
        Window.partitionBy("category").orderBy(quarter_index).rangeBetween(-4, -4)
    )
    is_comparable = "units > 0 AND old_units > 0"

    def sum_effect(numerator_sql: str) -> Column:
        total_effect = F.expr(
            f"sum(IF({is_comparable}, double({numerator_sql}) / old_units, 0))"
        )
        return money.snap_to_zero(total_effect, 1e-6)

    return (
        drop_null_rows(sales, "invoice_date", "quantity", "line_total")
        .groupBy(
            "product_id",
            F.year("invoice_date").alias("year"),
            F.quarter("invoice_date").alias("quarter"),
        )
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("amount"))
        .withColumn("old_units", F.max("units").over(product_yoy_window))
        .withColumn("old_amount", F.max("amount").over(product_yoy_window))
        .join(products, "product_id")
        .groupBy("year", "quarter", "category")
        .agg(
            money.total("amount").alias("revenue"),
            sum_effect("amount * old_units - old_amount * units").alias("price_effect"),
            sum_effect("(units - old_units) * old_amount").alias("volume_effect"),
            money.total_or_zero("amount - old_amount", where=is_comparable).alias(
                "explained"
            ),
        )
        .withColumn("prior_revenue", F.max("revenue").over(category_yoy_window))
        .filter("prior_revenue IS NOT NULL")
        .selectExpr(
            "year",
            "quarter",
            "category",
            "prior_revenue",
            "revenue",
            "price_effect",
            "volume_effect",
            "revenue - prior_revenue - explained AS range_effect",
        )
    )


def _aggregate_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join sales totals to the product dimension, aggregating first to avoid skew from hot keys."""
    return totals.by_product(sales).join(products, "product_id")
