"""Revenue with subtotals. Sums roll up from pre-aggregated data; only distinct counts need line-level data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions import money
from tallymart.operators.dealing import GROUPING_COLUMN, SkewPartitioner
from tallymart.operators.grouping import merge_summaries, union_all
from tallymart.operators.joins import lookup
from tallymart.plans import totals


def revenue_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up line count, orders, revenue and profit along the product hierarchy.

    `depth` is 3 for a product, 2 for a subcategory, 1 for a category and 0 for the grand total.
    """
    hierarchy = ["category", "subcategory", "product_id"]
    product_dim = products.select(hierarchy)
    product_totals = sales.groupBy("product_id").agg(
        F.count("*").alias("lines"),
        F.sum("line_total").alias("revenue"),
        money.total(money.LINE_PROFIT).alias("profit"),
    )
    rollup_totals = (
        product_totals.join(product_dim, "product_id", "left")
        .rollup(*hierarchy)
        .agg(
            (3 - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("lines").alias("line_count"),
            money.total("revenue").alias("revenue"),
            money.total("profit").alias("gross_profit"),
        )
    )
    # Count orders per product before joining the product attributes.
    product_orders = totals.orders_by_product(sales).join(
        product_dim, "product_id", "left"
    )
    subtotal_orders = (
        SkewPartitioner.of(sales, "invoice_id")
        .count_keys(
            lookup(sales, product_dim, "product_id", "left"),
            [hierarchy[:depth] for depth in range(3)],
            "orders",
        )
        .withColumnRenamed(GROUPING_COLUMN, "depth")
    )
    default_grand_total = sales.sparkSession.sql(
        "SELECT 0 AS depth, 0L AS line_count, 0L AS orders"
    )
    summaries = [
        default_grand_total,
        subtotal_orders,
        product_orders.withColumn("depth", F.lit(3)),
        rollup_totals,
    ]
    return merge_summaries(summaries, ["depth", *hierarchy])


def revenue_cube(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return revenue, orders and customers by category and country, with subtotals for each and a grand total.

    `all_categories` and `all_countries` distinguish subtotal rows from null dimension values.
    """
    dimensions = ["category", "country_code"]
    grouping_sets = [dimensions, dimensions[:1], dimensions[1:], []]
    flags = {
        "all_categories": F.col(GROUPING_COLUMN).isin(2, 3),
        "all_countries": F.col(GROUPING_COLUMN).isin(1, 3),
    }
    lines = lookup(sales, products, "product_id", "left")
    invoice_partitioner = SkewPartitioner.of(sales, "invoice_id")
    orders = invoice_partitioner.count_keys(
        lookup(lines, customers, "customer_id", "left"), grouping_sets, "orders"
    )
    # Aggregating to one row per customer and category leaves no hot customer keys.
    customer_revenue = lines.groupBy("customer_id", "category").agg(
        F.sum("line_total").alias("revenue")
    )
    customer_summary = SkewPartitioner(
        "customer_id", invoice_partitioner.tasks
    ).count_keys(
        lookup(customer_revenue, customers, "customer_id", "left"),
        grouping_sets,
        "customers",
        ["revenue"],
    )
    metrics = (
        union_all([customer_summary, orders]).withColumns(flags).drop(GROUPING_COLUMN)
    )
    default_grand_total = sales.sparkSession.sql(
        "SELECT true AS all_categories, true AS all_countries, 0L AS orders, 0L AS customers"
    )
    key_cols = ["all_categories", "all_countries", *dimensions]
    return merge_summaries([default_grand_total, metrics], key_cols).select(
        *key_cols, "revenue", "orders", "customers"
    )
