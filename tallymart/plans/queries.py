"""Named entry points for read-only queries on the tables in a warehouse directory.

Each function takes a Spark session and the directory path. `options` are forwarded to the DataFrame function of the
same name, which documents them and the result. The management reports also accept a `Warehouse` instead of a path.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.grouping import union_all
from tallymart.plans import (
    baskets,
    budget,
    churn,
    cohorts,
    constraints,
    credit,
    customers,
    estimates,
    executive,
    ledger,
    products,
    regions,
    revenue,
    rfm,
    subtotals,
)
from tallymart.sources.schemas import (
    BUDGET,
    CALENDAR,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    FX_RATES,
    INVOICE_FEED,
    PRODUCTS,
    REPS,
    SALES,
    STAR_SOURCES,
)
from tallymart.sources.warehouse import Warehouse, read_tables


def monthly_revenue_yoy(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return monthly revenue, cost, profit, orders and customers, with year-over-year growth."""
    return revenue.monthly_revenue_yoy(*read_tables(spark, source, SALES), **options)


def quarterly_revenue_ytd(spark: SparkSession, source: str) -> DataFrame:
    """Return quarterly revenue, profit and customers, with year-to-date revenue."""
    return revenue.quarterly_revenue_ytd(*read_tables(spark, source, SALES))


def category_moving_avg(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return monthly revenue per category, with a trailing moving average."""
    return revenue.category_moving_avg(
        *read_tables(spark, source, SALES, PRODUCTS), **options
    )


def fiscal_period_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return orders, revenue and profit per fiscal quarter, with fiscal year-to-date revenue."""
    return revenue.fiscal_period_revenue(*read_tables(spark, source, SALES, CALENDAR))


def revenue_percentiles(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return exact percentiles of order value per month."""
    return revenue.revenue_percentiles(*read_tables(spark, source, SALES), **options)


def revenue_in_eur(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue per currency, converted to euros at the rate as of each invoice date."""
    return revenue.revenue_in_eur(*read_tables(spark, source, SALES, FX_RATES))


def budget_variance(spark: SparkSession, source: str) -> DataFrame:
    """Compare actual and budgeted revenue per month."""
    return budget.budget_variance(*read_tables(spark, source, SALES, BUDGET))


def budget_variance_drilldown(spark: SparkSession, source: str) -> DataFrame:
    """Compare actual and budgeted revenue per month, category and sales region."""
    return budget.budget_variance_drilldown(
        *read_tables(spark, source, SALES, BUDGET, PRODUCTS, REPS)
    )


def executive_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return the seven executive KPIs."""
    return executive.executive_kpis(*read_tables(spark, source, SALES))


def month_over_month(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly metrics with month-over-month growth."""
    return executive.month_over_month(*read_tables(spark, source, SALES))


def revenue_anomalies(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return the largest daily revenue outliers by z-score."""
    return executive.revenue_anomalies(*read_tables(spark, source, SALES), **options)


def order_velocity(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly order count, order value and basket size."""
    return executive.order_velocity(*read_tables(spark, source, SALES))


def discount_impact(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue, profit and discount amount per discount band."""
    return executive.discount_impact(*read_tables(spark, source, SALES))


def clv_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Return the lifetime value of each segment's average customer."""
    return customers.clv_by_segment(*read_tables(spark, source, SALES, CUSTOMERS))


def next_month_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compare each customer's monthly revenue with their previous and next active months."""
    return customers.next_month_revenue(*read_tables(spark, source, SALES))


def customer_revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly revenue waterfall of new, reactivated, expanding, contracting and churned customers."""
    return customers.customer_revenue_bridge(*read_tables(spark, source, SALES))


def credit_limit_breaches(
    spark: SparkSession, source: str, **options: Any
) -> DataFrame:
    """Find customers whose purchases within one payment term exceeded the credit limit in effect at the time."""
    return credit.credit_limit_breaches(
        *read_tables(spark, source, SALES, CUSTOMERS, CUSTOMER_UPDATES), **options
    )


def segment_revenue_as_sold(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue by customer segment as of the purchase date."""
    return customers.segment_revenue_as_sold(
        *read_tables(spark, source, SALES, CUSTOMERS, CUSTOMER_UPDATES)
    )


def cohort_retention(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return monthly retention rates for each first-purchase cohort."""
    return cohorts.cohort_retention(*read_tables(spark, source, SALES), **options)


def cohort_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Return cumulative revenue per customer over each cohort's lifetime."""
    return cohorts.cohort_lifetime_value(*read_tables(spark, source, SALES))


def rfm_segments(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return the top customers by revenue, with their RFM scores and segment."""
    return rfm.rfm_segments(*read_tables(spark, source, SALES, CUSTOMERS), **options)


def approx_rfm_scores(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return RFM scores for every customer, using approximate quintile boundaries."""
    return rfm.approx_rfm_scores(
        *read_tables(spark, source, SALES, CUSTOMERS), **options
    )


def churn_buckets(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return customers and their revenue, bucketed by time since the last purchase."""
    return churn.churn_buckets(*read_tables(spark, source, SALES), **options)


def churn_status_migration(spark: SparkSession, source: str) -> DataFrame:
    """Return churn status transitions between consecutive month ends."""
    return churn.churn_status_migration(*read_tables(spark, source, SALES))


def rolling_active_customers(
    spark: SparkSession, source: str, **options: Any
) -> DataFrame:
    """Return daily counts of customers active in the last 1, 30, 90 and 365 days."""
    return churn.rolling_active_customers(*read_tables(spark, source, SALES), **options)


def repurchase_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Return the typical number of days between purchases per country and segment."""
    return churn.repurchase_intervals(*read_tables(spark, source, SALES, CUSTOMERS))


def abc_classification(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return the ABC (Pareto) class of each sold product."""
    return products.abc_classification(
        *read_tables(spark, source, SALES, PRODUCTS), **options
    )


def abc_class_migration(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return quarter-over-quarter product transitions between ABC classes."""
    return products.abc_class_migration(
        *read_tables(spark, source, SALES, PRODUCTS), **options
    )


def category_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue, margin, units, order value and rank per category."""
    return products.category_performance(*read_tables(spark, source, SALES, PRODUCTS))


def top_products_per_category(
    spark: SparkSession, source: str, **options: Any
) -> DataFrame:
    """Return the top product names by revenue in each category."""
    return products.top_products_per_category(
        *read_tables(spark, source, SALES, PRODUCTS), **options
    )


def product_yoy_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue per product, with year-over-year growth."""
    return products.product_yoy_growth(*read_tables(spark, source, SALES))


def price_volume_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price, volume and range effects."""
    return products.price_volume_bridge(*read_tables(spark, source, SALES, PRODUCTS))


def product_cross_sell(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return the product pairs that appear most often on the same invoice."""
    return baskets.product_cross_sell(
        *read_tables(spark, source, SALES, PRODUCTS), **options
    )


def approx_top_product_pairs(
    spark: SparkSession, source: str, **options: Any
) -> DataFrame:
    """Estimate the most frequent product pairs without counting every pair."""
    return baskets.approx_top_product_pairs(
        *read_tables(spark, source, SALES), **options
    )


def cross_sell_rules(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return association rules for product pairs, with support, confidence and lift."""
    return baskets.cross_sell_rules(*read_tables(spark, source, SALES), **options)


def frequent_product_sets(
    spark: SparkSession, source: str, **options: Any
) -> DataFrame:
    """Return frequent product itemsets as bundle candidates."""
    return baskets.frequent_product_sets(*read_tables(spark, source, SALES), **options)


def product_affinity_groups(
    spark: SparkSession, source: str, **options: Any
) -> DataFrame:
    """Return groups of products connected by co-purchases."""
    return baskets.product_affinity_groups(
        *read_tables(spark, source, SALES), **options
    )


def product_centrality(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Score products by centrality in the co-purchase graph."""
    return baskets.product_centrality(*read_tables(spark, source, SALES), **options)


def country_market_share(spark: SparkSession, source: str, **options: Any) -> DataFrame:
    """Return revenue, margin, order value and market share per country."""
    return regions.country_market_share(
        *read_tables(spark, source, SALES, CUSTOMERS), **options
    )


def country_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue and revenue per customer in each country."""
    return regions.country_monthly_trend(*read_tables(spark, source, SALES, CUSTOMERS))


def top_cities_per_country(
    spark: SparkSession, source: str, **options: Any
) -> DataFrame:
    """Return the top cities by revenue in each country."""
    return regions.top_cities_per_country(
        *read_tables(spark, source, SALES, CUSTOMERS), **options
    )


def segment_share_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer segment's revenue share per country."""
    return regions.segment_share_by_country(
        *read_tables(spark, source, SALES, CUSTOMERS)
    )


def rep_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue, accounts, deals and regional rank per sales rep."""
    return regions.rep_performance(*read_tables(spark, source, SALES, REPS))


def revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up revenue from individual products to the grand total, with subtotals."""
    return subtotals.revenue_rollup(*read_tables(spark, source, SALES, PRODUCTS))


def revenue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue by category and country, with all subtotals."""
    return subtotals.revenue_cube(
        *read_tables(spark, source, SALES, PRODUCTS, CUSTOMERS)
    )


def approx_monthly_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return exact monthly revenue with approximate distinct counts of orders, customers and products."""
    return estimates.approx_monthly_kpis(*read_tables(spark, source, SALES))


def approx_order_percentiles(
    spark: SparkSession, source: str, **options: Any
) -> DataFrame:
    """Return approximate percentiles of order value per country and segment."""
    return estimates.approx_order_percentiles(
        *read_tables(spark, source, SALES, CUSTOMERS), **options
    )


def line_amount_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report invoice lines whose revenue is inconsistent with price, quantity and discount."""
    return ledger.line_amount_audit(*read_tables(spark, source, SALES))


def invoice_header_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Report invoices whose lines have conflicting dates, customers, reps or currencies."""
    return ledger.invoice_header_conflicts(*read_tables(spark, source, SALES))


def double_posted_lines(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate invoice postings and the double-counted revenue."""
    return ledger.double_posted_lines(*read_tables(spark, source, SALES))


def invoice_number_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Report gaps in each invoice number sequence."""
    return ledger.invoice_number_gaps(*read_tables(spark, source, SALES))


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly revenue excluded from reports by customer, product or rep."""
    return ledger.revenue_reconciliation(
        *read_tables(spark, source, SALES, CUSTOMERS, PRODUCTS, REPS)
    )


def late_posting_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Report changes to monthly revenue caused by postings after month end."""
    return ledger.late_posting_restatement(*read_tables(spark, source, SALES))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Report null and duplicate keys in the dimension, budget and feed tables."""
    warehouse = Warehouse(spark, source)
    tables = (CUSTOMERS, PRODUCTS, REPS, BUDGET, INVOICE_FEED, CUSTOMER_UPDATES)
    return union_all(
        constraints.check_unique(table, warehouse.read(table)) for table in tables
    )


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report foreign keys in the sales table that have no matching dimension row."""
    warehouse = Warehouse(spark, source)
    sales = warehouse.read(SALES)
    return union_all(
        constraints.check_foreign_key(sales, column, warehouse.read(dimension))
        for column, dimension in SALES.foreign_keys.items()
    )


def check_domains(spark: SparkSession, source: str) -> DataFrame:
    """Customers whose country or segment is not one of the allowed values."""
    return constraints.check_domains(
        CUSTOMERS, Warehouse(spark, source).read(CUSTOMERS)
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Report customers and products with a null name."""
    warehouse = Warehouse(spark, source)
    return union_all(
        constraints.check_not_null(table, warehouse.read(table))
        for table in (CUSTOMERS, PRODUCTS)
    )


def check_constraints(spark: SparkSession, source: str) -> DataFrame:
    """Report each violated star schema constraint with its row count, as a single data quality gate for a load."""
    warehouse = Warehouse(spark, source)
    return constraints.constraint_report(
        {table: warehouse.read(table) for table in (*STAR_SOURCES, CALENDAR)}
    )
