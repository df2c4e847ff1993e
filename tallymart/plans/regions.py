"""Revenue by the customer's country, city and segment, and by sales rep."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions import money, periods
from tallymart.operators.grouping import merge_summaries, summarize, top_per_group
from tallymart.operators.joins import lookup
from tallymart.plans import totals
from tallymart.sources.schemas import COUNTRY_NAMES


def country_market_share(
    sales: DataFrame, customers: DataFrame, names: Mapping[str, str] = COUNTRY_NAMES
) -> DataFrame:
    """Return revenue, margin, order value and revenue share per country. `names` maps country codes to names."""
    country_totals = (
        _aggregate_by_customer(sales, customers)
        .groupBy("country_code")
        .agg(
            money.total("revenue").alias("revenue"),
            money.total("profit").alias("gross_profit"),
            F.count("*").alias("customers"),
        )
    )
    lines = lookup(sales, customers, "customer_id")
    orders = lines.groupBy("country_code").agg(
        F.count_distinct("invoice_id").alias("orders")
    )
    name_by_code = F.map_from_arrays(
        F.lit(list(names)), F.lit(list(names.values()))
    ).cast("map<string,string>")
    return (
        merge_summaries([country_totals, orders], ["country_code"])
        .withColumn("market", F.sum("revenue").over(Window.partitionBy()))
        .select(
            "country_code",
            F.try_element_at(name_by_code, "country_code").alias("country_name"),
            "revenue",
            "gross_profit",
            money.percent("gross_profit", "revenue").alias("margin_pct"),
            "customers",
            "orders",
            money.average("revenue", "orders").alias("avg_order_value"),
            money.percent("revenue", "market").alias("market_share_pct"),
        )
        .orderBy(F.desc("revenue"), "country_code")
    )


def country_monthly_trend(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue, active customers and revenue per active customer for each month and country."""
    monthly_spend = totals.by_customer_and_month(sales).selectExpr(
        "customer_id", "period AS month", "revenue AS spend"
    )
    return (
        lookup(monthly_spend, customers, "customer_id")
        .groupBy("month", "country_code")
        .agg(
            money.total("spend").alias("revenue"),
            F.count("*").alias("active_customers"),
        )
        .withColumn(
            "revenue_per_customer", F.expr("double(revenue) / active_customers")
        )
        .withColumn("month", periods.month_label("month"))
        .orderBy("month", "country_code")
    )


def top_cities_per_country(
    sales: DataFrame, customers: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` cities by revenue in each country."""
    city_totals = (
        _aggregate_by_customer(sales, customers)
        .groupBy("country_code", "city")
        .agg(money.total("revenue").alias("revenue"), F.count("*").alias("customers"))
    )
    top_cities = top_per_group(
        city_totals, ["country_code"], [F.desc("revenue"), "city"], count, "city_rank"
    )
    return top_cities.orderBy("country_code", "city_rank")


def segment_share_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return active customers, revenue, average line value and revenue share per segment within each country."""
    return (
        _aggregate_by_customer(sales, customers)
        .groupBy("country_code", "segment")
        .agg(
            F.count("*").alias("customer_count"),
            money.total("revenue").alias("revenue"),
            money.average("sum(revenue)", "sum(valued_lines)").alias("avg_line_value"),
        )
        .withColumn("market", F.sum("revenue").over(Window.partitionBy("country_code")))
        .withColumn("segment_share_pct", money.percent("revenue", "market"))
        .drop("market")
        .orderBy("country_code", F.desc("revenue"), "segment")
    )


def rep_performance(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Return revenue, profit, accounts, deals and regional rank per rep, combining same-named reps in a region."""
    rep_totals = summarize(
        lookup(sales, reps, "rep_id"),
        ["region", "rep_name"],
        {
            "revenue": money.total("line_total"),
            "gross_profit": money.total(money.LINE_PROFIT),
        },
        distinct={"accounts": "customer_id", "deals": "invoice_id"},
    )
    return (
        rep_totals.withColumn("avg_deal_size", money.average("revenue", "deals"))
        .withColumn(
            "rank_in_region",
            F.rank().over(Window.partitionBy("region").orderBy(F.desc("revenue"))),
        )
        .orderBy("region", "rank_in_region", "rep_name")
    )


def _aggregate_by_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner-join sales totals to the customer dimension, aggregating first to avoid skew from hot keys."""
    return totals.by_customer(sales).join(customers, "customer_id")
