"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import bisect
import math

import pytest

from tallymart.jobs import summaries
from tallymart.plans import estimates, queries
from tests.support import connect_duckdb, collect_sorted_rows, read_stored_table


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def roughly(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_monthly_counts(spark, folder):
    exact = connect_duckdb(folder).execute("""
        SELECT strftime(invoice_date, '%Y-%m'), count(*), sum(line_total),
               count(DISTINCT invoice_id), count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM fact_sales GROUP BY ALL
        """)
    expected = {
        month: (lines, revenue, *map(roughly, counts))
        for month, lines, revenue, *counts in exact.fetchall()
    }
    assert {
        row.month: row[1:]
        for row in queries.approx_monthly_kpis(spark, folder).collect()
    } == expected


@pytest.mark.parametrize("count", [5_000, 20_000, 300_000])
def test_monthly_distinct_counts_are_independent_of_duplicates_order_and_partitioning(
    spark, count
):
    sales = spark.range(count, numPartitions=1).selectExpr(
        "DATE '2024-01-01' AS invoice_date",
        "1.00 AS line_total",
        "string(id) AS invoice_id",
        "string(id div 2) AS customer_id",
        "string(id % 3000) AS product_id",
    )
    baseline = estimates.approx_monthly_kpis(sales).first()[3:]
    assert baseline == (roughly(count), roughly(count / 2), roughly(3000))
    assert (
        estimates.approx_monthly_kpis(sales.union(sales).repartition(7)).first()[3:]
        == baseline
    )


def test_order_percentiles(spark, folder):
    exact = connect_duckdb(folder).execute("""
        SELECT country_code, segment, list(value ORDER BY value)
        FROM dim_customer JOIN (
            SELECT invoice_id, customer_id, sum(line_total)::DOUBLE AS value FROM fact_sales
            WHERE invoice_id IS NOT NULL AND line_total IS NOT NULL GROUP BY ALL
        ) USING (customer_id) GROUP BY ALL
        """)
    values_by_group = {
        (country, segment): values for country, segment, values in exact.fetchall()
    }

    result = queries.approx_order_percentiles(spark, folder).collect()

    assert {row[:2]: row.orders for row in result} == {
        key: len(values) for key, values in values_by_group.items()
    }
    for row in result:
        values = values_by_group[row[:2]]
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = max(math.floor((quantile - 0.005) * row.orders), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row.orders), row.orders)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_rfm_scores(spark, folder):
    exact = connect_duckdb(folder).execute("""
        SELECT customer_id, DATE '2025-06-30' - max(invoice_date), count(DISTINCT invoice_id),
               coalesce(sum(line_total), 0)
        FROM fact_sales JOIN dim_customer USING (customer_id) WHERE invoice_date IS NOT NULL GROUP BY ALL
        """)
    result = queries.approx_rfm_scores(spark, folder).collect()

    assert sorted(row[:4] for row in result) == sorted(exact.fetchall())
    for measure, sign in {"recency_days": -1, "frequency": 1, "monetary": 1}.items():
        scored = sorted(
            (sign * row[measure], row[f"{measure[0]}_score"]) for row in result
        )
        values = [value for value, _ in scored]
        scores = [score for _, score in scored]
        assert scores == sorted(scores)
        assert len(set(scored)) == len(set(values))
        for value, score in scored:
            assert bisect.bisect_left(values, value) / len(values) <= score / 5 + 0.01
            assert (
                bisect.bisect_right(values, value) / len(values)
                >= (score - 1) / 5 - 0.01
            )


def test_customers_per_period_are_computed_from_stored_sketches(spark, folder, output):
    exact = connect_duckdb(folder).execute("""
        SELECT grain, period, category, count(*), count(DISTINCT customer_id)
        FROM fact_sales JOIN dim_product USING (product_id), LATERAL (VALUES
            ('month', strftime(invoice_date, '%Y-%m')),
            ('quarter', year(invoice_date) || '-Q' || quarter(invoice_date)),
            ('year', year(invoice_date)::TEXT)
        ) AS periods(grain, period)
        WHERE invoice_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
        """)
    expected = {row[:3]: (row[3], roughly(row[4])) for row in exact.fetchall()}

    result = summaries.mergeable_customer_counts(spark, folder, output)

    assert {row[:3]: row[3:] for row in result.collect()} == expected
    sketches = read_stored_table(spark, output, summaries.CUSTOMER_SKETCHES)
    assert collect_sorted_rows(
        estimates.customers_by_period(sketches)
    ) == collect_sorted_rows(result)


def test_sketch_stays_small_and_accurate_for_a_million_customers(spark):
    sales = spark.range(1_000_000).selectExpr(
        "DATE '2024-01-01' AS invoice_date", "id AS customer_id", "1 AS product_id"
    )
    sketches = estimates.daily_customer_sketches(
        sales, spark.sql("SELECT 1 AS product_id, 'Tools' AS category")
    )
    assert len(sketches.first().customer_sketch) < 17_000
    assert estimates.customers_by_period(sketches).first().customers == roughly(
        1_000_000
    )
