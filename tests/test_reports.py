"""Edge-case tests for the reports, using datasets small enough to verify by hand."""

from datetime import date, timedelta

from tallymart.jobs.build import build_dim_date
from tallymart.plans import queries, revenue
from tallymart.sources.schemas import SALES
from tallymart.sources.warehouse import Warehouse
from tests.support import customer, line, product, rows, collect_sorted_rows, update


def test_missing_month_shifts_yoy_comparison_unless_by_calendar(spark, warehouse):
    sales = [line(f"2024-{month:02}-01", month) for month in range(1, 13) if month != 6]
    warehouse_dir = warehouse(
        sales=[*sales, line("2025-01-01", 3), line("2025-02-01", 3)]
    )
    columns = ("prev_year_revenue", "yoy_growth_pct")

    assert rows(queries.monthly_revenue_yoy(spark, warehouse_dir), *columns)[-2:] == [
        (None, None),
        (1, 200),
    ]
    assert rows(
        queries.monthly_revenue_yoy(spark, warehouse_dir, by_calendar=True), *columns
    )[-2:] == [(1, 200), (2, 50)]


def test_ytd_revenue_resets_each_year(spark, warehouse):
    days = ["2024-01-01", "2024-03-31", "2024-04-01", "2024-12-31", "2025-01-01", None]
    result = queries.quarterly_revenue_ytd(spark, warehouse(sales=map(line, days)))
    assert rows(result, "year", "quarter", "ytd_revenue") == [
        (None, None, 10),
        ("2024", "Q1", 20),
        ("2024", "Q2", 30),
        ("2024", "Q4", 40),
        ("2025", "Q1", 10),
    ]


def test_moving_average_skips_missing_months_and_rounds_half_up(spark, warehouse):
    sales = [line("2024-01-05", 1), line("2024-04-05", 0.01), line("2024-05-05", 3)]
    result = queries.category_moving_avg(
        spark, warehouse(sales=sales, products=[product("p1")]), months=2
    )
    assert rows(result, "moving_avg_2m") == [(1,), (0.51,), (1.51,)]


def test_budget_variance_includes_only_months_with_sales(spark, warehouse):
    budget = [{"year": 2024, "month": month, "budget_amount": 4} for month in (1, 1, 3)]
    result = queries.budget_variance(
        spark, warehouse(sales=[line("2024-01-09"), line("2024-02-09")], budget=budget)
    )
    assert rows(result) == [(2024, 1, 8, 10, 2, 25), (2024, 2, 0, 10, 10, None)]


def test_fiscal_year_can_start_in_april(spark, warehouse):
    warehouse_dir = warehouse(
        sales=[line("2024-03-31", 1), line("2024-04-01", 2), line("2025-03-31", 4)]
    )
    calendar_df = build_dim_date(spark, warehouse_dir, fiscal_start_month=4)
    result = revenue.fiscal_period_revenue(
        Warehouse(spark, warehouse_dir).read(SALES), calendar_df
    ).filter("orders > 0")
    assert collect_sorted_rows(
        result, "fiscal_year", "fiscal_quarter", "ytd_revenue"
    ) == [
        (2023, 4, 1),
        (2024, 1, 2),
        (2024, 4, 6),
    ]


def test_cohort_retention_ends_at_month_eleven(spark, warehouse):
    sales = [
        line("2024-01-31"),
        line("2024-01-01", customer_id="c2"),
        line("2024-12-01"),
        line("2025-01-01"),
    ]
    result = queries.cohort_retention(spark, warehouse(sales=sales))
    assert rows(result) == [("2024-01", 2, 0, 2, 100), ("2024-01", 2, 11, 1, 50)]


def test_avg_order_value_rounds_half_up_despite_repeating_decimals(spark, warehouse):
    totals = {"a": (0.01, 0, 0), "b": (0.01, 0, 0), "c": (0.01, 0, 0), "d": (0.01,)}
    sales = [
        line(total=total, customer_id=key)
        for key, amounts in totals.items()
        for total in amounts
    ]
    result = queries.clv_by_segment(
        spark, warehouse(sales=sales, customers=map(customer, totals))
    )
    assert rows(result, "avg_order_value") == [(0.01,)]


def test_churn_thresholds_are_inclusive(spark, warehouse):
    as_of = date(2025, 3, 1)
    recency_days = (-1, 30, 31, 90, 91, 180, 181, 365, 366)
    sales = [
        line(str(as_of - timedelta(days)), customer_id=f"c{days}")
        for days in recency_days
    ] + [line(None)]
    assert rows(
        queries.churn_buckets(spark, warehouse(sales=sales), as_of=as_of),
        "status",
        "customer_count",
    ) == [
        ("Active (0-30 days)", 2),
        ("Warm (31-90 days)", 2),
        ("Cooling (91-180 days)", 2),
        ("At Risk (181-365 days)", 2),
        ("Churned (365+ days)", 2),
    ]


def test_rfm_breaks_ties_by_customer_id_with_larger_quintiles_first(spark, warehouse):
    ids = "abcdefg"
    warehouse_dir = warehouse(
        sales=[line(customer_id=key) for key in ids], customers=map(customer, ids)
    )
    assert rows(
        queries.rfm_segments(spark, warehouse_dir, limit=6),
        "customer_id",
        "rfm_score",
        "rfm_segment",
    ) == [
        ("a", "111", "Lost"),
        ("b", "111", "Lost"),
        ("c", "222", "Lost"),
        ("d", "222", "Lost"),
        ("e", "333", "Loyal Customers"),
        ("f", "444", "Champions"),
    ]


def test_tied_revenues_share_abc_class_and_thresholds_are_inclusive(spark, warehouse):
    revenues = {"a": 40, "b": 20, "c": 20, "d": 15, "e": 6, "f": -1, "g": None}
    sales = [line(total=total, product_id=key) for key, total in revenues.items()]
    result = queries.abc_classification(
        spark, warehouse(sales=sales, products=map(product, revenues))
    )
    assert rows(result, "cumulative_pct", "abc_class") == [
        (40, "A"),
        (80, "A"),
        (80, "A"),
        (95, "B"),
        (101, "C"),
        (100, "C"),
        (100, "C"),
    ]


def test_cross_sell_deduplicates_pairs_and_excludes_unknown_products(spark, warehouse):
    sales = [
        line(invoice_id=invoice, product_id=key)
        for invoice in ("R-1", "R-2")
        for key in "aabx"
    ]
    warehouse_dir = warehouse(sales=sales, products=map(product, "ab"))
    assert rows(queries.product_cross_sell(spark, warehouse_dir, min_support=2)) == [
        ("Name of a", "Name of b", 2)
    ]
    assert queries.product_cross_sell(spark, warehouse_dir, min_support=3).isEmpty()


def test_z_score_of_exactly_two_is_classified_as_warning(spark, warehouse):
    baseline_sales = [line(f"2024-01-0{day}", 0.1) for day in range(1, 5)]
    result = queries.revenue_anomalies(
        spark, warehouse(sales=[*baseline_sales, line("2024-01-05", 1234.57)])
    )
    assert rows(result, "day", "z_score", "status") == [("2024-01-05", 2, "WARNING")]
    assert queries.revenue_anomalies(spark, warehouse(sales=baseline_sales)).isEmpty()


def test_discount_bands(spark, warehouse):
    sales = [line(discount_pct=discount) for discount in (None, -3, 0, 0.5, 10, 20, 21)]
    result = queries.discount_impact(spark, warehouse(sales=sales))
    assert rows(result, "discount_band", "line_items", "discount_amount_given") == [
        ("1-10%", 3, 0.75),
        ("No Discount", 1, 0),
        ("11-20%", 1, 2),
        ("21%+", 2, 2.1),
    ]


def test_country_names_can_be_overridden(spark, warehouse):
    warehouse_dir = warehouse(
        sales=[line(total=3), line(total=1, customer_id="c2")],
        customers=[customer("c1", country_code="LI"), customer("c2")],
    )
    result = queries.country_market_share(
        spark, warehouse_dir, names={"LI": "Liechtenstein"}
    )
    assert rows(result, "country_name", "market_share_pct") == [
        ("Liechtenstein", 75),
        (None, 25),
    ]


def test_exchange_rates_are_forward_filled_but_not_backfilled(spark, warehouse):
    days = ["2024-01-31", "2024-02-01", "2024-03-10", "2030-01-01", None]
    rates = [
        {"rate_date": day, "currency": "CHF", "eur_rate": rate}
        for day, rate in [
            ("2024-02-01", 1.0005),
            ("2024-03-08", None),
            ("2024-03-11", 2),
        ]
    ]
    result = queries.revenue_in_eur(
        spark, warehouse(sales=[line(day, currency="chf") for day in days], rates=rates)
    )
    assert collect_sorted_rows(result, "month", "revenue_eur") == [
        (None, None),
        ("2024-01", None),
        ("2024-02", 10.01),
        ("2024-03", 10.01),
        ("2030-01", 20),
    ]


def test_segment_change_applies_from_start_of_day_even_if_null(spark, warehouse):
    warehouse_dir = warehouse(
        sales=[line("2024-01-31"), line("2024-02-01"), line("2024-03-01")],
        customers=[customer("c1")],
        updates=[
            update(1, "2024-02-01 23:00:00", "c1", segment="Mittelstand"),
            update(2, "2024-02-01 23:30:00", "c1", is_deleted=True),
            update(3, "2024-02-20", "c1", segment=None),
        ],
    )
    result = queries.segment_revenue_as_sold(spark, warehouse_dir)
    assert collect_sorted_rows(result, "month", "segment") == [
        ("2024-01", "Enterprise"),
        ("2024-02", "Mittelstand"),
        ("2024-03", None),
    ]


def test_unfiltered_reports_reconcile_to_total_revenue(spark, sample_folder):
    (total,) = (
        queries.revenue_rollup(spark, sample_folder)
        .filter("depth = 0")
        .select("revenue")
        .first()
    )
    for report, column in [
        (queries.monthly_revenue_yoy, "revenue"),
        (queries.discount_impact, "revenue"),
        (queries.churn_buckets, "total_revenue_at_risk"),
        (queries.budget_variance_drilldown, "actual"),
    ]:
        assert (
            sum(row[column] or 0 for row in report(spark, sample_folder).collect())
            == total
        )


def test_revenue_change_decomposes_into_price_volume_and_assortment_effects(
    spark, warehouse
):
    sales = [
        line("2024-02-01", 20, quantity=2),
        line("2025-03-31", 60, quantity=5),
        line("2024-02-01", 7, product_id="dropped"),
        line("2025-01-01", 11, product_id="added"),
        line("2025-04-01", 99),
    ]
    warehouse_dir = warehouse(
        sales=sales, products=map(product, ["p1", "dropped", "added"])
    )
    # The price rose from 10 to 12 on five units, and three more units sold at the old price.
    assert rows(queries.price_volume_bridge(spark, warehouse_dir)) == [
        (2025, 1, "Tools", 27, 71, 10, 30, 4)
    ]


def test_revenue_bridge_separates_new_reactivation_expansion_contraction_and_churn(
    spark, warehouse
):
    spend = {"steady": {1: 10, 2: 15, 3: 12}, "back": {1: 100, 3: 40}, "once": {2: 7}}
    sales = [
        line(f"2024-0{month}-09", spend[key][month], customer_id=key)
        for key in spend
        for month in spend[key]
    ]
    assert collect_sorted_rows(
        queries.customer_revenue_bridge(spark, warehouse(sales=sales))
    ) == [
        ("2024-01", 0, 110, 0, 0, 0, 0, 110),
        ("2024-02", 110, 7, 0, 5, 0, -100, 22),
        ("2024-03", 22, 0, 40, 0, -3, -7, 52),
    ]


def test_churn_status_migration_counts_month_end_transitions(spark, warehouse):
    sales = [
        line("2024-01-01"),
        line("2024-01-31", customer_id="c2"),
        line("2024-04-30", customer_id="c2"),
    ]
    active = "Active (0-30 days)"
    warm = "Warm (31-90 days)"
    cooling = "Cooling (91-180 days)"
    assert collect_sorted_rows(
        queries.churn_status_migration(spark, warehouse(sales=sales))
    ) == [
        ("2024-01-31", "New", active, 2),
        ("2024-02-29", active, active, 1),
        ("2024-02-29", active, warm, 1),
        ("2024-03-31", active, warm, 1),
        ("2024-03-31", warm, warm, 1),
        ("2024-04-30", warm, active, 1),
        ("2024-04-30", warm, cooling, 1),
    ]


def test_abc_class_migration_tracks_reclassified_new_and_dropped_products(
    spark, warehouse
):
    quarters = {
        "2024-01-05": {"a": 80, "b": 15, "c": 5},
        "2024-04-05": {"b": 70, "a": 20, "d": 10},
    }
    sales = [
        line(day, total, product_id=key)
        for day, totals in quarters.items()
        for key, total in totals.items()
    ]
    assert collect_sorted_rows(
        queries.abc_class_migration(
            spark, warehouse(sales=sales, products=map(product, "abcd"))
        )
    ) == [
        (2024, 2, "A", "B", 1, 20),
        (2024, 2, "B", "A", 1, 70),
        (2024, 2, "C", "none", 1, 0),
        (2024, 2, "none", "C", 1, 10),
    ]


def test_two_customer_invoice_counts_once_in_order_count_and_twice_in_averages(
    spark, warehouse
):
    sales = [line(), line(), line(product_id="p2"), line(total=5, customer_id="c2")]
    sales += [line(total=None, invoice_id=None, customer_id=None, product_id=None)]
    assert rows(queries.order_velocity(spark, warehouse(sales=sales))) == [
        ("2024-01", 1, 17.5, 1.0, 2, 35)
    ]


def test_cube_distinguishes_subtotals_from_null_values(spark, warehouse):
    sales = [
        line(),
        line(total=5, product_id="p9"),
        line(total=1, invoice_id="R-2", customer_id="c9"),
    ]
    warehouse_dir = warehouse(
        sales=sales, products=[product("p1")], customers=[customer("c1")]
    )
    assert collect_sorted_rows(queries.revenue_cube(spark, warehouse_dir)) == [
        (False, False, None, "DE", 5, 1, 1),
        (False, False, "Tools", None, 1, 1, 1),
        (False, False, "Tools", "DE", 10, 1, 1),
        (False, True, None, None, 5, 1, 1),
        (False, True, "Tools", None, 11, 2, 2),
        (True, False, None, None, 1, 1, 1),
        (True, False, None, "DE", 15, 1, 1),
        (True, True, None, None, 16, 2, 2),
    ]


def test_credit_limit_breach_compares_rolling_30_day_total_to_as_of_limit(
    spark, warehouse
):
    daily_totals = {
        "2024-01-01": 60,
        "2024-01-30": 50,
        "2024-01-31": 50,
        "2024-02-01": 5,
    }
    warehouse_dir = warehouse(
        sales=[
            line(day, total, customer_id=key)
            for day, total in daily_totals.items()
            for key in ("c1", "late", "unknown")
        ],
        customers=[customer("c1", credit_limit=100)],
        updates=[
            update(1, "2024-02-01 23:00:00", "c1", credit_limit=1),
            update(2, "2024-02-01 23:00:00", "c1", credit_limit=95),
            update(3, "2024-02-01 23:30:00", "c1", is_deleted=True),
            update(4, "2024-01-31 12:00:00", "late"),
        ],
    )
    assert collect_sorted_rows(queries.credit_limit_breaches(spark, warehouse_dir)) == [
        ("c1", 4, 2, "2024-01-30", "2024-02-01", 10, "2024-01-30"),
        ("late", 2, 2, "2024-01-31", "2024-02-01", 105, "2024-02-01"),
    ]
