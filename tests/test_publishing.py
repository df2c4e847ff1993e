"""Tests for the report suite and its shared aggregates."""

from contextlib import ExitStack
from pathlib import Path

import pytest

from tallymart.jobs import suite
from tallymart.operators.lineage import cached
from tallymart.plans import queries, totals
from tallymart.sources.schemas import SALES
from tallymart.sources.warehouse import Warehouse, WarehouseError
from tallymart.statements import collect_sql_statements
from tests import awkward
from tests.support import connect_duckdb, line, rows, read_stored_table

STATEMENTS = collect_sql_statements()


def test_reports_reuse_cached_aggregates_without_rescanning_sales(spark, warehouse):
    folder = warehouse(**awkward.tables(seed=1))
    reports = [
        "monthly_revenue_yoy",
        "quarterly_revenue_ytd",
        "budget_variance",
        "month_over_month",
    ]
    reports += [
        "cohort_retention",
        "clv_by_segment",
        "rfm_segments",
        "churn_buckets",
        "top_products_per_category",
    ]
    reports += [
        "country_monthly_trend",
        "top_cities_per_country",
        "segment_share_by_country",
    ]
    sales = Warehouse(spark, folder).read(SALES)

    with ExitStack() as stack:
        for aggregate in totals.SHARED_AGGREGATES:
            stack.enter_context(cached(aggregate(sales))).count()
        # Zero out the Parquet data pages but keep the footer, so any further scan of the sales file fails.
        path = Path(folder, "fact_sales.parquet")
        content = path.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        path.write_bytes(footer.rjust(len(content), b"\0"))

        assert all(getattr(queries, name)(spark, folder).collect() for name in reports)


def test_report_suite_writes_all_rows_of_every_report(spark, awkward_folder, output):
    manifest = suite.report_suite_run(spark, awkward_folder, output).collect()

    assert [row.report_no for row in manifest] == list(range(1, 23))
    conn = connect_duckdb(awkward_folder)
    for row in manifest:
        expected = len(conn.execute(STATEMENTS[row.report]).fetchall())
        assert (
            row.row_count
            == expected
            == read_stored_table(spark, output, row.report).count()
        )
        assert row.status == ("ok" if expected else "empty")


def test_failed_report_is_recorded_and_other_reports_are_overwritten(
    spark, warehouse, output, monkeypatch
):
    reports = (queries.budget_variance, queries.discount_impact, queries.executive_kpis)
    monkeypatch.setattr(suite, "SECTIONS", {"short": reports})
    suite.report_suite_run(spark, warehouse(sales=[line()]), output)

    manifest = suite.report_suite_run(spark, warehouse(budget=None), output)

    assert rows(manifest, "status", "row_count") == [
        ("failed", None),
        ("empty", 0),
        ("ok", 7),
    ]
    assert (
        "fact_budget"
        in read_stored_table(spark, output, suite.MANIFEST)
        .filter("status = 'failed'")
        .first()
        .error
    )
    assert read_stored_table(spark, output, "discount_impact").isEmpty()
    assert not Warehouse(spark, output).has("budget_variance")


def test_report_suite_raises_when_warehouse_is_missing(spark, tmp_path):
    with pytest.raises(WarehouseError, match="no warehouse at"):
        suite.report_suite_run(spark, str(tmp_path / "nowhere"))
