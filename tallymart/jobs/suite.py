"""Run the management report suite."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tallymart.jobs.concurrency import map_concurrently
from tallymart.operators.lineage import cached
from tallymart.plans import queries, totals
from tallymart.sources.literals import create_literal_df
from tallymart.sources.schemas import SALES
from tallymart.sources.warehouse import Revision, Warehouse, WarehouseError

log = logging.getLogger(__name__)

Report = Callable[[SparkSession, Warehouse], DataFrame]

MANIFEST = "manifest"
MANIFEST_SCHEMA = "report_no int, section string, report string, status string, row_count bigint, error string"

SECTIONS: dict[str, tuple[Report, ...]] = {
    "revenue": (
        queries.monthly_revenue_yoy,
        queries.quarterly_revenue_ytd,
        queries.category_moving_avg,
        queries.budget_variance,
    ),
    "customers": (
        queries.cohort_retention,
        queries.clv_by_segment,
        queries.rfm_segments,
        queries.churn_buckets,
    ),
    "products": (
        queries.abc_classification,
        queries.category_performance,
        queries.top_products_per_category,
        queries.product_cross_sell,
    ),
    "regions": (
        queries.country_market_share,
        queries.country_monthly_trend,
        queries.top_cities_per_country,
        queries.segment_share_by_country,
        queries.rep_performance,
    ),
    "executive": (
        queries.executive_kpis,
        queries.month_over_month,
        queries.revenue_anomalies,
        queries.order_velocity,
        queries.discount_impact,
    ),
}


def report_suite_run(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the 22 management reports, write each to a table of the same name, and return the run manifest.

    All reports read the same warehouse snapshot and share cached aggregates by customer, product and month. The
    results are published atomically with the `manifest` table. A failed report does not stop the others: its
    error is logged and recorded in the manifest, and its previous output is unpublished.
    """
    warehouse = Warehouse(spark, source)
    if not warehouse.has(SALES.name):
        raise WarehouseError(
            f"there is no warehouse at {source}, or its build did not finish; run warehouse_build"
        )
    sales_df = warehouse.read(SALES)
    txn = Revision(warehouse.output(output, "reports"))

    entries = [
        (section, report) for section, reports in SECTIONS.items() for report in reports
    ]
    with ExitStack() as stack:
        for aggregate in totals.SHARED_AGGREGATES:
            stack.enter_context(cached(aggregate(sales_df)))
        results = map_concurrently(
            spark, lambda entry: _run_report(entry[1], warehouse, txn), entries
        )
    rows = [
        (report_no, section, report.__name__, *result)
        for report_no, ((section, report), result) in enumerate(
            zip(entries, results, strict=True), start=1
        )
    ]
    manifest_df = txn.replace(MANIFEST, create_literal_df(spark, rows, MANIFEST_SCHEMA))
    txn.publish()
    return manifest_df.drop("error").orderBy("report_no")


def _run_report(
    report: Report, warehouse: Warehouse, txn: Revision
) -> tuple[str, int | None, str | None]:
    """Write one report, and return its status, row count and error."""
    try:
        row_count = txn.replace(
            report.__name__, report(warehouse.spark, warehouse)
        ).count()
    except Exception as error:
        log.exception("report %s failed", report.__name__)
        txn.withdraw(report.__name__)
        return "failed", None, str(error)
    return "ok" if row_count else "empty", row_count, None
