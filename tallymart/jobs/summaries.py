"""Precomputed summary tables that dashboards query instead of the sales lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.functions import money, periods
from tallymart.operators.grouping import summarize
from tallymart.operators.lineage import materialize, release
from tallymart.plans import estimates, rfm
from tallymart.sources.schemas import (
    CUSTOMERS,
    MONTHLY_KPIS,
    PRODUCTS,
    SALES,
    TIMESTAMP,
)
from tallymart.sources.warehouse import Revision, Warehouse, to_partition_month

KPI_PROGRESS = "monthly_kpis_progress"
RFM_SCORES = "rfm_scores"
CUSTOMER_SKETCHES = "daily_customer_sketches"

# One row per sales file and month, with its latest posting time and the exclusive watermark of processed postings.
_PROGRESS_SCHEMA = "file string, month string, last_posted_at timestamp_ntz, counted_before timestamp_ntz"
# A file that is overwritten at the same path is treated as a new file.
_FILE_FINGERPRINT_SQL = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_millis(_metadata.file_modification_time))"


def refresh_monthly_kpis(
    source: Warehouse, target: Warehouse, posted_before: date = date.max
) -> DataFrame:
    """Incrementally refresh the KPI table with sales posted before `posted_before`, and return it.

    Progress is tracked per sales file, which supports late-arriving and deleted rows. Distinct counts are not
    additive, so months affected by added or removed files are recomputed, with partition pruning if the sales are
    partitioned. The KPI and progress tables are published together. An earlier cutoff never rewinds the watermark.
    """
    source.verify(SALES)
    progress = target.read_if_present(
        KPI_PROGRESS, StructType.fromDDL(_PROGRESS_SCHEMA)
    )
    watermark = progress.agg(
        F.greatest(F.max("counted_before"), _timestamp_ntz_literal(posted_before))
    ).first()[0]
    cutoff = _timestamp_ntz_literal(watermark)
    files = materialize(_discover_sales_files(source, progress))
    has_pending_rows = (F.col("counted_before") < cutoff) & (
        F.col("last_posted_at") >= F.col("counted_before")
    )
    stale_files = files.filter(
        ~F.col("is_present") | F.isnull("counted_before") | has_pending_rows
    )
    stale_months = [
        month for (month,) in stale_files.select("month").distinct().collect()
    ]

    if stale_months or not target.is_published(MONTHLY_KPIS):
        txn = Revision(target)
        kpis = _aggregate_monthly_kpis(
            source.read(SALES, stale_months).filter(F.col("posted_at") < cutoff)
        )
        txn.replace_months(MONTHLY_KPIS, kpis, stale_months)
        txn.replace(
            KPI_PROGRESS,
            files.filter("is_present")
            .withColumn("counted_before", cutoff)
            .drop("is_present"),
        )
        txn.publish()
    release(files)
    return target.table(MONTHLY_KPIS).drop("first_day")


def monthly_kpis_incremental(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    second_batch_from: date = date(2025, 6, 1),
) -> DataFrame:
    """Load the monthly KPI table in two incremental batches; `refreshed` flags the months the second one updates."""
    warehouse = Warehouse(spark, source)
    target = warehouse.output(output, "monthly-kpis", in_place=True)
    refresh_monthly_kpis(warehouse, target, second_batch_from)
    kpis = refresh_monthly_kpis(warehouse, target)
    is_refreshed = F.col("last_posted_at") >= _timestamp_ntz_literal(second_batch_from)
    return kpis.withColumn("refreshed", is_refreshed).drop("last_posted_at")


def _discover_sales_files(source: Warehouse, known: DataFrame) -> DataFrame:
    """Return the known progress rows plus rows for new, unprocessed files; `is_present` flags files that exist."""
    modified_at = F.col("_metadata.file_modification_time")
    listing = source.spark.read.format("binaryFile").load(source.paths(SALES.name))
    current_files = listing.select(
        F.expr(_FILE_FINGERPRINT_SQL).alias("file"),
        F.unix_millis(modified_at).alias("modified"),
    )
    min_new_mtime = (
        current_files.join(known, "file", "left_anti").agg(F.min("modified")).first()[0]
    )
    # Spark pushes file metadata filters down to the file listing, so older files are never opened.
    recent_sales = source.read(SALES).filter(
        modified_at >= F.timestamp_millis(F.lit(min_new_mtime).cast("long"))
    )
    by_file = recent_sales.groupBy(
        F.expr(_FILE_FINGERPRINT_SQL).alias("file"),
        to_partition_month("invoice_date").alias("month"),
    )
    new_files = by_file.agg(F.max("posted_at").alias("last_posted_at")).join(
        known, "file", "left_anti"
    )
    files = known.unionByName(new_files, allowMissingColumns=True).join(
        current_files, "file", "left"
    )
    return files.withColumn("is_present", F.isnotnull("modified")).drop("modified")


def _aggregate_monthly_kpis(sales: DataFrame) -> DataFrame:
    kpis = summarize(
        sales.withColumn("first_day", periods.month_start()),
        ["first_day"],
        {
            "revenue": money.total("line_total"),
            "gross_profit": money.total(money.LINE_PROFIT),
            "last_posted_at": F.max("posted_at"),
        },
        distinct={
            "orders": "invoice_id",
            "active_customers": "customer_id",
            "products_sold": "product_id",
        },
    )
    return kpis.select(periods.month_label("first_day").alias("month"), "*")


def _timestamp_ntz_literal(value: date) -> Column:
    """Build a timestamp literal without a time zone; `lit` would interpret a datetime in the system time zone."""
    return F.lit(value.isoformat()).cast(TIMESTAMP)


def rfm_segment_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = periods.REPORTING_DATE,
) -> DataFrame:
    """Write each customer's RFM scores and label, and return customer counts by label and customer segment."""
    warehouse = Warehouse(spark, source)
    scores = rfm.rfm_scores(warehouse.read(SALES), warehouse.read(CUSTOMERS), as_of)
    return rfm.rfm_segment_sizes(
        warehouse.output(output, "rfm").write(RFM_SCORES, scores)
    )


def mergeable_customer_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a customer sketch per day and category, and merge them into monthly, quarterly and yearly counts."""
    warehouse = Warehouse(spark, source)
    sketches = estimates.daily_customer_sketches(
        warehouse.read(SALES), warehouse.read(PRODUCTS)
    )
    return estimates.customers_by_period(
        warehouse.output(output, "customer-counts").write(CUSTOMER_SKETCHES, sketches)
    )
