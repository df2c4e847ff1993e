"""Sales ledger audits: incorrect amounts, header conflicts, duplicate postings, numbering gaps and late postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions import money, periods
from tallymart.operators.grouping import drop_null_rows
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import materialize
from tallymart.operators.ordering import RangePartitionedWindow

# A sequential invoice number: a series prefix, a hyphen and a number that fits in a bigint.
INVOICE_NUMBER_PATTERN = r"\A[A-Za-z0-9]+-[0-9]{1,18}\z"
NUMBERS_PER_BLOCK = 4096

# Invoice header columns, keyed by the alias of their distinct count.
_HEADER_COLUMNS = {
    "dates": "invoice_date",
    "customers": "customer_id",
    "reps": "rep_id",
    "currencies": "currency",
}


def line_amount_audit(sales: DataFrame) -> DataFrame:
    """Find lines whose total is null or differs from the amount computed from price, quantity and discount."""
    return (
        drop_null_rows(sales, "quantity", "unit_price")
        .select(
            "invoice_id",
            "product_id",
            "quantity",
            "unit_price",
            "discount_pct",
            "line_total",
        )
        .withColumn(
            "expected_total",
            money.discounted_total("unit_price", "quantity", "discount_pct"),
        )
        .filter("line_total IS DISTINCT FROM expected_total")
        .withColumn("difference", F.expr("line_total - expected_total"))
    )


def invoice_header_conflicts(sales: DataFrame) -> DataFrame:
    """Find invoices with conflicting dates, customers, reps or currencies, which reports count in multiple groups.

    The four distinct counts are expensive, so they are computed only for invoices with multiple distinct headers.
    """
    lines = drop_null_rows(sales, "invoice_id")
    headers = lines.select("invoice_id", *_HEADER_COLUMNS.values()).distinct()
    candidate_ids = materialize(
        headers.groupBy("invoice_id").count().filter("count > 1").select("invoice_id")
    )
    return (
        lookup(lines, candidate_ids, "invoice_id", "left_semi")
        .groupBy("invoice_id")
        .agg(
            *[
                F.count_distinct(column).alias(name)
                for name, column in _HEADER_COLUMNS.items()
            ],
            F.count("*").alias("line_count"),
            money.total("line_total").alias("revenue"),
        )
        .filter(F.greatest(*_HEADER_COLUMNS) > 1)
    )


def double_posted_lines(sales: DataFrame) -> DataFrame:
    """Find invoices with reposted lines and report the double-counted revenue.

    Identical lines posted together are not flagged, since an invoice may list a product twice. Full rows
    are therefore compared only for invoices with more than one posting timestamp.
    """
    lines = drop_null_rows(sales, "invoice_id")
    postings = lines.groupBy("invoice_id").agg(
        F.expr("min(posted_at) < max(posted_at)").alias("several")
    )
    candidate_ids = materialize(postings.filter("several").select("invoice_id"))
    compare_columns = [column for column in sales.columns if column != "posted_at"]
    return (
        lookup(lines, candidate_ids, "invoice_id", "left_semi")
        .groupBy(*compare_columns, "posted_at")
        .count()
        .groupBy(compare_columns)
        .agg(
            F.sum("count").alias("copies"),
            F.expr("sum(count) - min_by(count, posted_at)").alias("reposted"),
            F.max("posted_at").alias("last_posted_at"),
        )
        .groupBy("invoice_id")
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum("reposted").alias("reposted_lines"),
            money.total_or_zero("line_total * reposted").alias("reposted_revenue"),
            F.expr("max(last_posted_at) FILTER (WHERE reposted > 0)").alias(
                "last_reposted_at"
            ),
        )
        .filter("reposted_lines > 0")
    )


def invoice_number_gaps(sales: DataFrame) -> DataFrame:
    """Find the ranges of missing numbers in each invoice series (gaps and islands).

    A single series may contain every invoice, so its numbers are sorted in blocks. Each block yields runs of
    consecutive numbers, and the gaps lie between adjacent runs.
    """
    numbers = sales.filter(
        F.col("invoice_id").rlike(INVOICE_NUMBER_PATTERN)
    ).selectExpr(
        "substring_index(invoice_id, '-', 1) AS series",
        "try_cast(substring_index(invoice_id, '-', -1) AS bigint) AS number",
    )
    runs = (
        numbers.groupBy("series", F.expr(f"number div {NUMBERS_PER_BLOCK}"))
        .agg(F.sort_array(F.collect_set("number")).alias("present"))
        .selectExpr(
            "series",
            "filter(present, (number, i) -> get(present, i - 1) IS DISTINCT FROM number - 1) AS run_start",
            "filter(present, (number, i) -> get(present, i + 1) IS DISTINCT FROM number + 1) AS run_end",
        )
        .select("series", F.inline(F.arrays_zip("run_start", "run_end")))
    )
    series_window = RangePartitionedWindow(["series"], ["run_start"])
    return (
        series_window.with_previous(
            series_window.split(runs), F.col("run_end"), "previous_end"
        )
        .selectExpr(
            "series",
            "previous_end + 1 AS first_missing",
            "run_start - 1 AS last_missing",
            "run_start - previous_end - 1 AS missing_count",
        )
        .filter("missing_count > 0")
    )


def revenue_reconciliation(
    sales: DataFrame, customers: DataFrame, products: DataFrame, reps: DataFrame
) -> DataFrame:
    """Split monthly revenue by matched, null and unknown keys for each dimension.

    Null and unknown keys explain why reports by customer, product or rep show less than total revenue.
    """
    dimensions = {"customer": customers, "product": products, "rep": reps}
    lines = sales
    for name, dimension in dimensions.items():
        join_key = f"{name}_id"
        lines = lookup(
            lines, dimension.select(join_key, F.lit(True).alias(name)), join_key, "left"
        )
        # True for a matched key, false for an unmatched key, and null for a null key.
        lines = lines.withColumn(name, F.when(F.isnotnull(join_key), F.isnotnull(name)))
    return (
        lines.groupBy(periods.month_start().alias("period"), *dimensions)
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("revenue"))
        .unpivot(["period", "lines", "revenue"], list(dimensions), "dimension", "known")
        .groupBy(periods.month_label("period").alias("month"), "dimension")
        .agg(
            money.total_or_zero("revenue").alias("total_revenue"),
            money.total_or_zero("revenue", where="known").alias("matched_revenue"),
            money.total_or_zero("revenue", where="known IS NULL").alias(
                "null_key_revenue"
            ),
            money.total_or_zero("revenue", where="NOT known").alias(
                "unknown_key_revenue"
            ),
            F.expr("sum(IF(known, 0, lines))").alias("unmatched_lines"),
        )
    )


def late_posting_restatement(sales: DataFrame) -> DataFrame:
    """Compute each month's revenue as of month end and as restated by each later month's postings."""
    months_late = F.greatest(
        periods.months_apart("posted_at", "invoice_date"), F.lit(0)
    )
    month_window = Window.partitionBy("month")
    return (
        drop_null_rows(sales, "invoice_date")
        .groupBy(periods.month_start().alias("month"), months_late.alias("months_late"))
        .agg(
            F.count("*").alias("line_count"),
            money.total_or_zero("line_total").alias("posted_revenue"),
        )
        .withColumn(
            "restated_revenue",
            F.sum("posted_revenue").over(month_window.orderBy("months_late")),
        )
        .withColumn("final_revenue", F.sum("posted_revenue").over(month_window))
        .withColumn(
            "known_pct",
            F.expr("try_divide(double(restated_revenue), double(final_revenue)) * 100"),
        )
        .withColumn("month", periods.month_label("month"))
    )
