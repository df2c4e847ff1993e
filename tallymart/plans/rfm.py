"""RFM analysis: score customers from 1 to 5 on recency, frequency and monetary value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions import labels, money, periods
from tallymart.operators.grouping import drop_null_rows
from tallymart.operators.lineage import materialize
from tallymart.operators.ordering import RangePartitionedWindow, ntile_from_position
from tallymart.plans import totals

NUM_SCORE_BUCKETS = 5
MEASURES = ("recency_days", "frequency", "monetary")

# Sort expression per score; higher values score higher. A customer without a dated purchase sorts as most recent.
_SCORE_SORT_EXPRS = {
    "r_score": "coalesce(-recency_days, 2147483647)",
    "f_score": "frequency",
    "m_score": "monetary",
}
_SCORE_WINDOW = RangePartitionedWindow(["score"], ["merit", "customer_id"])


def rfm_measures(
    sales: DataFrame, customers: DataFrame, as_of: date = periods.REPORTING_DATE
) -> DataFrame:
    """Return days since the last purchase, distinct invoice count and revenue for each known customer with sales."""
    customer_totals = totals.customer_metrics(sales).join(customers, "customer_id")
    measures = [
        periods.days_before(as_of, "last_day"),
        "orders",
        F.col("revenue").cast(money.MONEY),
    ]
    return customer_totals.select("customer_id", *measures).toDF(
        "customer_id", *MEASURES
    )


def dated_rfm_measures(
    sales: DataFrame, customers: DataFrame, as_of: date = periods.REPORTING_DATE
) -> DataFrame:
    """Return non-null `rfm_measures` by dropping sales with a null invoice date and filling null revenue with 0."""
    return rfm_measures(drop_null_rows(sales, "invoice_date"), customers, as_of).fillna(
        0, "monetary"
    )


def rfm_scores(
    sales: DataFrame, customers: DataFrame, as_of: date = periods.REPORTING_DATE
) -> DataFrame:
    """Return each customer's measures, exact quintile scores and RFM segment. Ties are broken by customer ID."""
    return _pivot_and_label_scores(
        _assign_quintiles(_build_score_ranges(sales, customers, as_of)), customers
    )


def rfm_segments(
    sales: DataFrame,
    customers: DataFrame,
    as_of: date = periods.REPORTING_DATE,
    limit: int = 50,
) -> DataFrame:
    """Return the top `limit` customers by revenue, with RFM scores and segments computed over all customers."""
    score_ranges = _build_score_ranges(sales, customers, as_of)
    sort_cols = [F.desc("monetary"), "customer_id"]
    top_ids = (
        score_ranges.filter("score = 'm_score'")
        .orderBy(sort_cols)
        .limit(limit)
        .select("customer_id")
    )
    return (
        _pivot_and_label_scores(
            _assign_quintiles(score_ranges).join(F.broadcast(top_ids), "customer_id"),
            customers,
        )
        .withColumn("rfm_score", F.concat(*_SCORE_SORT_EXPRS))
        .select(
            "customer_id",
            "customer_name",
            "segment",
            *MEASURES,
            "rfm_score",
            "rfm_segment",
        )
        .orderBy(sort_cols)
        .limit(limit)
    )


def _build_score_ranges(
    sales: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Unpivot to one row per customer and score, range-partitioned by the score's sort value."""
    stack_args = ", ".join(
        f"'{score}', CAST({expr} AS {money.MONEY})"
        for score, expr in _SCORE_SORT_EXPRS.items()
    )
    unpivoted = rfm_measures(sales, customers, as_of).selectExpr(
        "*", f"stack(3, {stack_args}) AS (score, merit)"
    )
    return _SCORE_WINDOW.split(unpivoted)


def _assign_quintiles(score_ranges: DataFrame) -> DataFrame:
    return _SCORE_WINDOW.with_totals(score_ranges, F.lit(1)).withColumn(
        "grade", ntile_from_position("running_total", "group_total", NUM_SCORE_BUCKETS)
    )


def _pivot_and_label_scores(quintiles: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        quintiles.groupBy("customer_id", *MEASURES)
        .agg(
            *[
                F.expr(f"max(grade) FILTER (WHERE score = '{score}')").alias(score)
                for score in _SCORE_SORT_EXPRS
            ]
        )
        .withColumn("rfm_segment", labels.rfm_segment(*map(F.col, _SCORE_SORT_EXPRS)))
        .join(
            customers.select("customer_id", "customer_name", "segment"), "customer_id"
        )
    )


def rfm_segment_sizes(scores: DataFrame) -> DataFrame:
    """Return customer count and revenue per RFM segment and customer segment."""
    return scores.groupBy("rfm_segment", "segment").agg(
        F.count("*").alias("customers"), money.total("monetary").alias("revenue")
    )


def approx_rfm_scores(
    sales: DataFrame,
    customers: DataFrame,
    as_of: date = periods.REPORTING_DATE,
    accuracy: int = 2000,
) -> DataFrame:
    """Score customers using approximate quintile boundaries. This avoids a sort, and equal values get equal scores.

    Each boundary has a relative rank error of at most `1 / accuracy`.
    """
    measures = materialize(dated_rfm_measures(sales, customers, as_of))
    probabilities = [
        bucket / NUM_SCORE_BUCKETS for bucket in range(1, NUM_SCORE_BUCKETS)
    ]
    sort_values = {
        score: F.expr(expr).cast("double") for score, expr in _SCORE_SORT_EXPRS.items()
    }
    bounds = measures.agg(
        *[
            F.percentile_approx(value, probabilities, accuracy).alias(score)
            for score, value in sort_values.items()
        ]
    ).first()
    return measures.withColumns(
        {
            score: sum(
                ((value > bound).cast("int") for bound in bounds[score] or ()), F.lit(1)
            )
            for score, value in sort_values.items()
        }
    )
