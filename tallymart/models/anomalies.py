"""Detect invoices with anomalous quantities, discounts or margins relative to customer and product baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions import money
from tallymart.operators.dealing import SkewPartitioner
from tallymart.operators.grouping import drop_null_rows
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import materialize
from tallymart.sources.schemas import CUSTOMERS, PRODUCTS, SALES
from tallymart.sources.warehouse import read_tables

# Signals computed per invoice line. A credit note is treated like the sale it reverses, and the margin is
# divided by the larger of revenue and cost so that it stays bounded for free goods.
SIGNALS = {
    "quantity": "log1p(abs(double(quantity)))",
    "discount": "double(discount_pct)",
    "margin": "try_divide(abs(line_total) - abs(cost_total), double(greatest(abs(line_total), abs(cost_total))))",
}

# Shrinkage pseudo-count: at this many lines, a product's or customer's mean has the same weight as its peer mean.
PRIOR_LINES = 10
REVIEW_SCORE = 5.0
# Standard deviation floor, to avoid amplifying floating-point noise in a constant signal.
MIN_STDDEV = 1e-3


def score_invoices(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    review_score: float = REVIEW_SCORE,
) -> DataFrame:
    """Score each invoice by its most anomalous line, in standard deviations from the baseline.

    The baseline is the product's expected value plus the customer's expected residual. Each signal gets a score;
    `anomaly_score` is the maximum, `reason` names that signal, and `needs_review` flags scores of at least
    `review_score`. A signal that is null on every line of the invoice scores 0.
    """
    lines = sales.selectExpr(
        "invoice_id",
        "customer_id",
        "product_id",
        "line_total",
        *[f"{sql} AS {name}" for name, sql in SIGNALS.items()],
    )
    product_residuals = _subtract_baseline(
        lines, SkewPartitioner.of(sales, "product_id"), products, "category"
    ).select(lines.columns)
    residuals = _subtract_baseline(
        product_residuals,
        SkewPartitioner.of(sales, "customer_id"),
        customers,
        "segment",
    )
    score_cols = {name: f"{name}_score" for name in SIGNALS}
    reasons = [
        F.when(F.expr(f"{score} = anomaly_score AND {score} > 0"), name)
        for name, score in score_cols.items()
    ]
    return (
        drop_null_rows(residuals, "invoice_id")
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("line_count"),
            money.total("line_total").alias("revenue"),
            *[
                F.expr(
                    f"round(coalesce(max(abs({name}) / {name}_spread), 0), 3) AS {name}_score"
                )
                for name in SIGNALS
            ],
        )
        .withColumn("anomaly_score", F.greatest(*score_cols.values()))
        .withColumn("reason", F.coalesce(*reasons))
        .withColumn("needs_review", F.col("anomaly_score") >= review_score)
    )


def _subtract_baseline(
    lines: DataFrame, partitioner: SkewPartitioner, dimension: DataFrame, peer_col: str
) -> DataFrame:
    """Subtract the per-key baseline from every signal and attach the signal's standard deviation.

    The baseline is the key's mean, shrunk towards its peer group's mean when the key has few lines.
    """
    key = partitioner.key
    key_stats = lines.groupBy(key).agg(
        *[F.expr(sql) for signal in SIGNALS for sql in _moment_exprs(signal)]
    )
    key_stats = materialize(
        key_stats.join(dimension.select(key, peer_col), key, "left")
    )
    peer_stats = key_stats.groupBy(peer_col).agg(
        *[F.expr(sql) for signal in SIGNALS for sql in _peer_stats_exprs(signal)]
    )
    baselines = lookup(key_stats, peer_stats, peer_col, match_nulls=True)
    baselines = materialize(
        baselines.selectExpr(
            key, *[sql for signal in SIGNALS for sql in _baseline_exprs(signal)]
        )
    )
    residuals = {name: F.expr(f"{name} - {name}_usual") for name in SIGNALS}
    return partitioner.lookup(
        lines, baselines, "customer_id", "product_id", *SIGNALS
    ).withColumns(residuals)


def _moment_exprs(signal: str) -> list[str]:
    return [
        f"count({signal}) AS {signal}_lines",
        f"coalesce(sum({signal}), 0) AS {signal}_sum",
        f"sum({signal} * {signal}) AS {signal}_squares",
    ]


def _peer_stats_exprs(signal: str) -> list[str]:
    """Return SQL expressions for the peer group's mean and pooled within-key standard deviation.

    The group's overall variance counts as one extra observation, to handle groups with a single line per key.
    """
    count_col = f"{signal}_lines"
    sum_col = f"{signal}_sum"
    squares_col = f"{signal}_squares"
    mean = f"try_divide(sum({sum_col}), sum({count_col}))"
    overall_variance = (
        f"try_divide(sum({squares_col}), sum({count_col})) - pow({mean}, 2)"
    )
    within_sum_squares = (
        f"sum({squares_col} - try_divide({sum_col} * {sum_col}, {count_col}))"
    )
    variance = f"({within_sum_squares} + {overall_variance}) / (sum(greatest({count_col} - 1, 0)) + 1)"
    return [
        f"{mean} AS {signal}_peer",
        f"sqrt(greatest({variance}, {MIN_STDDEV**2})) AS {signal}_spread",
    ]


def _baseline_exprs(signal: str) -> list[str]:
    baseline = f"({signal}_sum + {PRIOR_LINES} * {signal}_peer) / ({signal}_lines + {PRIOR_LINES})"
    return [f"{baseline} AS {signal}_usual", f"{signal}_spread"]


def invoice_anomaly_scores(
    spark: SparkSession, source: str, review_score: float = REVIEW_SCORE
) -> DataFrame:
    """Score every invoice for quantities, discounts or margins that are unusual for its customer and products."""
    return score_invoices(
        *read_tables(spark, source, SALES, PRODUCTS, CUSTOMERS), review_score
    )
