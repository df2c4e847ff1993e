"""Customer churn and revenue prediction over a 90-day horizon.

Both models train on a historical snapshot: features are computed as of 90 days before the cutoff, and labels
cover the period from then to the cutoff. This prevents data after the cutoff from leaking into predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions import money
from tallymart.models.linear import LinearModel, fit_linear_model
from tallymart.models.quality import report_quality
from tallymart.operators.grouping import drop_null_rows
from tallymart.operators.lineage import materialize
from tallymart.sources.schemas import CUSTOMERS, SALES, SEGMENTS
from tallymart.sources.warehouse import Warehouse

CUTOFF = date(2025, 3, 31)
HORIZON_DAYS = 90
LOOKBACK_DAYS = 365

CHURN_MODEL = "churn_model"
CHURN_SCORES = "churn_scores"
VALUE_MODEL = "clv_model"
VALUE_SCORES = "clv_scores"

_CHURN_FEATURES = {
    "log_recency": "log1p(recency_days)",
    "log_recent_purchases": "log1p(recent_purchases)",
    "log_habit_purchases": "log1p(habit_purchases)",
    "log_observed_days": "ln(observed_days)",
    "log_missed_purchases": "log1p(missed_purchases)",
    **{
        f"is_{segment.lower()}": f"double(segment <=> '{segment}')"
        for segment in SEGMENTS
    },
}

# These features scale linearly with customer size, so the model extrapolates to very large accounts.
_VALUE_FEATURES = {
    "run_rate": f"still_buying * greatest(habit_revenue, 0) * {HORIZON_DAYS} / observed_days",
    "expected_purchases": f"still_buying * habit_purchases * {HORIZON_DAYS} / observed_days",
    "recent_spend": "double(greatest(recent_revenue, 0))",
}


def customer_snapshots(
    sales: DataFrame,
    customers: DataFrame,
    cutoffs: Sequence[date],
    habit_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build point-in-time features at each `cutoff` for every known customer with a purchase by that date.

    Purchase rate uses a lookback window of `habit_days`; recency uses the full history.
    `churned` and `actual_revenue` are labels for the following 90 days, not features.
    """
    recent_filter, lookback_filter = (
        f"age BETWEEN 0 AND {days - 1}" for days in (HORIZON_DAYS, habit_days)
    )
    history = (
        drop_null_rows(sales, "customer_id", "invoice_date")
        .groupBy("customer_id", "invoice_date")
        .agg(F.sum("line_total").alias("revenue"))
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn("age", F.datediff("cutoff", "invoice_date"))
        .filter(F.col("age") >= -HORIZON_DAYS)
        .groupBy("customer_id", "cutoff")
        .agg(
            F.expr("min(age) FILTER (WHERE age >= 0)").alias("recency_days"),
            # Add 30 days so a very recent first purchase does not inflate the purchase rate.
            F.expr(f"least(max(age), {habit_days}) + 30").alias("observed_days"),
            F.expr(f"count_if({recent_filter})").alias("recent_purchases"),
            F.expr(f"count_if({lookback_filter})").alias("habit_purchases"),
            money.total_or_zero("revenue", where=recent_filter).alias("recent_revenue"),
            money.total_or_zero("revenue", where=lookback_filter).alias(
                "habit_revenue"
            ),
            money.total_or_zero("revenue", where="age >= 0").alias("past_revenue"),
            money.total_or_zero("revenue", where="age < 0").alias("actual_revenue"),
            F.expr("min(age) >= 0").alias("churned"),
        )
    )
    return (
        history.filter("recency_days IS NOT NULL")
        .join(customers.select("customer_id", "segment"), "customer_id")
        .withColumn(
            "missed_purchases", F.expr("recency_days * habit_purchases / observed_days")
        )
        .withColumn("still_buying", F.expr("1 / (1 + pow(missed_purchases / 3, 2))"))
        .withColumns(
            {
                name: F.expr(sql)
                for name, sql in (_CHURN_FEATURES | _VALUE_FEATURES).items()
            }
        )
    )


def train_churn_model(train_df: DataFrame) -> LinearModel:
    """Fit a logistic regression for churn (no purchases in 90 days) on a labelled snapshot."""
    return fit_linear_model(
        train_df, list(_CHURN_FEATURES), F.col("churned"), "binomial"
    )


def score_churn(snapshot: DataFrame, model: LinearModel) -> DataFrame:
    """Compute each customer's `churn_probability` with a fitted model."""
    probability = 1 / (1 + F.exp(-model.score()))
    return snapshot.select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def train_value_model(train_df: DataFrame) -> LinearModel:
    """Fit a linear regression for 90-day revenue on a labelled snapshot.

    Revenue variance grows with purchase count, so customers are down-weighted by their expected purchases.
    """
    weight = 1 / (1 + F.col("expected_purchases"))
    return fit_linear_model(
        train_df, list(_VALUE_FEATURES), F.col("actual_revenue"), "gaussian", weight
    )


def score_value(snapshot: DataFrame, model: LinearModel) -> DataFrame:
    """Compute each customer's `predicted_revenue` with a fitted model."""
    predicted = F.greatest(model.score(), F.lit(0.0))
    return snapshot.select(
        "customer_id",
        "past_revenue",
        "actual_revenue",
        predicted.alias("predicted_revenue"),
    )


def churn_prediction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    train: bool = True,
    habit_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Predict each customer's probability of making no purchases in the 90 days after the cutoff.

    Saves the model, scores and evaluation metrics against actual outcomes. If `train` is false, uses
    the existing model in the output folder.
    """
    warehouse = Warehouse(spark, source)
    target = warehouse.output(output, "churn")
    train_df, scoring_df = _build_train_and_score_snapshots(
        warehouse, cutoff, habit_days
    )
    if train:
        train_churn_model(train_df).save(target, CHURN_MODEL)
    model = LinearModel.load(target, CHURN_MODEL)
    scores = target.write(CHURN_SCORES, score_churn(scoring_df, model))

    eval_df = scores.selectExpr("double(churned) AS label", "churn_probability")
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", numBins=0
    ).evaluate(eval_df)
    metrics = eval_df.agg(
        F.count("*").alias("customers"),
        F.avg("label").alias("churned_share"),
        F.avg("churn_probability").alias("mean_probability"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )
    report_quality(target, CHURN_SCORES, metrics)
    return scores


def clv_prediction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    train: bool = True,
    habit_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Predict each customer's revenue in the 90 days after the cutoff.

    Saves the model, scores and error metrics, including a mean-prediction baseline. If `train` is false,
    uses the existing model in the output folder.
    """
    warehouse = Warehouse(spark, source)
    target = warehouse.output(output, "customer-value")
    train_df, scoring_df = _build_train_and_score_snapshots(
        warehouse, cutoff, habit_days
    )
    if train:
        train_value_model(train_df).save(target, VALUE_MODEL)
    model = LinearModel.load(target, VALUE_MODEL)
    scores = target.write(VALUE_SCORES, score_value(scoring_df, model))

    eval_df = scores.selectExpr(
        "double(actual_revenue) AS actual", "predicted_revenue AS predicted"
    )
    metrics = eval_df.withColumn(
        "mean", eval_df.agg(F.avg("actual")).scalar()
    ).selectExpr(
        "count(*) AS customers",
        "sum(actual) AS actual_total",
        "sum(predicted) AS predicted_total",
        "avg(abs(predicted - actual)) AS mean_absolute_error",
        "avg(abs(mean - actual)) AS baseline_absolute_error",
    )
    report_quality(target, VALUE_SCORES, metrics)
    return scores


def _build_train_and_score_snapshots(
    warehouse: Warehouse, cutoff: date, habit_days: int
) -> list[DataFrame]:
    """Build the training and scoring snapshots in a single pass over the sales table."""
    cutoffs = [cutoff - timedelta(HORIZON_DAYS), cutoff]
    snapshots = materialize(
        customer_snapshots(
            warehouse.read(SALES), warehouse.read(CUSTOMERS), cutoffs, habit_days
        )
    )
    return [
        snapshots.filter(F.col("cutoff") == snapshot_date) for snapshot_date in cutoffs
    ]
