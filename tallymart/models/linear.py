"""Generalised linear models that are fitted by MLlib, stored as a small table and scored as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.sources.literals import create_literal_df
from tallymart.sources.warehouse import Warehouse

RIDGE_PENALTY = 1e-4

_INTERCEPT = "(intercept)"
_SCHEMA = "feature string, weight double"


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        return sum(
            (F.col(name) * weight for name, weight in sorted(self.weights.items())),
            F.lit(self.intercept),
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        warehouse.write(
            name,
            create_literal_df(
                warehouse.spark,
                [(_INTERCEPT, self.intercept), *self.weights.items()],
                _SCHEMA,
            ),
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> LinearModel:
        weights = dict(warehouse.read_as(name, StructType.fromDDL(_SCHEMA)).collect())
        return cls(weights.pop(_INTERCEPT), weights)


def fit_linear_model(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    family: Literal["binomial", "gaussian"],
    weight: Column | None = None,
) -> LinearModel:
    """Fit a logistic or least-squares model, or an intercept-only model if the label or all features are constant.

    The input is scanned once per iteration, so it should be materialized.
    """
    weight = F.lit(1.0) if weight is None else weight
    training_df = df.select(
        *feature_cols, label.cast("double").alias("label"), weight.alias("weight")
    )
    summary = training_df.selectExpr(
        "count(*) AS examples",
        "coalesce(sum(label), 0) AS label_sum",
        *[f"min({name}) < max({name}) AS {name}" for name in (*feature_cols, "label")],
    ).first()
    non_constant_cols = [name for name in feature_cols if summary[name]]
    if not (non_constant_cols and summary.label):
        return LinearModel(
            _mean_only_intercept(summary.examples, summary.label_sum, family), {}
        )

    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-3
    )
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector(F.array(*non_constant_cols)))
    )
    weights = dict(
        zip(non_constant_cols, map(_round_weight, model.coefficients), strict=True)
    )
    return LinearModel(_round_weight(model.intercept), weights)


def _mean_only_intercept(num_examples: int, label_sum: float, family: str) -> float:
    if family == "binomial":
        return math.log((label_sum + 1) / (num_examples - label_sum + 1))
    return label_sum / max(num_examples, 1)


def _round_weight(weight: float) -> float:
    """Round to six significant digits, since the trailing digits depend on the summation order across tasks."""
    return float(f"{weight:.6g}")
