"""Fit small classifiers on a bounded sample of labelled documents."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm.tasks import select_texts_with_id, materialize_and_cleanup
from tallymart.operators.grouping import union_all
from tallymart.operators.lineage import release


class Examples(NamedTuple):
    """Training texts, their 0/1 labels, and sample weights with mean 1 that restore the true class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
) -> Examples:
    """Collect a stratified sample of full texts in id hash order, up to `max_documents` and `max_bytes` per label.

    Null texts and labels other than 0 and 1 are excluded. Documents are deduplicated by id, keeping the highest label.
    """
    texts = select_texts_with_id(docs).filter(F.octet_length("text") <= max_bytes)
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    doc_sizes = (
        texts.select("doc_id", F.octet_length("text").alias("size"))
        .groupBy("doc_id")
        .max("size")
    )
    doc_sizes = materialize_and_cleanup(
        doc_sizes.join(valid_labels.groupBy("doc_id").max("label"), "doc_id").toDF(
            "doc_id", "size", "label"
        )
    )
    class_counts = np.array(
        doc_sizes.agg(
            F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
        ).first()
    )

    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    candidates = union_all(
        doc_sizes.filter(F.col("label") == label)
        .orderBy(*sort_keys)
        .limit(max_documents)
        for label in (0, 1)
    )
    selected = candidates.withColumn(
        "so_far", F.sum("size").over(Window.partitionBy("label").orderBy(*sort_keys))
    )
    selected = F.broadcast(
        selected.filter(F.col("so_far") <= max_bytes).select("doc_id", "label")
    )
    sample = (
        texts.join(selected, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    table = sample.toArrow().sort_by("doc_id")
    release(doc_sizes)

    sample_labels = table["label"].to_numpy()
    weights = (
        class_counts[sample_labels]
        / np.bincount(sample_labels, minlength=2)[sample_labels]
    )
    return Examples(
        table["text"].combine_chunks(),
        sample_labels,
        weights * len(sample_labels) / max(weights.sum(), 1),
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression and return its coefficients and loss; all zero for empty input."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        loss = (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + penalty / 2 * coefficients @ coefficients
        )
        return (
            loss,
            features.T @ (weights * (sigmoid(log_odds) - labels))
            + penalty * coefficients,
        )

    return minimise(objective, np.zeros(features.shape[1]))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iter: int = 100,
) -> tuple[np.ndarray, float]:
    """Minimise a convex `objective` that returns (value, gradient) using L-BFGS. Returns the final point and value."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        if -gradient @ step < 1e-7 * (1 + abs(value)):
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point, value


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
