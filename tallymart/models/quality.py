"""Reporting of model evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tallymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def report_quality(target: Warehouse, table_name: str, metrics: DataFrame) -> None:
    """Write a single row of metrics to `<table_name>_quality`, alongside the model's output table, and log it."""
    saved_metrics = target.write(f"{table_name}_quality", metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("quality of %s: %s", table_name, saved_metrics.first().asDict())
