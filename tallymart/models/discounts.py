"""Estimate the effect of discounts on purchase quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.money import snap_to_zero
from tallymart.operators.joins import lookup
from tallymart.sources.schemas import CUSTOMERS, PRODUCTS, SALES
from tallymart.sources.warehouse import read_tables


def fit_discount_response(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Fit an OLS regression of ln(quantity) on discount for each category and segment with varying discounts.

    All regressions are fitted in one aggregation of running moments, so no group is collected in memory. A slope
    of 0.01 means about 1% more units per percentage point of discount.
    """
    lines = sales.filter("quantity > 0 AND discount_pct IS NOT NULL")
    log_quantity = F.ln("quantity")
    quantity_varies = F.min("quantity") < F.max("quantity")
    regression_exprs = {
        "intercept": F.regr_intercept(log_quantity, "discount_pct"),
        "slope": F.when(
            quantity_varies, F.regr_slope(log_quantity, "discount_pct")
        ).otherwise(0.0),
        "r_squared": F.when(quantity_varies, F.regr_r2(log_quantity, "discount_pct")),
    }
    return (
        lookup(lookup(lines, products, "product_id"), customers, "customer_id")
        .groupBy("category", "segment")
        .agg(
            F.count("*").alias("line_count"),
            *[
                snap_to_zero(expr, 1e-12).alias(name)
                for name, expr in regression_exprs.items()
            ],
            (F.min("discount_pct") < F.max("discount_pct")).alias("can_be_fitted"),
        )
        .filter("can_be_fitted")
        .drop("can_be_fitted")
    )


def discount_response(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the effect of discounts on purchase quantity, per category and customer segment."""
    return fit_discount_response(
        *read_tables(spark, source, SALES, PRODUCTS, CUSTOMERS)
    )
