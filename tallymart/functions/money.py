"""Exact arithmetic on monetary amounts.

Amounts are decimals throughout, so totals do not depend on partitioning. Ties round away from zero
(HALF_UP), and division by zero returns null. Operands are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"

# Null if either amount is null, so a line with a missing cost is not counted as pure profit.
LINE_PROFIT = "line_total - cost_total"


def total(amount: str) -> Column:
    """Sum an amount, returning null if there are no non-null values."""
    return F.expr(f"CAST(sum({amount}) AS {MONEY})")


def total_or_zero(amount: str, where: str | None = None) -> Column:
    """Sum an amount, optionally filtered by `where`, returning 0 if there are no non-null values."""
    amount_sql = f"CASE WHEN {where} THEN {amount} END" if where else amount
    return F.expr(f"CAST(coalesce(sum({amount_sql}), 0) AS {MONEY})")


def ratio_sql(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return SQL that divides and rounds once, to `scale` decimal places (at most five).

    Spark's decimal division already rounds, so double rounding would turn 0.0049999 into 0.01. Subtracting
    the remainder first truncates the quotient to `scale + 1` decimal places, which then rounds correctly.
    """
    step = f"0.{'0' * scale}1"
    remainder = f"try_mod({numerator}, ({denominator}) * {step})"
    return f"round(try_divide(({numerator}) - {remainder}, {denominator}), {scale})"


def percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded to one decimal place."""
    return f"CAST({ratio_sql(f'({numerator}) * 100', denominator, 1)} AS double)"


def average_sql(amount: str, count: str) -> str:
    """Return SQL for the average amount per unit, rounded to cents."""
    return f"CAST({ratio_sql(amount, count)} AS {MONEY})"


def ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Return a ratio as a double, rounded to `scale` decimal places."""
    return F.expr(f"CAST({ratio_sql(numerator, denominator, scale)} AS double)")


def percent(numerator: str, denominator: str) -> Column:
    """Return a percentage rounded to one decimal place."""
    return F.expr(percent_sql(numerator, denominator))


def growth_percent(current: str, previous: str) -> Column:
    """Return the percentage change from `previous` to `current`, rounded to one decimal place."""
    return percent(f"({current}) - ({previous})", previous)


def average(amount: str, count: str) -> Column:
    """Return the average amount per unit, rounded to cents."""
    return F.expr(average_sql(amount, count))


def discounted_total(unit_price: str, quantity: str, discount_pct: str) -> Column:
    """Return an invoice line's revenue after discount, rounded to cents. A null discount is treated as zero."""
    cents = f"round({unit_price} * {quantity} * (100 - coalesce({discount_pct}, 0)))"
    return F.expr(f"CAST({cents} * 0.01 AS {MONEY})")


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values within `tolerance` of zero with 0 to remove floating-point noise."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)
