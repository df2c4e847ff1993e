"""Date expressions for monthly and quarterly reporting.

Rows are grouped by period start date, and text labels are applied only after aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default as-of date for recency and churn calculations.
REPORTING_DATE = date(2025, 6, 30)


def month_start(date_col: Column | str = "invoice_date") -> Column:
    return F.trunc(date_col, "month")


def quarter_start(date_col: Column | str = "invoice_date") -> Column:
    return F.trunc(date_col, "quarter")


def year_label(date_col: Column | str) -> Column:
    """Format a date as a year label, such as '2024'."""
    return F.date_format(date_col, "yyyy")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a month label, such as '2024-03'."""
    return F.date_format(date_col, "yyyy-MM")


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def days_before(as_of: date, date_col: Column | str) -> Column:
    """Return the number of days from `date_col` to `as_of`; negative for dates after `as_of`."""
    return F.datediff(F.lit(as_of), date_col)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to its yyyyMMdd integer key in the date dimension."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
