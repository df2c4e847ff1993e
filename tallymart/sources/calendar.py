"""The calendar dimension, generated from a date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Date range of the default calendar, inclusive.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 12, 31)


def build_calendar_sql(
    start_date: date = FIRST_DAY, end_date: date = LAST_DAY, fiscal_start_month: int = 1
) -> str:
    """Return the SQL query run by `build_calendar`, for use in view definitions."""
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError(
            f"fiscal_start_month must be from 1 to 12, not {fiscal_start_month}"
        )
    return f"""
        SELECT year(day) * 10000 + month(day) * 100 + day(day) AS date_key,
               day AS full_date,
               year(day) AS year,
               quarter(day) AS quarter,
               month(day) AS month,
               date_format(day, 'MMMM') AS month_name,
               weekofyear(day) AS week_iso,
               weekday(day) AS day_of_week,
               date_format(day, 'EEEE') AS day_name,
               int(weekday(day) >= 5) AS is_weekend,
               year(add_months(day, {1 - fiscal_start_month})) AS fiscal_year,
               quarter(add_months(day, {1 - fiscal_start_month})) AS fiscal_quarter
        FROM (
            SELECT date_add(DATE '{start_date.isoformat()}', int(id)) AS day
            FROM range(0, {(end_date - start_date).days + 1}, 1, 1)
        )
    """


def build_calendar(
    spark: SparkSession,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    fiscal_start_month: int = 1,
) -> DataFrame:
    """Return one row per date. Monday is day 0, and a fiscal year is named after the year in which it starts."""
    return spark.sql(build_calendar_sql(start_date, end_date, fiscal_start_month))


def build_calendar_for_sales(
    sales_df: DataFrame, fiscal_start_month: int = 1
) -> DataFrame:
    """Return the default calendar, extended by whole years to cover every invoice date."""
    min_date, max_date = sales_df.agg(
        F.min("invoice_date"), F.max("invoice_date")
    ).first()
    start_year = min(FIRST_DAY, min_date or FIRST_DAY).year
    end_year = max(LAST_DAY, max_date or LAST_DAY).year
    return build_calendar(
        sales_df.sparkSession,
        date(start_year, 1, 1),
        date(end_year, 12, 31),
        fiscal_start_month,
    )
