"""Revenue forecasts: by day and category for the next month, and by month for the rest of the year."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions import money, periods
from tallymart.models.quality import report_quality
from tallymart.operators.grouping import drop_null_rows
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import materialize
from tallymart.plans.budget import with_budget_month
from tallymart.sources.schemas import BUDGET, PRODUCTS, SALES
from tallymart.sources.warehouse import Warehouse, read_tables

DAILY_FORECAST = "revenue_forecast"
CUTOFF = date(2025, 5, 31)

LEVEL_HALF_LIFE_WEEKS = 4
# Number of sales lines at which a category's weekday seasonality gets the same weight as the global seasonality.
PATTERN_PRIOR_LINES = 20_000


def forecast_daily_revenue(
    sales: DataFrame, products: DataFrame, cutoff: date = CUTOFF, days: int = 30
) -> DataFrame:
    """Forecast each category's revenue for the `days` after `cutoff`, using sales up to the cutoff.

    The forecast is an exponentially weighted weekly level, distributed by weekday seasonality. The result also
    includes the actual revenue and a seasonal naive `baseline`: the same weekday in the last week of history.
    """
    daily_revenue = materialize(
        lookup(sales, drop_null_rows(products, "category"), "product_id")
        .filter(F.col("invoice_date") <= cutoff + timedelta(days))
        .groupBy("category", F.col("invoice_date").alias("day"))
        .agg(
            F.count("*").alias("lines"),
            money.total_or_zero("line_total").alias("actual"),
        )
    )
    horizon = F.sequence(F.lit(cutoff + timedelta(1)), F.lit(cutoff + timedelta(days)))
    return (
        _weekday_forecasts(daily_revenue.filter(F.col("day") <= cutoff), cutoff)
        .withColumn(
            "day",
            F.explode(
                F.filter(horizon, lambda day: F.weekday(day) == F.col("weekday"))
            ),
        )
        .join(daily_revenue, ["category", "day"], "left")
        .select("category", "day", "actual", "baseline", "forecast")
        .fillna(0)
    )


def _weekday_forecasts(history: DataFrame, cutoff: date) -> DataFrame:
    """Return one forecast per category and weekday, including weekdays on which the category had no sales."""
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_WEEKS)
    weekday_stats = (
        history.withColumn("weeks_ago", F.floor(periods.days_before(cutoff, "day") / 7))
        .withColumn("weekday", F.expr("explode(sequence(0, 6))"))
        .withColumn("revenue", F.expr("IF(weekday(day) = weekday, actual, 0)"))
        .groupBy("category", "weekday")
        .agg(
            F.sum("lines").alias("lines"),
            (F.max("weeks_ago") + 1).alias("weeks"),
            money.total_or_zero("revenue", where="weeks_ago = 0").alias("baseline"),
            money.total_or_zero("greatest(revenue, 0)").alias("sold"),
            money.total(
                f"CAST(revenue * pow({decay}D, weeks_ago) AS decimal(38,6))"
            ).alias("decayed"),
        )
    )
    by_category = Window.partitionBy("category")
    by_weekday = Window.partitionBy("weekday")
    overall = Window.partitionBy()
    level = (
        F.sum("decayed").over(by_category) * (1 - decay) / (1 - F.pow(decay, "weeks"))
    )
    global_share = F.try_divide(
        F.sum("sold").over(by_weekday), F.sum("sold").over(overall)
    )
    category_share = F.coalesce(
        F.try_divide("sold", F.sum("sold").over(by_category)), global_share
    )
    weight = F.col("lines") / (F.col("lines") + PATTERN_PRIOR_LINES)
    forecast = F.greatest(
        level * (weight * category_share + (1 - weight) * global_share), F.lit(0.0)
    )
    return weekday_stats.select(
        "category", "weekday", "baseline", forecast.alias("forecast")
    )


def revenue_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    days: int = 30,
) -> DataFrame:
    """Forecast daily revenue per category a month ahead, and write it with forecast and baseline error metrics."""
    warehouse = Warehouse(spark, source)
    target = warehouse.output(output, "forecast")
    forecast = forecast_daily_revenue(
        warehouse.read(SALES), warehouse.read(PRODUCTS), cutoff, days
    )
    saved_forecast = target.write(DAILY_FORECAST, forecast)
    error_metrics = saved_forecast.selectExpr(
        "sum(abs(forecast - actual)) AS forecast_absolute_error",
        "double(sum(abs(baseline - actual))) AS baseline_absolute_error",
    )
    report_quality(target, DAILY_FORECAST, error_metrics)
    return saved_forecast


def year_outlook(
    sales: DataFrame,
    budget: DataFrame,
    as_of: date = periods.REPORTING_DATE,
    leeway: float = 0.5,
) -> DataFrame:
    """Compare the budget with actuals (closed months) or a forecast (open months) for the year of `as_of`.

    The forecast averages two estimates: the same month last year plus this year's average year-over-year change,
    and the trailing twelve-month average. It is clamped to the range of the trailing twelve months, with each
    bound widened by the fraction `leeway`. The budget is never an input to the forecast.
    """
    is_closed = f"month <= {as_of.month if (as_of + timedelta(1)).day == 1 else as_of.month - 1}"
    monthly_revenue = (
        with_budget_month(
            sales.filter(
                F.col("invoice_date").between(date(as_of.year - 1, 1, 1), as_of)
            )
        )
        .groupBy("month")
        .agg(
            money.total_or_zero("line_total", where=f"year = {as_of.year}").alias(
                "this_year"
            ),
            money.total_or_zero("line_total", where=f"year < {as_of.year}").alias(
                "last_year"
            ),
        )
    )
    monthly_budget = (
        budget.filter(f"year = {as_of.year}")
        .groupBy("month")
        .agg(money.total("budget_amount").alias("budget"))
    )
    months = sales.sparkSession.range(1, 13, numPartitions=1).selectExpr(
        "int(id) AS month"
    )
    year_window = Window.partitionBy()
    trailing_revenue = F.expr(f"IF({is_closed}, this_year, last_year)")
    avg_yoy_change = F.coalesce(
        F.avg(F.expr(f"IF({is_closed}, this_year - last_year, NULL)")).over(
            year_window
        ),
        F.lit(0),
    )
    lower_bound = f"ceil(low - abs(low) * {leeway:.4f}, 2)"
    upper_bound = f"floor(high + abs(high) * {leeway:.4f}, 2)"
    clamped_estimate = f"least(greatest(estimate, {lower_bound}), {upper_bound})"
    return (
        months.join(monthly_revenue, "month", "left")
        .join(monthly_budget, "month", "left")
        .fillna(0)
        .withColumns(
            {
                "estimate": (
                    F.col("last_year")
                    + avg_yoy_change
                    + F.avg(trailing_revenue).over(year_window)
                )
                / 2,
                "low": F.min(trailing_revenue).over(year_window),
                "high": F.max(trailing_revenue).over(year_window),
            }
        )
        .selectExpr(
            "month",
            "budget",
            f"IF({is_closed}, this_year, NULL) AS actual",
            f"IF({is_closed}, NULL, CAST({clamped_estimate} AS {money.MONEY})) AS forecast",
        )
        .withColumn("outlook", F.coalesce("actual", "forecast"))
        .withColumn(
            "ytd_variance",
            F.sum(F.expr("outlook - budget")).over(year_window.orderBy("month")),
        )
    )


def budget_actual_forecast(
    spark: SparkSession,
    source: str,
    as_of: date = periods.REPORTING_DATE,
    leeway: float = 0.5,
) -> DataFrame:
    """Return the full-year outlook: budget vs. actuals for closed months and budget vs. forecast for open months."""
    return year_outlook(*read_tables(spark, source, SALES, BUDGET), as_of, leeway)
