"""Forecast four weeks of daily sales per country as its recent level times a weekday factor.

Both components are medians. A single pricing error can multiply a day's sales, and the forecast is
meant to expose such outliers, so it must be robust to them. However, the median is 0 for countries
with sparse sales, so the expected total for the period is computed separately from means.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_aliased_columns
from tillbook.functions.measures import summarize
from tillbook.functions.money import cents, zero_if_null
from tillbook.jobs.running import export_all, resolve_output_folder
from tillbook.operators.joins import attach_scalar_columns
from tillbook.plans.cleaning import read_report_lines
from tillbook.sources.scratch import materialize

CUTOFF = date(2024, 11, 12)
HORIZON_DAYS = 28
LEVEL_DAYS = 28
SEASONALITY_WEEKS = 26


def daily_sales(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate completed sales per country and ``day``, the offset in days from the cutoff."""
    completed = transactions.filter(f"{m.IS_COMPLETED} AND country IS NOT NULL")
    with_day = derive(
        completed, day=f"datediff(CAST(invoice_date AS date), DATE '{cutoff}')"
    )
    return summarize(
        with_day,
        "country",
        "day",
        sales=f"CAST({cents(zero_if_null(m.COMPLETED_SALES))} AS double)",
    )


def compute_weekday_factors(
    history: DataFrame, pattern_weeks: int = SEASONALITY_WEEKS
) -> DataFrame:
    """Return one row of ``factors``: each weekday's median ratio to its week's mean daily sales.

    All countries are pooled because most are too sparse to estimate their own seasonality.
    """
    weekday_sums = {
        f"day{n}": f"sum(if(pmod(day, 7) = {n}, sales, 0))" for n in range(7)
    }
    weekly = (
        history.filter(f"day >= {-7 * pattern_weeks}")
        .groupBy(*to_aliased_columns(week="floor(day / 7)"))
        .agg(*to_aliased_columns(mean_day="sum(sales) / 7", **weekday_sums))
    )
    medians = (
        f"coalesce(median(try_divide({day}, mean_day)), 1)" for day in weekday_sums
    )
    return weekly.selectExpr(f"array({', '.join(medians)}) AS factors")


def forecast_sales(
    daily: DataFrame,
    cutoff: date,
    level_days: int = LEVEL_DAYS,
    pattern_weeks: int = SEASONALITY_WEEKS,
) -> DataFrame:
    """Return actual, forecast and baseline sales per forecast day and country with prior sales.

    The baseline (``yardstick_sales``) is the mean of the last four weeks, which the forecast
    should outperform.
    """
    first_day = -max(level_days, HORIZON_DAYS)
    date_spine = (
        daily.filter("day < 0")
        .select("country")
        .distinct()
        .selectExpr(
            "country", f"explode(sequence({first_day}, {HORIZON_DAYS - 1})) AS day"
        )
    )
    zero_filled = date_spine.join(daily, ["country", "day"], "left").fillna(
        {"sales": 0.0}
    )
    factors = compute_weekday_factors(daily.filter("day < 0"), pattern_weeks)
    with_factor = derive(
        attach_scalar_columns(zero_filled, factors), factor="factors[pmod(day, 7)]"
    )
    in_level_period, in_baseline_period = (
        f"day BETWEEN {-n_days} AND -1" for n_days in (level_days, HORIZON_DAYS)
    )
    country_window = "OVER (PARTITION BY country)"
    with_level = derive(
        with_factor,
        level=f"percentile(if({in_level_period}, try_divide(sales, factor), NULL), 0.5) {country_window}",
        yardstick_sales=f"avg(if({in_baseline_period}, sales, NULL)) {country_window}",
    )
    return with_level.filter("day >= 0").selectExpr(
        "country",
        f"date_add(DATE '{cutoff}', day) AS sales_date",
        "sales AS actual_sales",
        "round(coalesce(level * factor, 0), 2) AS forecast_sales",
        "yardstick_sales",
    )


def period_totals(
    daily: DataFrame, pattern_weeks: int = SEASONALITY_WEEKS
) -> DataFrame:
    """Return expected and actual total sales per country over the forecast horizon.

    Expected sales use the daily mean over the last ``pattern_weeks``. The lookback extends to the
    country's last sale if that is older, so no country with prior sales gets an expected total of 0.
    """
    history_length = daily.selectExpr("-min(day) AS known_days")
    last_sale_day = "max(if(day < 0, day, NULL)) OVER (PARTITION BY country)"
    with_lookback = derive(
        attach_scalar_columns(daily, history_length),
        span=f"greatest(least({7 * pattern_weeks}, known_days), -{last_sale_day})",
    )
    daily_mean = "sum(if(day BETWEEN -span AND -1, sales / span, NULL))"
    return summarize(
        with_lookback,
        "country",
        expected_sales=f"round({HORIZON_DAYS} * {daily_mean}, 2)",
        actual_sales=f"round(sum(if(day BETWEEN 0 AND {HORIZON_DAYS - 1}, sales, 0)), 2)",
    ).filter("expected_sales IS NOT NULL")


def daily_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    level_days: int = LEVEL_DAYS,
    pattern_weeks: int = SEASONALITY_WEEKS,
) -> DataFrame:
    """Forecast four weeks of daily sales per country for comparison with reported figures."""
    daily = materialize(daily_sales(read_report_lines(spark, data_dir), cutoff))
    forecast = materialize(forecast_sales(daily, cutoff, level_days, pattern_weeks))
    metrics = forecast.selectExpr(
        "sum(abs(forecast_sales - actual_sales)) AS forecast_absolute_error",
        "sum(abs(yardstick_sales - actual_sales)) AS yardstick_absolute_error",
    )
    exports = {"quality": metrics, "period_totals": period_totals(daily, pattern_weeks)}
    export_all(exports, f"{resolve_output_folder(spark, output)}/daily_sales_forecast")
    return forecast.drop("yardstick_sales")
