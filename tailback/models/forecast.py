"""Forecast the date-by-hour impact table.

The forecast is the historical median for each weekday and hour, scaled by the ratio of recent daily
totals to their weekday medians. Medians are used throughout because outliers such as storm days
would inflate means.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    median,
    weekday,
)

from tailback.operators.scoping import DateWindow
from tailback.operators.summaries import (
    daily_hour_impact,
    unpivot_hours,
    with_day_total,
)

RECENT_DAYS = 56


def build_hourly_series(facts: DataFrame, period: DateWindow) -> DataFrame:
    """Return ``actual_impact`` and ``day_impact`` for each hour of a period, zero-filling gaps."""
    calendar = facts.sparkSession.range(len(period.days), numPartitions=1).select(
        date_add(lit(period.first_day), col("id").cast("int")).alias("date_et")
    )
    period_facts = facts.where(
        f"start_date_et BETWEEN TIMESTAMP_NTZ '{period.first_day} 00:00:00'"
        f" AND TIMESTAMP_NTZ '{period.last_day} 23:59:59.999999'"
    )
    matrix = calendar.join(daily_hour_impact(period_facts), "date_et", "left")
    return unpivot_hours(with_day_total(matrix, "day_impact"), "actual_impact").fillna(
        0.0
    )


def forecast(series: DataFrame, first_day: date) -> DataFrame:
    """Return the hours from ``first_day`` on, with ``forecast_impact`` based on earlier data."""
    series = series.withColumn("weekday", weekday("date_et"))
    history = series.where(col("date_et") < first_day)
    medians = history.groupBy("weekday", "hour").agg(
        median("actual_impact").alias("typical")
    )
    scale_factor = (
        history.where("hour = 0")
        .withColumn(
            "typical_day", median("day_impact").over(Window.partitionBy("weekday"))
        )
        .where(datediff(lit(first_day), "date_et") <= RECENT_DAYS)
        .agg(expr("coalesce(median(try_divide(day_impact, typical_day)), 1d)"))
    )
    predicted = greatest(col("typical") * scale_factor.scalar(), lit(0.0))
    return (
        series.where(col("date_et") >= first_day)
        .join(medians, ["weekday", "hour"], "left")
        .select("date_et", "hour", "actual_impact", predicted.alias("forecast_impact"))
    )


def evaluate_forecast(
    series: DataFrame, forecasts: DataFrame, first_day: date
) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of the historical mean."""
    historical_mean = series.where(col("date_et") < first_day).agg(avg("actual_impact"))
    return forecasts.withColumn("baseline", historical_mean.scalar()).agg(
        count("*").alias("hours"),
        expr("avg(abs(forecast_impact - actual_impact)) AS model_error"),
        expr("avg(abs(baseline - actual_impact)) AS baseline_error"),
    )
