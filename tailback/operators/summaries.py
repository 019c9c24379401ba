"""Date-by-hour summaries of wide rows.

Rows are always aggregated in wide format and then unpivoted. Unpivoting first would give the same
result but aggregate 24 times as many rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tailback.schemas import HOUR_COLUMNS, HOURS

COUNT_COLUMNS = ["date_et", "total_count", "hour", "count"]
IMPACT_COLUMNS = ["date_et", "total_impact_factor", "hour", "impact_factor"]
COUNT_CELLS = [f"n{hour}" for hour in HOURS]


def hourly_count_aggs(aliases: Sequence[str] = HOUR_COLUMNS) -> list[Column]:
    """Build 24 aggregates that count the non-null, non-zero values in each hour column."""
    return [
        expr(f"count(if({hour_col} != 0, 1, NULL)) AS {alias}")
        for hour_col, alias in zip(HOUR_COLUMNS, aliases)
    ]


def hourly_sum_aggs() -> list[Column]:
    """Build 24 aggregates that sum each hour column, treating nulls as 0."""
    return [
        expr(f"sum(coalesce({hour_col}, 0d)) AS {hour_col}")
        for hour_col in HOUR_COLUMNS
    ]


def with_local_date(wide: DataFrame, as_text: bool = False) -> DataFrame:
    """Add the local start date ``date_et``, as an ISO string if ``as_text`` is set."""
    day = col("start_date_et").cast("date")
    return wide.withColumn("date_et", day.cast("string") if as_text else day)


def filter_dated_rows(wide: DataFrame) -> DataFrame:
    """Keep rows with a non-null local start time and add ``date_et``."""
    return with_local_date(wide.where("start_date_et IS NOT NULL"))


def daily_hour_counts(wide: DataFrame) -> DataFrame:
    """Return one row per date, where ``hN`` counts the occurrences active in hour N."""
    return filter_dated_rows(wide).groupBy("date_et").agg(*hourly_count_aggs())


def daily_hour_impact(wide: DataFrame) -> DataFrame:
    """Return one row per date, where ``hN`` is the total impact in hour N."""
    return filter_dated_rows(wide).groupBy("date_et").agg(*hourly_sum_aggs())


def with_day_total(daily_df: DataFrame, total_col: str) -> DataFrame:
    """Add ``total_col``, the sum of the 24 hour columns, treating nulls as 0."""
    return daily_df.withColumn(
        total_col,
        expr(" + ".join(f"coalesce({hour_col}, 0)" for hour_col in HOUR_COLUMNS)),
    )


def order_by_date(daily_df: DataFrame) -> DataFrame:
    """Sort a daily summary by date for presentation."""
    return daily_df.orderBy("date_et")


def unpivot_hours(
    df: DataFrame, value_name: str, hour_cols: Sequence[str] = HOUR_COLUMNS
) -> DataFrame:
    """Unpivot the 24 hour columns into ``hour`` and ``value_name``, keeping zeros and nulls."""
    id_cols = [f"`{name}`" for name in df.columns if name not in hour_cols]
    values_sql = ", ".join(f"`{hour_col}`" for hour_col in hour_cols)
    return df.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (hour, `{value_name}`)"
    )


def count_table(wide: DataFrame) -> DataFrame:
    """Return 24 rows per date with hourly occurrence counts and total daily occurrence-hours."""
    daily_df = with_day_total(daily_hour_counts(wide), "total_count")
    return unpivot_hours(daily_df, "count").selectExpr(
        "date_et", "int(total_count) AS total_count", "hour", "int(count) AS count"
    )


def impact_table(wide: DataFrame) -> DataFrame:
    """Return 24 rows per date with the hourly impact and its daily total."""
    daily_df = with_day_total(daily_hour_impact(wide), "total_impact_factor")
    return unpivot_hours(daily_df, "impact_factor")


def aggregate_daily(wide: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute additive count and impact aggregates per ``keys`` and date in a single scan."""
    return (
        filter_dated_rows(wide)
        .groupBy(*keys, "date_et")
        .agg(*hourly_count_aggs(COUNT_CELLS), *hourly_sum_aggs())
    )


def roll_up_aggregates(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Roll up the output of :func:`aggregate_daily` by ``keys`` and date."""
    sum_aggs = [
        expr(f"sum({name}) AS {name}") for name in (*COUNT_CELLS, *HOUR_COLUMNS)
    ]
    return daily_df.groupBy(*keys, "date_et").agg(*sum_aggs)


def unpivot_daily_aggregates(
    daily_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot :func:`aggregate_daily` output into hourly counts and impact with daily totals."""
    hour_structs = ", ".join(
        f"struct({hour} AS hour, int({count_col}) AS count, {impact_col} AS impact_factor)"
        for hour, count_col, impact_col in zip(HOURS, COUNT_CELLS, HOUR_COLUMNS)
    )
    totals_df = daily_df.selectExpr(
        "*",
        f"int({' + '.join(COUNT_CELLS)}) AS total_count",
        f"{' + '.join(HOUR_COLUMNS)} AS total_impact_factor",
    )
    return totals_df.selectExpr("*", f"inline(array({hour_structs}))").selectExpr(
        *keys,
        "date_et",
        "hour",
        "count",
        "total_count",
        "impact_factor",
        "total_impact_factor",
    )


def hour_summary(wide: DataFrame) -> DataFrame:
    """Compute :func:`count_table` and :func:`impact_table` together in one scan and one shuffle."""
    return unpivot_daily_aggregates(aggregate_daily(wide))
