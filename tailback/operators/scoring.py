"""Transform raw occurrences into wide rows with local times, impact and hourly allocation.

Every step is a narrow, row-wise transformation, so Spark pipelines them into the scan stage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tailback.functions.roads import impact
from tailback.functions.times import (
    LOCAL_ZONE,
    epoch_seconds,
    local_day_at,
    local_time_at,
    parse_epoch_seconds,
    parse_instant,
)
from tailback.operators.computed import with_computed
from tailback.operators.labels import drop_flagged
from tailback.schemas import HOUR_COLUMNS, WIDE

ENDPOINTS = ("start", "end")


def parse_utc_times(rows: DataFrame) -> DataFrame:
    """Replace the raw times with ``start_date_utc`` and ``end_date_utc``, null if unparseable."""
    parsed_cols = {
        f"{endpoint}_date": parse_instant(col(f"{endpoint}_date"))
        for endpoint in ENDPOINTS
    }
    return rows.withColumns(parsed_cols).withColumnsRenamed(
        {name: f"{name}_utc" for name in parsed_cols}
    )


def with_epoch_span(raw_df: DataFrame) -> DataFrame:
    """Add ``begins`` and ``ends``: the raw times as epoch seconds, null if unparseable."""
    begins, ends = (
        parse_epoch_seconds(col(f"{endpoint}_date")) for endpoint in ENDPOINTS
    )
    return with_computed(raw_df, {"begins": begins, "ends": ends})


def with_start_day(raw_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add ``date_et``, the local date of the raw start time, null if unparseable."""
    day = local_day_at(parse_epoch_seconds(col("start_date")), zone)
    return with_computed(raw_df, {"date_et": day})


def with_local_times(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add ``start_date_et`` and ``end_date_et``: local times in ``zone``, at second precision."""
    return rows.withColumns(
        {
            f"{endpoint}_date_et": local_time_at(
                epoch_seconds(col(f"{endpoint}_date_utc")), zone
            )
            for endpoint in ENDPOINTS
        }
    )


def with_clock_parts(rows: DataFrame) -> DataFrame:
    """Add the hour and minute of the local start and end times."""
    part_exprs = [
        f"{part}({endpoint}_date_et) AS {endpoint}_{part}_et"
        for endpoint in ENDPOINTS
        for part in ("hour", "minute")
    ]
    return rows.selectExpr("*", *part_exprs)


def with_impact_factor(rows: DataFrame) -> DataFrame:
    """Add ``total_impact_factor``: minutes times miles."""
    return rows.withColumn("total_impact_factor", impact())


def allocate_hours(rows: DataFrame) -> DataFrame:
    """Allocate impact to local clock hours as columns ``h0`` to ``h23``.

    A queue within a single clock hour is allocated entirely to that hour. Otherwise, impact is
    prorated from the first to the last hour by each hour's share of the reported duration. To match
    the dashboard's definition, only clock hours are compared: a queue that crosses midnight gets
    24 zeros, and the hourly values may not sum to the total. See
    ``analytics.network.calendar_hour_impact`` for a lossless allocation.
    """
    # Clamp out-of-range stored hours to the sentinel hours -1 and 24.
    first_hour, last_hour = (
        f"least(greatest({endpoint}_hour_et, -1), 24)" for endpoint in ENDPOINTS
    )
    allocation_sql = f"""
        CASE WHEN (start_hour_et <= end_hour_et) IS NOT TRUE THEN array_repeat(0d, 26)
             WHEN {first_hour} = {last_hour}
                 THEN array_insert(array_repeat(0d, 25), {first_hour} + 2, total_impact_factor)
             ELSE concat(
                 array_repeat(0d, {first_hour} + 1),
                 array({_impact_share_sql("60 - start_minute_et")}),
                 array_repeat({_impact_share_sql("60")}, {last_hour} - {first_hour} - 1),
                 array({_impact_share_sql("end_minute_et")}),
                 array_repeat(0d, 24 - {last_hour})) END"""
    return rows.withColumn("_day", expr(allocation_sql)).selectExpr(
        *[f"`{name}`" for name in rows.columns],
        *[
            f"get(_day, {hour + 1}) AS {hour_col}"
            for hour, hour_col in enumerate(HOUR_COLUMNS)
        ],
    )


def _impact_share_sql(minutes_sql: str) -> str:
    return f"""if(max_duration_minutes = 0 AND total_impact_factor IS NOT NULL,
                  0d, total_impact_factor * (({minutes_sql}) / max_duration_minutes))"""


def select_wide(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns in ``keep``, followed by the 46 wide columns in schema order."""
    return rows.selectExpr(*keep, *WIDE.names)


def derive_columns(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add all wide columns derived from the UTC times, duration and queue length."""
    return (
        rows.transform(with_local_times, zone)
        .transform(with_clock_parts)
        .transform(with_impact_factor)
        .transform(allocate_hours)
    )


def score_occurrences(
    raw_df: DataFrame, keep: Sequence[str] = (), zone: str = LOCAL_ZONE
) -> DataFrame:
    """Convert each raw occurrence to a wide row."""
    return select_wide(derive_columns(parse_utc_times(raw_df), zone), keep)


def process_occurrences(
    raw_df: DataFrame,
    labels: DataFrame,
    keep: Sequence[str] = (),
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Drop flagged duplicates and convert the rest to wide rows; unflagged duplicates are kept.

    Flagged rows are dropped first so that any shuffle moves 15 columns instead of 46.
    """
    return score_occurrences(drop_flagged(raw_df, labels), keep, zone)
