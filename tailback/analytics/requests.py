"""Validate and plan run requests, and compute their combined date coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, when

from tailback.analytics.roadmap import with_current_version
from tailback.functions.times import parse_day
from tailback.operators.joins import skew_join
from tailback.operators.ordered import split_by_coverage
from tailback.operators.scoping import (
    WEEKLY_FIRST_DAYS_BACK,
    WEEKLY_LAST_DAYS_BACK,
    segments_by_corridor,
)


def with_windows(requests: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``window_end``; both are null if the mode or dates are invalid."""
    start_date = parse_day(col("start_date"))
    end_date = parse_day(col("end_date"))
    is_weekly = col("run_mode") == "weekly"
    is_valid_manual = (col("run_mode") == "manual") & (start_date <= end_date)
    run_date = col("run_date")
    return requests.withColumns(
        {
            "window_start": when(is_weekly, run_date - WEEKLY_FIRST_DAYS_BACK).when(
                is_valid_manual, start_date
            ),
            "window_end": when(is_weekly, run_date - WEEKLY_LAST_DAYS_BACK).when(
                is_valid_manual, end_date
            ),
        }
    )


def plan_report_requests(
    requests: DataFrame, corridors: DataFrame, segment_map: DataFrame
) -> DataFrame:
    """Resolve each request's window, map version and segments, or report its first failed check."""
    segments = (
        segments_by_corridor(segment_map, corridors)
        .where("map_version IS NOT NULL")
        .groupBy("corridor_id", "map_version")
        .agg(sort_array(collect_list("xd_seg_id")).alias("segment_ids"))
    )
    known_corridors = corridors.selectExpr("corridor_id", "true AS known")
    plans = with_current_version(with_windows(requests), "run_date", segment_map)
    plans = skew_join(plans, known_corridors, ["corridor_id"], "left")
    plans = skew_join(plans, segments, ["corridor_id", "map_version"], "left")
    status_sql = """CASE WHEN run_mode IS NULL OR run_mode NOT IN ('weekly', 'manual') THEN 'bad_mode'
                     WHEN window_start IS NULL THEN 'bad_dates'
                     WHEN known IS NULL THEN 'no_corridor'
                     WHEN map_version IS NULL THEN 'no_version'
                     WHEN segment_ids IS NULL THEN 'no_segments'
                     ELSE 'ok' END"""
    return plans.withColumn("status", expr(status_sql)).selectExpr(
        "request_id",
        "status",
        "window_start",
        "window_end",
        "if(status = 'ok', map_version, NULL) AS map_version",
        "if(status = 'ok', segment_ids, NULL) AS segment_ids",
    )


def request_coverage(requests: DataFrame) -> DataFrame:
    """Return the date ranges covered by zero, one or multiple requests for each corridor."""
    windows = (
        with_windows(requests)
        .where("window_start IS NOT NULL")
        .selectExpr("corridor_id", "window_start AS begins", "window_end + 1 AS ends")
    )
    return split_by_coverage(windows, ["corridor_id"]).selectExpr(
        "corridor_id",
        "begins AS first_day",
        "ends - 1 AS last_day",
        "kind",
        "depth AS max_requests",
    )
