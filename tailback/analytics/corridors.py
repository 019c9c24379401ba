"""Congestion reports for the monitored corridors.

Corridors overlap, so an occurrence may count towards several. Occurrences are always
pre-aggregated by segment before the join to corridors, so a hot segment fans out as a few
aggregates rather than all of its rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lead,
    lit,
    row_number,
    try_divide,
    when,
)

from tailback.analytics.quality import IMPACT_TOLERANCE
from tailback.functions.roads import impact, total
from tailback.functions.times import is_working_day
from tailback.operators import summaries
from tailback.operators.joins import skew_join
from tailback.operators.labels import drop_flagged, filter_duplicate_labels
from tailback.operators.ordered import merge_intervals, split_at_midnight
from tailback.operators.scoping import corridor_members, filter_by_segments
from tailback.operators.scoring import (
    score_occurrences,
    with_epoch_span,
    with_start_day,
)

COMPARISON_DAYS = 56

_GRID_DEGREES = (0.125, 1.0, 8.0, 64.0)
_GRID_CELLS_PER_EDGE = 8


@dataclass(frozen=True)
class CorridorTraffic:
    """Unflagged occurrences on any corridor, together with the segment-to-corridor mapping."""

    rows: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls,
        occurrences: DataFrame,
        labels: DataFrame,
        segment_map: DataFrame,
        corridors: DataFrame,
    ) -> "CorridorTraffic":
        """Build from each corridor's segments in all map versions, so its history has no gaps."""
        members = corridor_members(segment_map, corridors)
        return cls(
            drop_flagged(filter_by_segments(occurrences, members), labels), members
        )

    def by_corridor(self, per_segment: DataFrame) -> DataFrame:
        """Join on ``xd_seg_id``, repeating each row for every corridor containing its segment."""
        return skew_join(per_segment, self.members, ["xd_seg_id"])


def corridor_hour_summaries(traffic: CorridorTraffic) -> DataFrame:
    """Return hourly counts and impact for each corridor and date."""
    scored = score_occurrences(traffic.rows, keep=["xd_seg_id"])
    per_segment = summaries.aggregate_daily(scored, ["xd_seg_id"])
    per_corridor = summaries.roll_up_aggregates(
        traffic.by_corridor(per_segment), ["corridor_id"]
    )
    return summaries.unpivot_daily_aggregates(per_corridor, ["corridor_id"])


def daily_corridor_impact(traffic: CorridorTraffic) -> DataFrame:
    """Aggregate occurrence count and impact by corridor and local start date; omit empty days."""
    dated = with_start_day(traffic.rows).where("date_et IS NOT NULL")
    per_segment = dated.groupBy("xd_seg_id", "date_et").agg(
        count("*").alias("occurrences"), total(impact()).alias("impact_factor")
    )
    return (
        traffic.by_corridor(per_segment)
        .groupBy("corridor_id", "date_et")
        .agg(*[F.sum(name).alias(name) for name in ("occurrences", "impact_factor")])
    )


def go_live_before_after(
    traffic: CorridorTraffic, corridors: DataFrame, days: int = COMPARISON_DAYS
) -> DataFrame:
    """Compare each corridor's congestion over ``days`` days before and after its extra lane opened.

    The go-live date is the first day of the "after" period.
    """
    go_live_dates = corridors.select("corridor_id", "go_live_date").dropna()
    day_offset = datediff("date_et", "go_live_date")
    is_before = day_offset.between(-days, -1)
    is_after = day_offset.between(0, days - 1)
    return (
        go_live_dates.join(daily_corridor_impact(traffic), "corridor_id", "left")
        .groupBy("corridor_id")
        .agg(
            F.sum(when(is_before, col("occurrences")).otherwise(0)).alias(
                "rows_before"
            ),
            F.sum(when(is_after, col("occurrences")).otherwise(0)).alias("rows_after"),
            total(when(is_before, col("impact_factor"))).alias("impact_before"),
            total(when(is_after, col("impact_factor"))).alias("impact_after"),
        )
        .withColumn(
            "impact_ratio",
            expr(
                f"if(impact_before > {IMPACT_TOLERANCE}d, impact_after / impact_before, NULL)"
            ),
        )
    )


def rolling_corridor_impact(traffic: CorridorTraffic) -> DataFrame:
    """Return daily impact per corridor with 7- and 28-day moving averages, zero-filling gaps."""
    date_window = Window.partitionBy("corridor_id").orderBy("date_et")
    daily_series = (
        daily_corridor_impact(traffic)
        .withColumn(
            "until", coalesce(lead("date_et").over(date_window) - 1, col("date_et"))
        )
        .withColumn("day", expr("explode(sequence(date_et, until))"))
        .withColumn("impact_factor", expr("if(day = date_et, impact_factor, 0d)"))
        .selectExpr("corridor_id", "day AS date_et", "impact_factor")
    )
    moving_averages = {
        f"mean_{days}d": when(
            row_number().over(date_window) >= days,
            avg("impact_factor").over(date_window.rowsBetween(1 - days, 0)),
        )
        for days in (7, 28)
    }
    return daily_series.withColumns(moving_averages)


def corridor_congested_time(traffic: CorridorTraffic) -> DataFrame:
    """Return the duration and count of merged congestion intervals per corridor and local date."""
    queues = with_epoch_span(traffic.rows).where("begins < ends")
    per_segment = merge_intervals(split_at_midnight(queues), ["xd_seg_id", "date_et"])
    return (
        merge_intervals(traffic.by_corridor(per_segment), ["corridor_id", "date_et"])
        .groupBy("corridor_id", "date_et")
        .agg(
            expr("sum(ends - begins) AS congested_seconds"),
            count("*").alias("spells"),
            expr("max(ends - begins) AS longest_seconds"),
        )
    )


def lane_opening_hours(
    traffic: CorridorTraffic,
    feed: DataFrame,
    min_share: float = 0.2,
    min_days: int = 10,
) -> DataFrame:
    """Find each corridor's frequently congested hour ranges, when a part-time lane is needed.

    An hour qualifies if it has a queue on at least ``min_share`` of the observed working days,
    i.e. those with a queue anywhere in ``feed``. Fewer than ``min_days`` such days cannot show a
    pattern and yield no rows. ``impact_share`` is the range's share of the corridor's total
    working-day impact.
    """
    corridor_window = Window.partitionBy("corridor_id")
    working_day_rows = with_start_day(feed).where(is_working_day(col("date_et")))
    day_count = count_distinct("date_et")
    observed_days = working_day_rows.agg(
        when(day_count >= max(min_days, 1), day_count)
    ).scalar()
    hourly_stats = (
        corridor_hour_summaries(traffic)
        .where(is_working_day(col("date_et")))
        .groupBy("corridor_id", "hour")
        .agg(
            expr("count_if(count > 0) AS days"), F.sum("impact_factor").alias("impact")
        )
        .withColumn("share", col("days") / observed_days)
        .withColumn("all_impact", F.sum("impact").over(corridor_window))
    )
    return (
        hourly_stats.where(col("share") >= min_share)
        .withColumn(
            "run", col("hour") - row_number().over(corridor_window.orderBy("hour"))
        )
        .groupBy("corridor_id", "run")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            avg("share").alias("congested_share"),
            try_divide(F.sum("impact"), F.max("all_impact")).alias("impact_share"),
        )
        .drop("run")
    )


def corridor_box_duplicates(labels: DataFrame, corridors: DataFrame) -> DataFrame:
    """Match flagged label rows to corridors by direction and queue head inside the bounding box.

    Uses a multi-resolution grid spatial join. Each box is indexed on the finest grid where it
    covers only a few cells, and each point probes one cell per grid.
    """

    def cell_index_sql(coord_col: str) -> str:
        return f"floor(least(greatest({coord_col}, -180d), 180d) / grid)"

    extent = "greatest(lon_max - lon_min, lat_max - lat_min)"
    *finer, coarsest = _GRID_DEGREES
    grid_cases = " ".join(
        f"WHEN {extent} <= {g * _GRID_CELLS_PER_EDGE}d THEN {g}d" for g in finer
    )
    boxes = (
        corridors.where("lon_min <= lon_max AND lat_min <= lat_max")
        .selectExpr("*", f"CASE {grid_cases} ELSE {coarsest}d END AS grid")
        .selectExpr(
            "*",
            f"explode(sequence({cell_index_sql('lon_min')}, {cell_index_sql('lon_max')})) AS x",
        )
        .selectExpr(
            "*",
            f"explode(sequence({cell_index_sql('lat_min')}, {cell_index_sql('lat_max')})) AS y",
        )
    )
    points = (
        filter_duplicate_labels(labels)
        .withColumn("grid", explode(lit(list(_GRID_DEGREES))))
        .selectExpr(
            "*",
            f"{cell_index_sql('to_point_lon')} AS x",
            f"{cell_index_sql('to_point_lat')} AS y",
        )
    )
    return (
        points.join(boxes.hint("merge"), ["direction", "grid", "x", "y"])
        .where("to_point_lon BETWEEN lon_min AND lon_max")
        .where("to_point_lat BETWEEN lat_min AND lat_max")
        .select("corridor_id", "id", "file_name")
    )
