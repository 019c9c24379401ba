"""Filters that scope a run by date range, map version and road segment."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tailback.functions.roads import parse_milepost
from tailback.functions.times import LOCAL_ZONE, parse_epoch_seconds
from tailback.operators.computed import with_computed
from tailback.operators.joins import MILE_BINS, skew_join, overlap_join

ROAD_KEYS = ["nlfid", "station_direction"]

# A weekly run loads the days from nine to three days before its run date.
WEEKLY_FIRST_DAYS_BACK = 9
WEEKLY_LAST_DAYS_BACK = 3


class ScopeError(ValueError):
    """Raised when a run has no valid dates, map version or segments."""


@dataclass(frozen=True)
class Corridor:
    """A monitored section of one road in one direction."""

    nlfid: str
    station_direction: str
    milepost_lo: float
    milepost_hi: float


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of local dates."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if not (isinstance(self.first_day, date) and isinstance(self.last_day, date)):
            raise ScopeError("A window needs a first and a last day")
        if self.first_day > self.last_day:
            raise ScopeError(
                f"The window begins on {self.first_day}, after its last day"
            )

    @classmethod
    def manual(cls, first_day: str | None, last_day: str | None) -> "DateWindow":
        """Create a window from two ``yyyy-MM-dd`` dates."""
        return cls(_parse_date(first_day), _parse_date(last_day))

    @classmethod
    def weekly(cls, run_date: date) -> "DateWindow":
        """Create the seven-day window loaded by the scheduled run on ``run_date``."""
        return cls(
            run_date - timedelta(WEEKLY_FIRST_DAYS_BACK),
            run_date - timedelta(WEEKLY_LAST_DAYS_BACK),
        )

    @property
    def days(self) -> list[date]:
        num_days = (self.last_day - self.first_day).days + 1
        return [self.first_day + timedelta(offset) for offset in range(num_days)]


def _parse_date(text: str | None) -> date:
    try:
        day = date.fromisoformat(text or "")
    except ValueError:
        day = None
    if day is None or day.isoformat() != text:
        raise ScopeError(f"Expected a date written yyyy-MM-dd, got {text!r}")
    return day


def filter_date_window(
    raw_df: DataFrame, window: DateWindow, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Keep raw occurrences whose local start date is within the window.

    A parseable start timestamp is prefixed with its date, and dates differ by at most two days
    across time zones. This allows a range predicate on the raw string to be pushed down to
    Parquet, skipping data before parsing.
    """
    window_start = datetime.combine(window.first_day, time(0, 0, 0), ZoneInfo(zone))
    window_end = datetime.combine(
        window.last_day, time(23, 59, 59, fold=1), ZoneInfo(zone)
    )
    min_date = date.fromordinal(max(window.first_day.toordinal() - 2, 1))
    max_date = date.fromordinal(
        min(window.last_day.toordinal() + 2, date.max.toordinal())
    )
    raw_start = col("start_date")
    prefiltered_df = raw_df.where(raw_start.between(f"{min_date}T00", f"{max_date}T24"))
    return (
        with_computed(prefiltered_df, {"_start": parse_epoch_seconds(raw_start)})
        .where(
            col("_start").between(
                int(window_start.timestamp()), int(window_end.timestamp())
            )
        )
        .drop("_start")
    )


def filter_weekly_window(
    raw_df: DataFrame, run_date: date, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Keep raw occurrences within the weekly load window for ``run_date``."""
    return filter_date_window(raw_df, DateWindow.weekly(run_date), zone)


def with_mileposts(segment_map: DataFrame) -> DataFrame:
    """Parse ``ctl_beg`` and ``ctl_end`` as numbers; unparseable values become null."""
    return with_computed(
        segment_map,
        {name: parse_milepost(col(name)) for name in ("ctl_beg", "ctl_end")},
    )


def is_valid_on(day: Column) -> Column:
    """Check if a map row is valid on ``day``; bounds are inclusive and a null end is open-ended."""
    return (col("start_date") <= day) & (
        col("end_date").isNull() | (col("end_date") >= day)
    )


def effective_on(segment_map: DataFrame, as_of: date) -> DataFrame:
    """Return the map rows valid on ``as_of``."""
    return segment_map.where(is_valid_on(lit(as_of)))


def active_map_versions(segment_map: DataFrame, as_of: date) -> DataFrame:
    """Return the distinct map versions that have a row valid on ``as_of``."""
    return effective_on(segment_map, as_of).select("map_version").dropna().distinct()


def current_map_version(segment_map: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the highest version valid on ``as_of``, or no rows if there is none."""
    return (
        effective_on(segment_map, as_of)
        .agg(F.max("map_version").alias("map_version"))
        .dropna()
    )


def require_map_version(segment_map: DataFrame, as_of: date) -> float:
    """Return the value of :func:`current_map_version`, or raise ``ScopeError`` if there is none."""
    version_row = current_map_version(segment_map, as_of).first()
    if version_row is None:
        raise ScopeError(f"No map version is valid on {as_of}")
    return version_row.map_version


def corridor_segments(
    segment_map: DataFrame, version: float, corridor: Corridor
) -> DataFrame:
    """Return a map version's rows on the corridor's road with either milepost in the corridor.

    Segments that extend past both ends of the corridor are excluded.
    """
    road_df = segment_map.where(
        (col("map_version") == version)
        & (col("nlfid") == corridor.nlfid)
        & (col("station_direction") == corridor.station_direction)
    )
    return _segments_with_mileposts(road_df).where(
        _has_endpoint_within(corridor.milepost_lo, corridor.milepost_hi)
    )


def segments_by_corridor(segment_map: DataFrame, corridors: DataFrame) -> DataFrame:
    """Match segments as in :func:`corridor_segments`, for every corridor and map version."""
    candidates_df = overlap_join(
        _segments_with_mileposts(segment_map),
        ("least(ctl_beg, ctl_end)", "greatest(ctl_beg, ctl_end)"),
        corridors.select("corridor_id", *ROAD_KEYS, "milepost_lo", "milepost_hi"),
        ("milepost_lo", "milepost_hi"),
        ROAD_KEYS,
        MILE_BINS,
    )
    matched_df = candidates_df.where(
        _has_endpoint_within(col("milepost_lo"), col("milepost_hi"))
    )
    return matched_df.select(
        "corridor_id", "map_version", "xd_seg_id", "ctl_beg", "ctl_end"
    )


def corridor_members(segment_map: DataFrame, corridors: DataFrame) -> DataFrame:
    """Return the distinct corridor-segment pairs across all map versions."""
    segments = segments_by_corridor(segment_map, corridors)
    return segments.select("corridor_id", "xd_seg_id").distinct()


def filter_by_segments(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Semi-join to ``segments`` on ``xd_seg_id``; duplicate segments do not duplicate rows."""
    segment_ids = segments.select("xd_seg_id").dropna().distinct()
    return skew_join(
        df.where("xd_seg_id IS NOT NULL"), segment_ids, ["xd_seg_id"], "left_semi"
    )


def restrict_to_segments(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Apply :func:`filter_by_segments` for a load, treating no segments as a config error."""
    if segments.isEmpty():
        raise ScopeError("No road segment matches the corridor settings")
    return filter_by_segments(df, segments)


def _segments_with_mileposts(segment_map: DataFrame) -> DataFrame:
    return with_mileposts(segment_map.where("xd_seg_id IS NOT NULL"))


def _has_endpoint_within(low: Column | float, high: Column | float) -> Column:
    return col("ctl_beg").between(low, high) | col("ctl_end").between(low, high)
