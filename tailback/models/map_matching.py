"""Map matching for records that have coordinates but no segment id.

A landmark is a reference point that maps coordinates to a road and a milepost. Queue heads from
the main feed are preferred, as they have both coordinates and segments. Where no queue has been
observed, points interpolated along the segment geometry are the fallback. Each record is snapped
to the road and milepost of the nearest landmark, and its queue extends upstream from there.
Mileposts remain stable when segment ids change, so landmarks apply to every map version.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, greatest, lit, struct, when

from tailback.analytics import roadmap
from tailback.functions import geo
from tailback.functions.roads import TICKS_PER_MILE, length_to_ticks, milepost_to_ticks
from tailback.operators.joins import TICK_BINS, skew_join, overlap_join
from tailback.operators.scoping import ROAD_KEYS
from tailback.operators.scoring import with_start_day
from tailback.storage.scratch import materialize

SEARCH_MILES = 0.25

_LANDMARK_SPACING_MILES = 0.02
_GEOMETRY_SPACING_MILES = 0.1
_HEAD_COLUMNS = ("to_point_lat", "to_point_lon")
_HEADING_SQL = "upper(left(trim(direction), 1)) AS heading"
_DIRECTION_SIGN_SQL = f"if(station_direction = '{roadmap.UPSTATION}', 1, -1)"


def learn_landmarks(occurrences: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Return a ``point`` with its road and milepost (``head``, in ticks) per heading and grid cube.

    Keeps the most frequent observation in each cube. Deduplicating by cube bounds the number of
    landmarks each record is compared with, even at hot spots.
    """
    located = roadmap.locate_occurrences(
        occurrences.where(geo.is_valid_point(*_HEAD_COLUMNS)), segment_map
    )
    offset = length_to_ticks(col("end_segment_offset_miles"))
    head = milepost_to_ticks(col("ctl_end")) - expr(_DIRECTION_SIGN_SQL) * offset
    candidates = (
        located.where(
            col("station_direction").isin(roadmap.UPSTATION, roadmap.DOWNSTATION)
        )
        .select(
            expr(_HEADING_SQL),
            geo.to_cartesian(*_HEAD_COLUMNS).alias("point"),
            *ROAD_KEYS,
            head.alias("head"),
        )
        .dropna()
    )
    return _deduplicate_by_cube(candidates).withColumn("drawn", lit(False))


def interpolate_landmarks(geometry: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Interpolate evenly spaced landmarks on the straight line between each segment's endpoints.

    The output has the same columns as :func:`learn_landmarks`. A line much longer than its
    segment's milepost range is treated as invalid geometry and skipped.
    """
    endpoints = {end: (f"{end}_lat", f"{end}_lon") for end in ("beg", "end")}
    lines = geometry.where(
        geo.is_valid_point(*endpoints["beg"]) & geo.is_valid_point(*endpoints["end"])
    )
    coords_sql = ", ".join(
        f"beg.{a} + share * (end.{a} - beg.{a}) AS {a}" for a in geo.AXES
    )
    candidates = (
        lines.distinct()
        .withColumns(
            {end: geo.to_cartesian(*point) for end, point in endpoints.items()}
        )
        .withColumn("miles", geo.distance("beg", "end"))
        .join(
            roadmap.to_tick_intervals(segment_map).distinct(),
            ["xd_seg_id", "map_version"],
        )
        .where(col("station_direction").isin(roadmap.UPSTATION, roadmap.DOWNSTATION))
        .where(f"miles <= (ends - begins) / {TICKS_PER_MILE} + {SEARCH_MILES}")
        .withColumn("steps", floor(col("miles") / _GEOMETRY_SPACING_MILES) + 1)
        .selectExpr(
            "*",
            "explode(transform(sequence(1, steps), n -> (n - 0.5d) / steps)) AS share",
        )
        .selectExpr(
            _HEADING_SQL,
            f"struct({coords_sql}) AS point",
            *ROAD_KEYS,
            "bigint(head + (1 - share) * (begins + ends - 2 * head)) AS head",
        )
    )
    return _deduplicate_by_cube(candidates.dropna()).withColumn("drawn", lit(True))


def snap_to_landmarks(
    records: DataFrame, landmarks: DataFrame, radius_miles: float = SEARCH_MILES
) -> DataFrame:
    """Add the nearest landmark's road, ``head`` and ``landmark_miles``; null if none in range."""
    position_keys = ["heading", *_HEAD_COLUMNS]
    records = records.selectExpr("*", _HEADING_SQL)
    block_size = 2 * radius_miles
    positions = (
        records.where(geo.is_valid_point(*_HEAD_COLUMNS))
        .select(*position_keys)
        .distinct()
        .withColumn("here", geo.to_cartesian(*_HEAD_COLUMNS))
        .withColumn("block", geo.cube("here", block_size))
    )
    landmarks_by_block = landmarks.withColumn(
        "block", explode(geo.cubes_within("point", "point", radius_miles, block_size))
    )
    nearest = (
        positions.join(landmarks_by_block.hint("merge"), ["block", "heading"])
        .withColumn("landmark_miles", geo.distance("here", "point"))
        .where(col("landmark_miles") <= radius_miles)
        .groupBy(*position_keys)
        .agg(F.min(struct("drawn", "landmark_miles", *ROAD_KEYS, "head")).alias("best"))
        .select(*position_keys, "best.*")
    )
    return skew_join(records, nearest, position_keys, "left").drop("heading", "drawn")


def match_queues(
    records: DataFrame, keys: list[str], landmarks: DataFrame, segment_map: DataFrame
) -> DataFrame:
    """Match each queue to the segments it covers, using the map version in effect on its date.

    ``keys`` uniquely identify a record. Returns one row per record and segment, with
    ``overlap_miles`` and ``is_head``. An unmatched record produces a single row whose ``status``
    is ``no_point``, ``no_landmark``, ``no_map`` or ``no_segment`` instead of ``matched``.
    """
    inputs = materialize(
        with_start_day(records).select(
            *keys, "direction", *_HEAD_COLUMNS, "max_length_miles", "date_et"
        )
    )
    versioned = roadmap.with_current_version(inputs, "date_et", segment_map)
    queues = materialize(
        snap_to_landmarks(versioned, landmarks)
        .withColumn(
            "length", greatest(length_to_ticks(col("max_length_miles")), lit(1))
        )
        .selectExpr("*", f"least(head, head - {_DIRECTION_SIGN_SQL} * length) AS low")
    )
    segment_overlaps = (
        overlap_join(
            queues,
            ("low", "low + length - 1"),
            roadmap.to_tick_intervals(segment_map).drop("head"),
            ("begins", "ends - 1"),
            ["map_version", *ROAD_KEYS],
            TICK_BINS,
        )
        .groupBy(*keys, "xd_seg_id")
        .agg(
            expr(
                f"max(least(ends, low + length) - greatest(begins, low)) / {TICKS_PER_MILE}"
            ).alias("overlap_miles"),
            expr("any(head BETWEEN begins AND ends) AS is_head"),
        )
    )
    status = (
        when(col("xd_seg_id").isNotNull(), "matched")
        .when(~geo.is_valid_point(*_HEAD_COLUMNS), "no_point")
        .when(col("head").isNull(), "no_landmark")
        .when(col("map_version").isNull(), "no_map")
        .otherwise("no_segment")
    )
    return skew_join(queues, segment_overlaps, keys, "left").select(
        *keys,
        status.alias("status"),
        "map_version",
        *ROAD_KEYS,
        "xd_seg_id",
        "is_head",
        "overlap_miles",
        "landmark_miles",
    )


def _deduplicate_by_cube(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy(*candidates.columns)
        .count()
        .groupBy("heading", geo.cube("point", _LANDMARK_SPACING_MILES))
        .agg(F.max(struct("count", *ROAD_KEYS, "head", "point")).alias("best"))
        .select("heading", "best.*")
        .drop("count")
    )
