"""Segment map analytics: version lookup, version diffs, lineage and queue locations."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    unix_date,
    xxhash64,
)

from tailback.functions.roads import (
    TICKS_PER_MILE,
    impact,
    length_to_ticks,
    milepost_to_ticks,
    total,
)
from tailback.functions.times import month_start
from tailback.operators.computed import with_computed
from tailback.operators.graph import connected_groups
from tailback.operators.joins import TICK_BINS, YEAR_BINS, skew_join, overlap_join
from tailback.operators.labels import drop_flagged
from tailback.operators.ordered import (
    split_by_coverage,
    merge_intervals,
    with_running_totals,
)
from tailback.operators.scoping import (
    ROAD_KEYS,
    DateWindow,
    is_valid_on,
    with_mileposts,
)
from tailback.operators.scoring import with_start_day
from tailback.session import get_parallelism
from tailback.storage.scratch import materialize

UPSTATION = "Upstation"
DOWNSTATION = "Downstation"

_POSITION_COLUMNS = [*ROAD_KEYS, "ctl_beg", "ctl_end"]
_ENTRIES_PER_SALT = 64


def with_current_version(
    df: DataFrame, date_col: str, segment_map: DataFrame
) -> DataFrame:
    """Add ``map_version``: the highest version valid on the date in ``date_col``, or null."""
    validity_periods = (
        segment_map.where("map_version IS NOT NULL")
        .groupBy("map_version", unix_date("start_date").alias("opens"))
        .agg(F.max(unix_date(coalesce("end_date", lit(date.max)))).alias("closes"))
    )
    epoch_day_sql = f"unix_date({date_col})"
    days = df.select(date_col).distinct()
    current_versions = (
        overlap_join(
            days,
            (epoch_day_sql, epoch_day_sql),
            validity_periods,
            ("opens", "closes"),
            [],
            YEAR_BINS,
        )
        .groupBy(date_col)
        .agg(F.max("map_version").alias("map_version"))
    )
    return skew_join(df, current_versions, [date_col], "left")


def map_versions_by_day(segment_map: DataFrame, window: DateWindow) -> DataFrame:
    """Count segments per day and valid map version, and flag each day's current version.

    Segments are counted per validity period before the periods are exploded into days.
    """
    validity_periods = segment_map.where(
        "map_version IS NOT NULL AND start_date IS NOT NULL"
    ).select(
        "map_version",
        "xd_seg_id",
        unix_date(greatest("start_date", lit(window.first_day))).alias("begins"),
        (unix_date(least("end_date", lit(window.last_day))) + 1).alias("ends"),
    )
    return (
        merge_intervals(
            validity_periods.where("begins < ends"), ["map_version", "xd_seg_id"]
        )
        .groupBy("map_version", "begins", "ends")
        .agg(count("xd_seg_id").alias("segments"))
        .withColumn("day", expr("explode(sequence(begins, ends - 1))"))
        .groupBy(date_from_unix_date("day").alias("as_of"), "map_version")
        .agg(F.sum("segments").alias("segments"))
        .withColumn(
            "is_current",
            col("map_version")
            == F.max("map_version").over(Window.partitionBy("as_of")),
        )
    )


def locate_occurrences(occurrences: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Add ``date_et`` and the version, road and mileposts of the map row valid on that day.

    If several rows match, take the highest version, then the lowest road and mileposts, nulls last.
    The lookup runs once per segment and day, which also spreads a skewed segment across its days.
    """
    sort_keys_sql = ", ".join(
        f"{name} IS NULL, {name}" for name in ["-map_version", *_POSITION_COLUMNS]
    )
    candidates = (
        with_mileposts(segment_map)
        .groupBy("xd_seg_id", "start_date", "end_date")
        .agg(expr(f"min(struct({sort_keys_sql}, map_version)) AS place"))
    )
    dated_occurrences = with_start_day(occurrences)
    join_keys = ["xd_seg_id", "date_et"]
    best_matches = (
        dated_occurrences.select(*join_keys)
        .distinct()
        .join(candidates, "xd_seg_id")
        .where(is_valid_on(col("date_et")))
        .groupBy(*join_keys)
        .agg(F.min("place").alias("place"))
        .selectExpr(
            *join_keys,
            *[f"place.{name}" for name in ["map_version", *_POSITION_COLUMNS]],
        )
    )
    return skew_join(dated_occurrences, best_matches, join_keys, "left")


def segment_map_changes(segment_map: DataFrame) -> DataFrame:
    """Return the segments added, removed or repositioned between consecutive map versions."""
    map_entries = with_mileposts(segment_map).dropna(
        subset=["xd_seg_id", "map_version"]
    )
    version_pairs = _pair_consecutive_versions(map_entries).withColumn(
        "map_version", expr("explode(array(old_version, new_version))")
    )
    diff_keys = ["new_version", "xd_seg_id", "old_version"]
    positions = (
        skew_join(map_entries, version_pairs, ["map_version"])
        .groupBy(*diff_keys, *_POSITION_COLUMNS)
        .agg(
            expr("any(map_version = old_version) AS in_old"),
            expr("any(map_version = new_version) AS in_new"),
        )
    )
    change_kind_sql = """CASE WHEN NOT any(in_old) THEN 'added'
                   WHEN NOT any(in_new) THEN 'removed'
                   WHEN any(in_old != in_new) THEN 'changed' END AS change_kind"""
    return (
        positions.groupBy(*diff_keys)
        .agg(expr(change_kind_sql))
        .where("change_kind IS NOT NULL")
    )


def segment_crosswalk(segment_map: DataFrame) -> DataFrame:
    """Match each segment to the segments it overlaps in the next map version."""
    return _find_segment_overlaps(segment_map).selectExpr(
        *ROAD_KEYS,
        "old_version",
        "old_seg_id",
        "new_version",
        "new_seg_id",
        f"shared / {TICKS_PER_MILE} AS overlap_miles",
        "shared / (old_ends - old_begins) AS old_share",
        "shared / (new_ends - new_begins) AS new_share",
    )


def segment_lineage(segment_map: DataFrame) -> DataFrame:
    """Assign one lineage id to all segment ids connected by renumbering, splits or merges.

    Segments of consecutive versions are linked if they overlap by at least half of the shorter one.
    """
    edges = (
        _find_segment_overlaps(segment_map)
        .where("2 * shared >= least(old_ends - old_begins, new_ends - new_begins)")
        .selectExpr("old_seg_id AS a", "new_seg_id AS b")
    )
    components = connected_groups(edges).withColumnRenamed("node", "xd_seg_id")
    segments = segment_map.select("xd_seg_id").dropna().distinct()
    return segments.join(components, "xd_seg_id", "left").selectExpr(
        "xd_seg_id",
        "coalesce(group_id, xd_seg_id) AS lineage_id",
        "coalesce(group_size, 1) AS lineage_size",
    )


def lineage_monthly_impact(
    occurrences: DataFrame, labels: DataFrame, segment_map: DataFrame
) -> DataFrame:
    """Aggregate the count and impact of unflagged queues by month and lineage.

    Lineages keep history continuous across renumbering. An unmapped segment is its own lineage.
    """
    segment_totals = (
        with_start_day(drop_flagged(occurrences, labels))
        .where("xd_seg_id IS NOT NULL AND date_et IS NOT NULL")
        .groupBy("xd_seg_id", month_start(col("date_et")).alias("month_start"))
        .agg(count("*").alias("queues"), total(impact()).alias("impact_factor"))
    )
    return (
        segment_totals.join(segment_lineage(segment_map), "xd_seg_id", "left")
        .groupBy(coalesce("lineage_id", "xd_seg_id").alias("lineage_id"), "month_start")
        .agg(
            count("*").alias("segments"),
            *[F.sum(name).alias(name) for name in ("queues", "impact_factor")],
        )
    )


def milepost_gaps(segment_map: DataFrame) -> DataFrame:
    """Return milepost ranges covered by zero or multiple segments, per road and map version."""
    group_keys = ["map_version", *ROAD_KEYS]
    segment_intervals = merge_intervals(
        to_tick_intervals(segment_map).where("begins < ends"),
        [*group_keys, "xd_seg_id"],
    )
    return (
        split_by_coverage(segment_intervals, group_keys)
        .where("kind != 'once'")
        .selectExpr(
            *group_keys,
            f"begins / {TICKS_PER_MILE} AS from_milepost",
            f"ends / {TICKS_PER_MILE} AS to_milepost",
            "kind",
        )
    )


def queue_segment_impact(
    occurrences: DataFrame, labels: DataFrame, segment_map: DataFrame, version: float
) -> DataFrame:
    """Project each queue upstream from the end of its head segment and sum the impact per segment.

    A sweep line avoids a range join between queues and segments. Running sums along the road give
    the cumulative queue starts, queue ends and minute-miles at every milepost. A segment's total
    is the difference between its two endpoints. Integer arithmetic keeps that difference exact.
    """
    map_entries = materialize(
        to_tick_intervals(segment_map.where(col("map_version") == version))
        .where(col("station_direction").isin(UPSTATION, DOWNSTATION))
        .distinct()
    )
    queue_lengths = (
        drop_flagged(occurrences, labels)
        .where("max_duration_minutes > 0 AND max_length_miles > 0")
        .transform(with_computed, {"length": length_to_ticks(col("max_length_miles"))})
        .groupBy("xd_seg_id", "length")
        .agg(count("*").alias("queues"), F.sum("max_duration_minutes").alias("minutes"))
    )
    queues = _salted_join_map_entries(
        queue_lengths.where("length > 0"), map_entries
    ).selectExpr(
        *ROAD_KEYS,
        "queues",
        "minutes",
        "length",
        f"if(station_direction = '{UPSTATION}', head - length, head) AS low",
    )
    queue_endpoints = queues.selectExpr(
        *ROAD_KEYS,
        """stack(2, low, queues, 0L, minutes, low + length, 0L, queues, -minutes)
           AS (at, begun, ended, minutes)""",
    )
    segment_endpoints = map_entries.where("begins < ends").selectExpr(
        *ROAD_KEYS, "xd_seg_id", "stack(2, begins, false, ends, true) AS (at, is_high)"
    )
    delta_cols = ["begun", "ended", "minutes"]
    sweep_events = (
        queue_endpoints.unionByName(
            segment_endpoints.select(*ROAD_KEYS, "at"), allowMissingColumns=True
        )
        .groupBy(*ROAD_KEYS, "at")
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in delta_cols])
        .withColumn("moment", expr("cast(minutes AS decimal(19, 0)) * at"))
    )
    running_totals = with_running_totals(
        sweep_events, ROAD_KEYS, "at", TICK_BINS.of("at"), [*delta_cols, "moment"]
    )
    cumulative_sql = "cast(running_minutes AS decimal(19, 0)) * at - running_moment"
    return (
        segment_endpoints.join(running_totals, [*ROAD_KEYS, "at"])
        .groupBy(*ROAD_KEYS, "xd_seg_id")
        .agg(
            expr("sum(if(is_high, running_begun - begun, -running_ended)) AS touches"),
            expr(
                f"double(sum(if(is_high, {cumulative_sql}, -({cumulative_sql})))) / {TICKS_PER_MILE} AS impact_factor"
            ),
        )
        .where("touches > 0")
    )


def to_tick_intervals(segment_map: DataFrame) -> DataFrame:
    """Convert complete map rows to ``[begins, ends)`` in ticks; ``head`` is the downstream end."""
    key_cols = ["map_version", *ROAD_KEYS, "xd_seg_id"]
    map_entries = with_mileposts(segment_map).dropna(
        subset=[*key_cols, "ctl_beg", "ctl_end"]
    )
    tick_exprs = {
        "tail": milepost_to_ticks(col("ctl_beg")),
        "head": milepost_to_ticks(col("ctl_end")),
    }
    return with_computed(map_entries, tick_exprs).selectExpr(
        *key_cols, "least(tail, head) AS begins", "greatest(tail, head) AS ends", "head"
    )


def _salted_join_map_entries(
    queue_lengths: DataFrame, map_entries: DataFrame
) -> DataFrame:
    """Join queue lengths to map entries by segment, salting segments with many entries.

    Both inputs are too small for adaptive query execution to detect the skew in the join's output.
    """
    num_salts = ceil(count("*") / _ENTRIES_PER_SALT)
    salt_counts = map_entries.groupBy("xd_seg_id").agg(num_salts.alias("salts"))
    join_keys = ["xd_seg_id", "salt"]
    num_partitions = get_parallelism(map_entries.sparkSession)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = (
            skew_join(df, salt_counts, ["xd_seg_id"])
            .withColumn("salt", salt)
            .drop("salts")
        )
        return salted_df.repartition(num_partitions, *join_keys)

    salted_entries = salt_and_repartition(
        map_entries, pmod(xxhash64(*map_entries.columns), "salts")
    )
    return salt_and_repartition(
        queue_lengths, expr("explode(sequence(0, salts - 1))")
    ).join(salted_entries.hint("merge"), join_keys)


def _pair_consecutive_versions(map_entries: DataFrame) -> DataFrame:
    """Pair each version with the next. At about two versions a year, the collected set is small."""
    versions = map_entries.agg(sort_array(collect_set("map_version")).alias("versions"))
    pairs_sql = "arrays_zip(versions, slice(versions, 2, array_size(versions)))"
    return versions.selectExpr(
        f"inline({pairs_sql}) AS (old_version, new_version)"
    ).dropna()


def _find_segment_overlaps(segment_map: DataFrame) -> DataFrame:
    intervals = to_tick_intervals(segment_map)
    spans = (
        intervals.groupBy(*ROAD_KEYS, "map_version", "xd_seg_id")
        .agg(F.min("begins").alias("begins"), F.max("ends").alias("ends"))
        .where("begins < ends")
    )
    old_spans, new_spans = (
        spans.toDF(
            *ROAD_KEYS,
            f"{side}_version",
            f"{side}_seg_id",
            f"{side}_begins",
            f"{side}_ends",
        )
        for side in ("old", "new")
    )
    overlaps = overlap_join(
        skew_join(old_spans, _pair_consecutive_versions(intervals), ["old_version"]),
        ("old_begins", "old_ends - 1"),
        new_spans,
        ("new_begins", "new_ends - 1"),
        [*ROAD_KEYS, "new_version"],
        TICK_BINS,
    )
    overlap_length_sql = "least(old_ends, new_ends) - greatest(old_begins, new_begins)"
    return overlaps.withColumn("shared", expr(overlap_length_sql))
