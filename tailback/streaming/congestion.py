"""Streaming congestion alerts and sessions per segment, with no limit on late-arriving data.

A late row can change any past window or session. A watermark would drop such rows, and Spark's
session windows can only handle them by re-emitting all results. These jobs therefore keep their
state in time-partitioned tables, and each micro-batch reads and rewrites only affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    floor,
    inline,
    struct,
)

from tailback.functions.roads import impact
from tailback.functions.times import (
    HOUR_SECONDS,
    from_epoch_seconds,
    parse_epoch_seconds,
)
from tailback.operators.joins import skew_join
from tailback.operators.ordered import sessionize_intervals
from tailback.operators.scoring import with_epoch_span
from tailback.storage.keyed import TOMBSTONE_COLUMN, KeyedTable
from tailback.storage.scratch import materialize
from tailback.storage.table import Table
from tailback.streaming.periods import Periods, collect_periods
from tailback.streaming.runner import run_available_now

_QUARTER_SECONDS = 15 * 60
_WINDOW_OVERLAP_SECONDS = HOUR_SECONDS - _QUARTER_SECONDS
_BLOCK_SECONDS = 2 * HOUR_SECONDS
_DAY_SECONDS = 24 * HOUR_SECONDS


class CongestionAlerts:
    """Alerts when the total impact of a segment's queues starting in a window reaches a threshold.

    One-hour windows slide every 15 minutes. Each id counts once per window, at its maximum impact.
    A window's impact never decreases, so alerts are updated but never retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: float = 300,
        periods: Periods = Periods(),
    ) -> None:
        keys = ["xd_seg_id", "window_start_utc"]
        partition_sql = periods.of_date("date(window_start_utc)")
        self.alerts = KeyedTable(spark, f"{path}/alerts", keys, partition_sql)
        self._readings = Table(
            spark, f"{path}/readings", periods.of_second("quarter"), gather=True
        )
        self._periods = periods
        self._checkpoint = f"{path}/checkpoint"
        self._threshold = threshold

    def run(self, occurrences_df: DataFrame) -> None:
        readings_df = (
            occurrences_df.where("max_duration_minutes > 0 AND max_length_miles > 0")
            .withColumn("begins", parse_epoch_seconds(col("start_date")))
            .withColumn("quarter", expr(f"begins - pmod(begins, {_QUARTER_SECONDS})"))
            .select("xd_seg_id", "quarter", "id", impact().alias("impact"))
        )
        run_available_now(readings_df, self._update, self._checkpoint)

    def _update(self, readings_df: DataFrame, load_id: str) -> None:
        self._readings.append(readings_df.dropna(), load_id)
        new_df = self._readings.read_load(load_id)
        bounds = [
            self._periods.of_second(f"quarter {sign} {_WINDOW_OVERLAP_SECONDS}")
            for sign in "-+"
        ]
        candidates_df = self._readings.read(collect_periods(new_df, *bounds))

        totals_df = _aggregate_windows(
            _filter_to_affected_windows(candidates_df, new_df)
        )
        alerts_df = totals_df.where(col("impact_factor") >= self._threshold)
        self.alerts.upsert(alerts_df, load_id)


class CongestionSessions:
    """Maintains each segment's congestion sessions, which end after ``gap_minutes`` of inactivity.

    Sessions merge the same way as individual occurrences. Each batch is first sessionized per day,
    so the per-segment window processes a few sessions per day instead of a hot segment's raw rows.
    Sessions are partitioned by start time into buckets at least as long as the session. A session
    therefore never extends past the next bucket, so partitions can be pruned by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_minutes: int = 15,
        periods: Periods = Periods(),
    ) -> None:
        num_periods_sql = f"greatest((ends - begins + 1) / {periods.seconds}, 1)"
        width_sql = (
            f"bigint({periods.seconds} * pow(16, ceil(log(16, {num_periods_sql}))))"
        )
        bucket_sql = f"{width_sql} || '_' || floor(begins / {width_sql})"
        self._spells = KeyedTable(
            spark, f"{path}/spells", ["xd_seg_id", "begins", "ends"], bucket_sql
        )
        self._checkpoint = f"{path}/checkpoint"
        self._gap = 60 * gap_minutes

    def spells(self) -> DataFrame:
        return self._spells.read().select(
            "xd_seg_id",
            from_epoch_seconds(col("begins")).alias("spell_start_utc"),
            from_epoch_seconds(col("ends")).alias("spell_end_utc"),
            "rows_seen",
            "longest_queue_miles",
        )

    def run(self, occurrences_df: DataFrame) -> None:
        intervals_df = with_epoch_span(occurrences_df).selectExpr(
            "xd_seg_id",
            "begins",
            "ends",
            "1L AS rows_seen",
            "max_length_miles AS longest_queue_miles",
        )
        run_available_now(intervals_df, self._update, self._checkpoint)

    def _update(self, intervals_df: DataFrame, load_id: str) -> None:
        valid_df = intervals_df.where("xd_seg_id IS NOT NULL AND begins <= ends")
        new_df = valid_df.selectExpr(
            "*", "true AS is_new", "bigint(NULL) AS stored_end"
        )
        by_start_df = _merge_sessions(new_df, "begins")
        day = floor(col("begins") / (24 * HOUR_SECONDS))
        daily_df = sessionize_intervals(
            by_start_df.withColumn("day", day), ["xd_seg_id", "day"], self._gap
        )
        sessions_df = _merge_sessions(daily_df, "day", "run").drop("day", "run")
        if self._spells.exists():
            sessions_df = self._with_stored(sessions_df)

        session_window = Window.partitionBy("xd_seg_id", "run")
        merged_df = (
            sessionize_intervals(sessions_df, ["xd_seg_id"], self._gap)
            .withColumns(
                {
                    name: agg(name).over(session_window)
                    for name, agg in _MERGE_AGGREGATES.items()
                }
            )
            .where("is_new")
        )
        changes_sql = f"""stack(2,
            if(opens, ends, NULL), false,
            if(opens AND stored_end = ends, NULL, stored_end), true) AS (until, {TOMBSTONE_COLUMN})"""
        changes_df = merged_df.selectExpr(
            "xd_seg_id", "begins", "rows_seen", "longest_queue_miles", changes_sql
        )
        changes_df = changes_df.where("until IS NOT NULL").withColumnRenamed(
            "until", "ends"
        )
        self._spells.upsert(changes_df, load_id)

    def _with_stored(self, sessions_df: DataFrame) -> DataFrame:
        sessions_df = materialize(sessions_df)
        by_day = sessions_df.groupBy(floor(col("begins") / (24 * HOUR_SECONDS)))
        time_ranges = by_day.agg(
            F.min("begins") - self._gap, F.max("ends") + self._gap
        ).collect()

        def may_overlap(bucket: str) -> bool:
            width, index = map(int, bucket.split("_"))
            return any(
                start // width - 1 <= index <= end // width
                for _, start, end in time_ranges
            )

        candidates_df = self._spells.read(
            set(filter(may_overlap, self._spells.partitions()))
        )
        matched_df = skew_join(candidates_df, sessions_df, ["xd_seg_id"], "left_semi")
        existing_df = matched_df.selectExpr(
            "*", "false AS is_new", "ends AS stored_end"
        )
        return _merge_sessions(sessions_df.unionByName(existing_df), "begins")


_MERGE_AGGREGATES = {
    "ends": F.max,
    "rows_seen": F.sum,
    "longest_queue_miles": F.max,
    "is_new": F.max,
}


def _merge_sessions(df: DataFrame, *keys: str) -> DataFrame:
    agg_funcs = (
        _MERGE_AGGREGATES
        if "begins" in keys
        else {"begins": F.min, **_MERGE_AGGREGATES}
    )
    agg_exprs = [agg(name).alias(name) for name, agg in agg_funcs.items()]
    return df.groupBy("xd_seg_id", *keys).agg(
        *agg_exprs, F.max("stored_end").alias("stored_end")
    )


def _filter_to_affected_windows(
    candidates_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Explode candidate readings into windows, keeping only windows that contain a new reading.

    Readings are joined on segment and day, so the shuffle happens before they are exploded into
    windows. The ``fresh`` set has at most one entry per quarter-hour, even for a hot segment.
    """
    join_keys = ["xd_seg_id", "day"]
    affected_df = (
        _explode_days(new_df)
        .groupBy(*join_keys)
        .agg(collect_set("quarter").alias("fresh"))
    )
    quarters_sql = (
        f"sequence(window, window + {_WINDOW_OVERLAP_SECONDS}, {_QUARTER_SECONDS})"
    )
    return (
        _explode_windows(
            skew_join(_explode_days(candidates_df), affected_df, join_keys)
        )
        .where(
            f"floor(window / {_DAY_SECONDS}) = day AND arrays_overlap(fresh, {quarters_sql})"
        )
        .select("xd_seg_id", "window", "id", "impact")
    )


def _aggregate_windows(windowed_df: DataFrame) -> DataFrame:
    """Count distinct ids and sum their maximum impacts for each segment and window.

    Windows that start in the same time block are pivoted into columns. Each id is then shuffled
    once per block rather than once per window, and a hot window is still distributed by id.
    """
    offsets = {
        f"at_{offset}": offset for offset in range(0, _BLOCK_SECONDS, _QUARTER_SECONDS)
    }
    max_impacts = [
        expr(f"max(if(window = block + {offset}, impact, NULL)) AS {name}")
        for name, offset in offsets.items()
    ]
    totals = [
        struct(
            (col("block") + offset).alias("window"),
            count(name).alias("ids"),
            F.round(F.sum(name), 2).alias("impact_factor"),
        )
        for name, offset in offsets.items()
    ]
    window_start = from_epoch_seconds(col("window")).alias("window_start_utc")
    return (
        windowed_df.withColumn(
            "block", expr(f"window - pmod(window, {_BLOCK_SECONDS})")
        )
        .groupBy("xd_seg_id", "block", "id")
        .agg(*max_impacts)
        .groupBy("xd_seg_id", "block")
        .agg(array(*totals).alias("totals"))
        .select("xd_seg_id", inline("totals"))
        .where("ids > 0")
        .select("xd_seg_id", window_start, "ids", "impact_factor")
    )


def _explode_days(readings_df: DataFrame) -> DataFrame:
    """Explode each reading into the one or two days on which its windows start."""
    first, last = (
        f"floor((quarter - {offset}) / {_DAY_SECONDS})"
        for offset in (_WINDOW_OVERLAP_SECONDS, 0)
    )
    return readings_df.withColumn("day", expr(f"explode(sequence({first}, {last}))"))


def _explode_windows(readings_df: DataFrame) -> DataFrame:
    starts_sql = (
        f"sequence(quarter - {_WINDOW_OVERLAP_SECONDS}, quarter, {_QUARTER_SECONDS})"
    )
    return readings_df.withColumn("window", expr(f"explode({starts_sql})"))
