"""Reports on the whole road network over time."""

from collections.abc import Sequence
from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    hour,
    row_number,
    try_divide,
)

from tailback.functions import times
from tailback.functions.roads import total
from tailback.operators import summaries
from tailback.operators.ordered import split_at_midnight
from tailback.schemas import HOUR_COLUMNS
from tailback.sources.database import read_warehouse_query

MEASURES = ("counts", "impact_factor")

_HOUR_MICROS = times.HOUR_SECONDS * times.SECOND_MICROS


def daily_matrix(facts: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Run the bundled date-by-hour query once per measure, adding daily totals and date ranks."""
    if not measures or not set(measures) <= set(MEASURES):
        raise ValueError(f"Each measure must be one of {MEASURES}, got {measures!r}")
    query_path = files(__package__) / "daily_matrix.sql"
    results = [
        read_warehouse_query(
            facts.sparkSession, query_path, {"measure": measure}, facts=facts
        )
        for measure in measures
    ]
    date_window = Window.partitionBy("measure").orderBy("date_et")
    return (
        summaries.with_day_total(reduce(DataFrame.unionByName, results), "day_total")
        .withColumn("date_rank", row_number().over(date_window))
        .selectExpr("measure", "date_et", "date_rank", "day_total", *HOUR_COLUMNS)
    )


def calendar_hour_impact(facts: DataFrame) -> DataFrame:
    """Prorate impact over UTC hours by elapsed time, so none is lost at midnight or DST changes."""
    hour_starts = (
        f"sequence(begins - pmod(begins, {_HOUR_MICROS}), ends - 1, {_HOUR_MICROS})"
    )
    share = f"(least(ends, hour + {_HOUR_MICROS}) - greatest(begins, hour)) / (ends - begins)"
    local_time = times.local_time_at(expr(f"hour div {times.SECOND_MICROS}"))
    return (
        facts.where(
            "total_impact_factor IS NOT NULL AND start_date_utc <= end_date_utc"
        )
        .transform(_with_epoch_micros_span)
        .withColumn("ends", expr("greatest(ends, begins + 1)"))
        .withColumn("hour", expr(f"explode({hour_starts})"))
        .groupBy("hour")
        .agg(
            count("*").alias("count"),
            expr(f"sum(total_impact_factor * ({share})) AS impact"),
        )
        .select(
            times.from_epoch_micros(col("hour")).alias("hour_start_utc"),
            local_time.cast("date").alias("date_et"),
            hour(local_time).alias("hour"),
            "count",
            col("impact").alias("impact_factor"),
        )
    )


def weekday_hour_profile(facts: DataFrame) -> DataFrame:
    """Return mean impact and congestion probability by direction, weekday and hour."""
    facts = facts.where("direction IS NOT NULL")
    date_range = summaries.filter_dated_rows(facts).agg(
        expr("struct(min(date_et) AS first_day, max(date_et) AS last_day)")
    )
    hourly = summaries.unpivot_daily_aggregates(
        summaries.aggregate_daily(facts, ["direction"]), ["direction"]
    )
    calendar_days = """int(datediff(some_day, period.first_day) div 7
                           + datediff(period.last_day, some_day) div 7 + 1)"""
    return (
        hourly.groupBy("direction", expr("weekday(date_et) + 1 AS iso_weekday"), "hour")
        .agg(
            F.min("date_et").alias("some_day"),
            F.sum("impact_factor").alias("impact"),
            expr("count_if(count > 0) AS congested_days"),
        )
        .withColumn("period", date_range.scalar())
        .withColumn("calendar_days", expr(calendar_days))
        .selectExpr(
            "direction",
            "iso_weekday",
            "hour",
            "calendar_days",
            "impact / calendar_days AS mean_impact",
            "congested_days / calendar_days AS congested_share",
        )
    )


def impact_subtotals(facts: DataFrame) -> DataFrame:
    """Compute a cube of totals over month, direction and start hour.

    Counts of ids that occur in a single dimension combination are additive, so only the few ids
    that span several combinations are carried through the cube for a distinct count.
    """
    dimensions = ["month_start", "direction", "start_hour_et"]
    per_id = (
        facts.withColumn("month_start", times.month_start(col("start_date_et")))
        .groupBy("id", *dimensions)
        .agg(
            count("*").alias("fact_rows"),
            F.sum("total_impact_factor").alias("impact"),
            F.sum("max_duration_minutes").alias("minutes"),
            count("max_duration_minutes").alias("timed_rows"),
            F.max("max_length_miles").alias("longest"),
        )
        .withColumn("scattered", count("*").over(Window.partitionBy("id")) > 1)
    )
    base_agg = per_id.groupBy(
        *dimensions, expr("if(scattered, id, NULL) AS scattered_id")
    ).agg(
        expr("count(if(scattered, NULL, id)) AS settled_ids"),
        *[
            F.sum(name).alias(name)
            for name in ("fact_rows", "impact", "minutes", "timed_rows")
        ],
        F.max("longest").alias("longest"),
    )
    measures = {
        "fact_rows": F.sum("fact_rows"),
        "distinct_ids": F.sum("settled_ids") + count_distinct("scattered_id"),
        "impact_factor": total("impact"),
        "mean_minutes": try_divide(F.sum("minutes"), F.sum("timed_rows")),
        "longest_queue_miles": F.max("longest"),
    }
    return (
        base_agg.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("summed_over"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("summed_over", *dimensions, *measures)
    )


def peak_concurrency(facts: DataFrame) -> DataFrame:
    """Return each local date's active id count, peak concurrency and earliest peak time.

    Start and end events are netted per timestamp and accumulated within each hour, so the daily
    window only processes each hour's net change and peak.
    """
    intervals = (
        facts.where("id IS NOT NULL AND start_date_utc < end_date_utc")
        .groupBy("id")
        .agg(
            F.min("start_date_utc").alias("start_date_utc"),
            F.max("end_date_utc").alias("end_date_utc"),
        )
        .transform(_with_epoch_micros_span)
    )
    deltas = (
        split_at_midnight(intervals, times.SECOND_MICROS)
        .selectExpr("date_et", "stack(2, begins, 1, ends, -1) AS (at, step)")
        .groupBy("date_et", "at")
        .agg(F.sum("step").alias("step"), expr("count_if(step > 0) AS ids"))
        .withColumn("hour", expr(f"at div {_HOUR_MICROS}"))
    )
    hour_window = Window.partitionBy("date_et", "hour").orderBy("at")
    hourly_stats = (
        deltas.withColumn("rise", F.sum("step").over(hour_window))
        .groupBy("date_et", "hour")
        .agg(
            F.sum("step").alias("net"),
            F.sum("ids").alias("ids"),
            expr("min(struct(-rise AS fall, at)) AS top"),
        )
    )
    day_window = Window.partitionBy("date_et").orderBy("hour")
    return (
        hourly_stats.withColumn("carried", F.sum("net").over(day_window) - col("net"))
        .groupBy("date_et")
        .agg(
            F.sum("ids").alias("active_ids"),
            expr("min(struct(top.fall - carried AS fall, top.at)) AS top"),
        )
        .select(
            "date_et",
            "active_ids",
            expr("-top.fall AS peak_active"),
            times.from_epoch_micros(col("top.at")).alias("peak_at_utc"),
        )
    )


def _with_epoch_micros_span(facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        {
            "begins": times.epoch_micros(col("start_date_utc")),
            "ends": times.epoch_micros(col("end_date_utc")),
        }
    )
