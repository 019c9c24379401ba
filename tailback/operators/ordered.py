"""Order-dependent operations that avoid putting all rows of a key in one window partition."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from tailback.functions.times import HOUR_SECONDS, local_day_at, midnight_seconds
from tailback.session import get_parallelism
from tailback.storage.scratch import materialize

_CELLS = 128
_CELL_WIDTHS = [_CELLS**level for level in range(4)]


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<col>`` and ``total_<col>`` per ``keys`` for each column in ``value_cols``.

    Rows are ordered by ``order_col``, which must be unique per key, and ``block`` must be
    non-decreasing in that order. Each block is summed independently, so the per-key window
    processes only one row per block.
    """
    blocked_df = materialize(df.withColumn("_block", block))
    key_window = Window.partitionBy(*keys)
    prior_blocks = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = blocked_df.groupBy(*keys, "_block").agg(
        *[
            F.sum(F.sum(name)).over(prior_blocks).alias(f"running_{name}")
            for name in value_cols
        ],
        *[
            F.sum(F.sum(name)).over(key_window).alias(f"total_{name}")
            for name in value_cols
        ],
    )
    block_window = _cumulative_window([*keys, "_block"], order_col)
    running_totals = {
        f"running_{name}": zeroifnull(f"running_{name}")
        + F.sum(name).over(block_window)
        for name in value_cols
    }
    return (
        blocked_df.join(offsets_df, [*keys, "_block"])
        .withColumns(running_totals)
        .drop("_block")
    )


def rank_with_totals(
    df: DataFrame, order_cols: Sequence[Column], value_col: str
) -> DataFrame:
    """Add a global ``rank`` and the ``running_total`` and ``grand_total`` of ``value_col``.

    Rows are range-partitioned by ``order_cols``, which must form a unique sort key. The result is
    materialized so that task retries cannot change the partition boundaries. Only one count and
    one sum per partition are collected to the driver.
    """
    num_partitions = get_parallelism(df.sparkSession)
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    counts = [0] * num_partitions
    sums = [0.0] * num_partitions
    for partition_id, count, total in (
        partitioned_df.groupBy("_range").agg(F.count("*"), F.sum(value_col)).collect()
    ):
        counts[partition_id], sums[partition_id] = count, total
    row_offsets = ", ".join(f"{count}L" for count in accumulate(counts, initial=0))
    *sum_offsets, grand_total = (
        f"double('{total!r}')" for total in accumulate(sums, initial=0.0)
    )

    partition_window = Window.partitionBy("_range").orderBy(*order_cols)
    return partitioned_df.withColumns(
        {
            "rank": expr(f"array({row_offsets})[_range]")
            + row_number().over(partition_window),
            "running_total": expr(f"array({', '.join(sum_offsets)})[_range]")
            + F.sum(value_col).over(partition_window),
            "grand_total": expr(grand_total),
        }
    ).drop("_range")


def assign_run_ids(
    df: DataFrame, keys: Sequence[str], order_col: str, is_run_start: Column
) -> DataFrame:
    """Add the run-start flag ``opens`` and the id ``run``, its running count by ``order_col``."""
    window = _cumulative_window(keys, order_col)
    return df.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(window)
    )


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Assign a session id, ``run``, to each interval from ``begins`` to ``ends``.

    An interval starts a new session if it begins at least ``gap`` after the latest preceding end.
    Group by ``begins`` first so that each window partition has at most one row per start value.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("begins")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_before = col("begins") - F.max("ends").over(preceding)
    return assign_run_ids(
        intervals, keys, "begins", coalesce(gap_before >= gap, lit(True))
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge integer intervals that overlap or share an endpoint, per ``keys``."""
    longest_df = intervals.groupBy(*keys, "begins").agg(F.max("ends").alias("ends"))
    return (
        sessionize_intervals(longest_df, keys, gap=1)
        .groupBy(*keys, "run")
        .agg(F.min("begins").alias("begins"), F.max("ends").alias("ends"))
        .drop("run")
    )


def split_by_coverage(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's extent into ranges covered by zero, one or multiple intervals.

    Input and output ranges are half-open: ``[begins, ends)``. ``kind`` is ``gap``, ``once`` or
    ``overlap``; ``depth`` is the maximum number of intervals covering any point in the range.
    """
    edges_sql = (
        "inline(array(struct(begins AS at, 1 AS step), struct(ends AS at, -1 AS step)))"
    )
    deltas_df = (
        intervals.selectExpr(*keys, edges_sql)
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy(*keys).orderBy("at")
    kind = expr("CASE depth WHEN 0 THEN 'gap' WHEN 1 THEN 'once' ELSE 'overlap' END")
    ranges_df = (
        deltas_df.withColumns(
            {"depth": F.sum("step").over(window), "ends": lead("at").over(window)}
        )
        .where("ends IS NOT NULL")
        .withColumn("kind", kind)
    )
    kind_changed = ~col("kind").eqNullSafe(lag("kind").over(window))
    return (
        assign_run_ids(ranges_df, keys, "at", kind_changed)
        .groupBy(*keys, "run", "kind")
        .agg(
            F.min("at").alias("begins"),
            F.max("ends").alias("ends"),
            F.max("depth").alias("depth"),
        )
        .drop("run")
    )


def split_at_midnight(intervals: DataFrame, units_per_second: int = 1) -> DataFrame:
    """Split non-empty intervals at local midnight; ``units_per_second`` is their epoch scale."""
    first_day, last_day = (
        local_day_at(
            expr(
                f"({instant} - pmod({instant}, {units_per_second})) div {units_per_second}"
            )
        )
        for instant in ("begins", "ends - 1")
    )
    day = col("date_et")
    return intervals.withColumn(
        "date_et", explode(sequence(first_day, last_day))
    ).withColumns(
        {
            "begins": greatest("begins", midnight_seconds(day) * units_per_second),
            "ends": least("ends", midnight_seconds(day + 1) * units_per_second),
        }
    )


def hour_of(second: str) -> Column:
    """Convert a column of epoch seconds to epoch hours, rounding down."""
    return floor(col(second) / HOUR_SECONDS)


def day_of(second: str) -> Column:
    """Convert a column of epoch seconds to epoch days, rounding down."""
    return floor(col(second) / (24 * HOUR_SECONDS))


def expand_to_active_hours(
    intervals: DataFrame, target_hours: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Expand each interval to its start ``hour`` and every later target hour it overlaps."""
    later_hours_df = expand_to_later_periods(
        intervals, target_hours, keys, "hour", hour_of
    )
    return intervals.withColumn("hour", hour_of("begins")).unionByName(later_hours_df)


def expand_to_later_periods(
    intervals: DataFrame,
    target_periods: DataFrame,
    keys: Sequence[str],
    period_col: str,
    to_period: Callable[[str], Column],
) -> DataFrame:
    """Expand each interval to every target hour or day it overlaps after the one it starts in.

    ``target_periods`` must contain ``keys`` and ``period_col``. This is a binned range join: each
    interval is split into at most 129 bins of a width suited to its length, and each period probes
    one bin per width. Cost therefore scales with the requested periods, even for intervals that
    span millennia.
    """
    first = to_period("begins")
    last = to_period("ends")
    bin_width = coalesce(
        *[when(last - first <= _CELLS * width, width) for width in _CELL_WIDTHS]
    )
    bins = sequence(floor((first + 1) / col("_width")), floor(last / col("_width")))
    multi_period_df = intervals.where(last > first).withColumn("_width", bin_width)
    period_bins_df = (
        target_periods.select(*keys, period_col)
        .distinct()
        .withColumn("_width", explode(lit(_CELL_WIDTHS)))
        .withColumn("_cell", expr(f"floor({period_col} / _width)"))
    )
    return (
        multi_period_df.withColumn("_cell", explode(bins))
        .join(period_bins_df.hint("merge"), [*keys, "_width", "_cell"])
        .where(col(period_col).between(first + 1, last))
        .drop("_width", "_cell")
    )


def _cumulative_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    frame = (Window.unboundedPreceding, Window.currentRow)
    return Window.partitionBy(*keys).orderBy(order_col).rowsBetween(*frame)
