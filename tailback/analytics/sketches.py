"""Approximate aggregations that use bounded-size sketches to avoid shuffling every row."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from tailback.operators.scoring import with_start_day

# 2^15 registers: at most 32 KB per sketch and a standard error of about 0.6%.
_REGISTER_BITS = 15
_QUANTILE_ACCURACY = 2000
_MERGE_GROUPS = 256
_MAX_ITEMS_TRACKED = 1_000_000


def build_daily_sketches(occurrences: DataFrame) -> DataFrame:
    """Compute exact row counts and HyperLogLog sketches of ids and segments by local start date."""
    hashed_id = when(col("id").isNotNull(), xxhash64("id"))
    return (
        with_start_day(occurrences)
        .where("date_et IS NOT NULL")
        .groupBy("date_et")
        .agg(
            count("*").alias("rows_seen"),
            hll_sketch_agg(hashed_id, _REGISTER_BITS).alias("ids"),
            hll_sketch_agg("xd_seg_id", _REGISTER_BITS).alias("segments"),
        )
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids and segments by day, month and year from :func:`build_daily_sketches`."""
    periods_sql = """stack(3, 'day', date_et, 'month', trunc(date_et, 'month'),
                          'year', trunc(date_et, 'year')) AS (grain, period_start)"""
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows_seen").alias("rows_seen"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_ids"),
            hll_sketch_estimate(hll_union_agg("segments")).alias("approx_segments"),
        )
    )


def impact_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 bottleneck impact for each start hour."""
    quantiles = percentile_approx(
        "total_impact_factor", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        facts.where("start_hour_et IS NOT NULL AND total_impact_factor IS NOT NULL")
        .groupBy("start_hour_et")
        .agg(count("*").alias("fact_rows"), quantiles.alias("q"))
        .selectExpr(
            "start_hour_et", "fact_rows", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_frequent_locations(occurrences: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all intersections at the head of at least ``share`` of all queues.

    The result may include false positives, but none with a frequency below half of ``share``.
    Each task builds a frequent-items sketch whose error is below a quarter of ``share``. The
    sketches are merged in two stages, so the final task receives at most a few hundred.
    """
    if share < 16 / _MAX_ITEMS_TRACKED:
        raise ValueError(f"A sketch cannot keep its error bound for a share of {share}")
    sketch_capacity = math.ceil(16 / share)
    partial_sketches = (
        occurrences.where("to_intersection_name IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("queues"),
            expr(
                f"approx_top_k_accumulate(to_intersection_name, {sketch_capacity}) AS sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("queues").alias("queues"),
        expr(f"approx_top_k_combine(sketch, {sketch_capacity}) AS sketch"),
    )
    return (
        merged_sketch.selectExpr(
            "queues", f"inline(approx_top_k_estimate(sketch, {sketch_capacity}))"
        )
        .where(col("count") >= 0.75 * share * col("queues"))
        .selectExpr("item AS to_intersection_name", "count AS approx_rows")
    )
