"""Reports by location, defined as the junction at a queue's head plus the direction.

Every report pre-aggregates facts by location, so a window partition has at most one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    median,
    row_number,
)

from tailback.functions.geo import is_valid_point
from tailback.functions.roads import total
from tailback.functions.times import is_working_day, month_start, working_day_number
from tailback.operators.graph import connected_components
from tailback.operators.joins import skew_join
from tailback.operators.ordered import rank_with_totals, with_running_totals
from tailback.operators.summaries import filter_dated_rows, with_day_total
from tailback.schemas import HOUR_COLUMNS
from tailback.storage.scratch import materialize

LOCATION_KEYS = ["to_intersection_name", "direction"]

_CELLS_PER_DEGREE = 100
_GRID_WIDTH = 400 * _CELLS_PER_DEGREE


def filter_with_location(facts: DataFrame) -> DataFrame:
    """Keep facts whose location keys are not null."""
    return facts.where("to_intersection_name IS NOT NULL AND direction IS NOT NULL")


def top_bottlenecks_by_month(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top locations by impact, with their overall rank in the previous month.

    To avoid ranking a whole month, the previous rank is computed by counting the locations that
    sort at or ahead of this one.
    """
    monthly = materialize(
        filter_dated_rows(filter_with_location(facts))
        .groupBy(month_start(col("date_et")).alias("month_start"), *LOCATION_KEYS)
        .agg(
            count("*").alias("fact_rows"),
            F.round(total("total_impact_factor"), 2).alias("impact_factor"),
        )
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("impact_factor"), *LOCATION_KEYS
    )
    top_locations = monthly.withColumn(
        "impact_rank", row_number().over(rank_window)
    ).where(col("impact_rank") <= top_n)
    join_keys = ["month_start", *LOCATION_KEYS]
    previous_month = monthly.selectExpr(
        "add_months(month_start, 1) AS month_start",
        *LOCATION_KEYS,
        "struct(-impact_factor, to_intersection_name, direction) AS standing",
    )
    previous_sort_keys = previous_month.selectExpr("month_start", "standing AS rival")
    top_with_previous = top_locations.select(*join_keys).join(previous_month, join_keys)
    previous_ranks = (
        skew_join(previous_sort_keys, top_with_previous, ["month_start"])
        .groupBy(*join_keys)
        .agg(expr("int(count_if(rival <= standing)) AS previous_rank"))
    )
    return top_locations.join(previous_ranks, join_keys, "left").select(
        "month_start",
        "impact_rank",
        *LOCATION_KEYS,
        "fact_rows",
        "impact_factor",
        "previous_rank",
    )


def peak_period_by_location(facts: DataFrame, hours: int = 3) -> DataFrame:
    """Return each location's highest-impact hour range on working days; it may span midnight."""
    hourly_profile = (
        filter_dated_rows(filter_with_location(facts))
        .where(is_working_day(col("date_et")))
        .groupBy(*LOCATION_KEYS)
        .agg(*[expr(f"sum(greatest({name}, 0d)) AS {name}") for name in HOUR_COLUMNS])
    )
    period_sum = " + ".join(
        f"cells[(first + {offset}) % 24]" for offset in range(hours)
    )
    period_struct = f"struct(round({period_sum}, 2) AS impact, -first AS early, {period_sum} AS exact)"
    return (
        with_day_total(hourly_profile, "whole_day")
        .where("whole_day > 0")
        .selectExpr(
            *LOCATION_KEYS, "whole_day", f"array({', '.join(HOUR_COLUMNS)}) AS cells"
        )
        .selectExpr(
            "*",
            f"array_max(transform(sequence(0, 23), first -> {period_struct})) AS peak",
        )
        .selectExpr(
            *LOCATION_KEYS,
            "-peak.early AS first_hour",
            "peak.impact AS peak_impact",
            "peak.exact / whole_day AS peak_share",
        )
    )


def duration_percentiles(
    facts: DataFrame, percentiles: Sequence[int] = (50, 80, 95)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of queue duration and length for each location.

    Uses a cumulative histogram, so no task has to hold all of a location's values.
    """
    unpivot_sql = (
        "stack(2, 'minutes', double(max_duration_minutes), 'miles', max_length_miles)"
    )
    histogram = (
        filter_with_location(facts)
        .where("max_duration_minutes >= 0 AND max_length_miles >= 0")
        .selectExpr(*LOCATION_KEYS, f"{unpivot_sql} AS (measure, value)")
        .groupBy(*LOCATION_KEYS, "measure", "value")
        .count()
    )
    bucket = expr("floor(256 * log1p(value))")
    cumulative = with_running_totals(
        histogram, [*LOCATION_KEYS, "measure"], "value", bucket, ["count"]
    )
    percentile_cols = [
        expr(f"""{data_type}(min(value) FILTER (
                    WHERE measure = '{measure}' AND 100 * running_count >= {percentile} * total_count
                )) AS {measure}_p{percentile}""")
        for measure, data_type in (("minutes", "int"), ("miles", "double"))
        for percentile in percentiles
    ]
    return cumulative.groupBy(*LOCATION_KEYS).agg(
        F.max("total_count").alias("fact_rows"), *percentile_cols
    )


def impact_concentration(facts: DataFrame) -> DataFrame:
    """Rank all locations by impact, with their individual and cumulative share of the total."""
    location_impacts = (
        filter_with_location(facts)
        .where("total_impact_factor > 0")
        .groupBy(*LOCATION_KEYS)
        .agg(F.round(F.sum("total_impact_factor"), 2).alias("impact_factor"))
    )
    sort_order = [desc("impact_factor"), *map(asc, LOCATION_KEYS)]
    return rank_with_totals(location_impacts, sort_order, "impact_factor").selectExpr(
        *LOCATION_KEYS,
        "impact_factor",
        "rank AS impact_rank",
        "try_divide(impact_factor, grand_total) AS impact_share",
        "try_divide(running_total, grand_total) AS cumulative_share",
    )


def unusual_days(
    facts: DataFrame, mad_threshold: float = 5, min_days: int = 10
) -> DataFrame:
    """Find days when a location's impact is unusually high.

    A day is an outlier if its impact exceeds the location's median by more than ``mad_threshold``
    median absolute deviations (MAD).
    """
    location_window = Window.partitionBy(*LOCATION_KEYS)
    deviation = col("impact_factor") - col("median_impact")
    return (
        filter_dated_rows(filter_with_location(facts))
        .where("total_impact_factor > 0")
        .groupBy(*LOCATION_KEYS, "date_et")
        .agg(F.round(F.sum("total_impact_factor"), 2).alias("impact_factor"))
        .withColumn("days", count("*").over(location_window))
        .where(col("days") >= min_days)
        .withColumn("median_impact", median("impact_factor").over(location_window))
        .withColumn("median_deviation", median(F.abs(deviation)).over(location_window))
        .where(deviation - mad_threshold * col("median_deviation") > 0.001)
        .drop("days")
    )


def recurring_streaks(facts: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive working days with congestion at a location."""
    date_window = Window.partitionBy(*LOCATION_KEYS).orderBy("date_et")
    return (
        filter_dated_rows(filter_with_location(facts))
        .where(is_working_day(col("date_et")))
        .groupBy(*LOCATION_KEYS, "date_et")
        .agg(total("total_impact_factor").alias("impact_factor"))
        .withColumn(
            "streak",
            working_day_number(col("date_et")) - row_number().over(date_window),
        )
        .groupBy(*LOCATION_KEYS, "streak")
        .agg(
            F.min("date_et").alias("first_day"),
            F.max("date_et").alias("last_day"),
            count("*").cast("int").alias("working_days"),
            F.sum("impact_factor").alias("impact_factor"),
        )
        .where("working_days >= 2")
        .drop("streak")
    )


def hotspot_zones(facts: DataFrame, min_rows: int = 3) -> DataFrame:
    """Cluster adjacent grid cells with many queue heads into zones, including diagonal cells."""
    dense_cells = materialize(
        facts.where(is_valid_point("to_point_lat", "to_point_lon"))
        .groupBy(
            expr(f"int(floor(to_point_lat * {_CELLS_PER_DEGREE})) AS cell_y"),
            expr(f"int(floor(to_point_lon * {_CELLS_PER_DEGREE})) AS cell_x"),
        )
        .agg(
            count("*").alias("fact_rows"), total("total_impact_factor").alias("impact")
        )
        .where(col("fact_rows") >= min_rows)
        .withColumn("node", expr(f"cell_y * {_GRID_WIDTH}L + cell_x"))
    )
    forward_neighbours = ", ".join(
        f"node + {offset}"
        for offset in (1, _GRID_WIDTH - 1, _GRID_WIDTH, _GRID_WIDTH + 1)
    )
    edges = dense_cells.selectExpr(
        "node AS a", f"explode(array({forward_neighbours})) AS b"
    ).join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    cells = dense_cells.join(connected_components(edges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    zones = cells.groupBy("component").agg(
        expr("min(struct(cell_y, cell_x)) AS first"),
        count("*").alias("zone_cells"),
        F.sum("impact").alias("zone_impact"),
    )
    return skew_join(cells, zones, ["component"]).selectExpr(
        "cell_y",
        "cell_x",
        "fact_rows",
        "first.cell_y AS zone_y",
        "first.cell_x AS zone_x",
        "zone_cells",
        "zone_impact",
    )
