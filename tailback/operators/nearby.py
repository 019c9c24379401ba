"""Spatiotemporal neighbour search over reports, without an all-pairs comparison.

Space is partitioned into a grid of cubes small enough that any two points in one cube are within
the search radius. At any time, a cube's *leader* is the report with the latest end time among those
that have started in it. Each report probes every cube within the radius for its leader. If the
leader is in range, the cube's other reports can be skipped. Otherwise, a sparse cube is searched
exhaustively, and a dense cube is subdivided and probed again.

Nearly all probes are resolved after a single shuffle, by a sweep over partitions keyed by block of
cubes and day. The rest fall back to joins, which shuffle each report many times but can split any
hot spot. The fallback handles probes whose leader is out of range and partitions that are too large
for one task.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    lead,
    lit,
    when,
)

from tailback.functions import geo
from tailback.functions.times import HOUR_SECONDS
from tailback.operators.joins import skew_join, prefilter_by_keys
from tailback.operators.ordered import (
    day_of,
    hour_of,
    expand_to_active_hours,
    expand_to_later_periods,
)
from tailback.storage.scratch import materialize, materialize_with_metrics

DENSE_CUBE_THRESHOLD = 64
SWEEP_ROWS = 200_000

_REPORT_COLUMNS = ["id", "direction", "point", "begins", "ends"]
_LEADER_STRUCT = "struct(-ends AS rank, begins, id, ends, point)"
_LEADER_SORT_KEY = "struct(leader.begins, leader.rank, leader.id)"
_REPORT_SORT_KEY = "struct(begins, -ends AS rank, id)"
_SLOT_KEYS = ["cube", "hour", "direction"]
_SWEEP_KEYS = ["block", "day", "direction"]
_CUBES_PER_SWEEP_SIDE = 32
_SUBDIVISION = 4
_MAX_SUBDIVISION_LEVEL = 8
_RADII_PER_BLOCK = 4


def find_open_neighbours(
    reports: DataFrame,
    radius_miles: float,
    dense_threshold: int = DENSE_CUBE_THRESHOLD,
    sweep_rows: int = SWEEP_ROWS,
) -> DataFrame:
    """Pair each report with earlier ones within ``radius_miles`` that are still open at its start.

    ``reports`` must have a unique ``id``, ``direction``, ``point``, and ``begins`` and ``ends`` in
    seconds; it is scanned several times. Ties on start time are ordered by end time descending,
    then id ascending. The result contains the report columns and a ``leader`` struct. Only a few
    pairs are returned per report, always including the latest-ending match in each cube:
    ``min(leader)`` is the best match overall, and the pairs form the same connected components as
    the full set of matches. ``dense_threshold`` and ``sweep_rows`` only affect the search strategy.
    """
    radius = geo.chord_miles(radius_miles)
    cube_size = 0.999 * radius / math.sqrt(3)
    members = reports.select(
        *_REPORT_COLUMNS, geo.cube("point", cube_size).alias("cube")
    )
    replicated = _replicate_to_blocks(
        reports.select(*_REPORT_COLUMNS), radius, _CUBES_PER_SWEEP_SIDE * cube_size
    )
    hot_keys, metrics = materialize_with_metrics(
        replicated.groupBy(*_SWEEP_KEYS).count().where(col("count") > sweep_rows),
        n=count("*"),
    )
    matches = []
    if metrics["n"]:
        queries = skew_join(
            replicated.where("asks"), hot_keys, _SWEEP_KEYS, "left_semi"
        )
        queries = queries.select(
            *_REPORT_COLUMNS, geo.cube("point", cube_size).alias("home")
        ).distinct()
        matches += _join_by_cube(
            queries,
            members,
            _find_neighbour_cubes(members, radius),
            cube_size,
            radius,
            dense_threshold,
        )
        replicated = skew_join(replicated, hot_keys, _SWEEP_KEYS, "left_anti")

    is_near = geo.distance("point", "leader.point") <= radius
    candidates, metrics = materialize_with_metrics(
        _sweep_leaders(replicated, cube_size, radius), far=count_if(~is_near)
    )
    matches.append(candidates.where(is_near).drop("cube"))
    if metrics["far"]:
        queries = materialize(
            candidates.where(~is_near).selectExpr(*_REPORT_COLUMNS, "cube AS home")
        )
        members = _filter_candidate_members(members, queries)
        matches += _join_by_cube(
            queries,
            members,
            _cube_bounding_boxes(members, "home"),
            cube_size,
            radius,
            dense_threshold,
        )
    return reduce(DataFrame.unionByName, matches)


def _replicate_to_blocks(
    reports: DataFrame, radius: float, block_size: float
) -> DataFrame:
    """Replicate each report to every block and day where the sweep needs it.

    ``asks`` marks rows that probe for leaders, and ``stays`` marks rows that can be leaders.
    """
    home_block = geo.cube("point", block_size)
    queries = (
        reports.withColumn(
            "block", explode(geo.cubes_within("point", "point", radius, block_size))
        )
        .withColumn("day", day_of("begins"))
        .withColumns({"asks": lit(True), "stays": col("block") == home_block})
    )
    members = reports.withColumn("block", home_block)
    day_span = day_of("ends") - day_of("begins")
    overnight = members.where(day_span == 1).withColumn("day", day_of("ends"))
    multi_day = materialize(members.where(day_span > 1))
    block_keys = ["block", "direction"]
    relevant_queries = prefilter_by_keys(queries, multi_day, block_keys)
    later_days = materialize(
        expand_to_later_periods(multi_day, relevant_queries, block_keys, "day", day_of)
    )
    return queries.unionByName(
        overnight.unionByName(later_days).withColumns(
            {"asks": lit(False), "stays": lit(True)}
        )
    )


def _sweep_leaders(replicated: DataFrame, cube_size: float, radius: float) -> DataFrame:
    """Find the open ``leader`` of each ``cube`` within ``radius`` of each report.

    Both windows share one shuffle.
    """
    occupied_centres = collect_set(
        when(col("stays"), geo.cube_centre("point", cube_size))
    )
    distance_sq = " + ".join(
        f"pow(centre.{axis} - point.{axis}, 2)" for axis in geo.AXES
    )
    nearby_centres = (
        f"filter(centres, centre -> {distance_sq} <= {(radius + cube_size) ** 2!r}d)"
    )
    is_member = col("stays") & (col("cube") == geo.cube("point", cube_size))
    preceding_window = (
        Window.partitionBy(*_SWEEP_KEYS, "cube")
        .orderBy("begins", desc("ends"), "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        replicated.withColumn(
            "centres", occupied_centres.over(Window.partitionBy(*_SWEEP_KEYS))
        )
        .withColumn("centre", explode(expr(nearby_centres)))
        .withColumn("cube", geo.cube("centre", cube_size))
        .withColumn("member", when(is_member, col("point")))
        .withColumns(
            {
                "leader": expr(f"min(if(member IS NULL, NULL, {_LEADER_STRUCT}))").over(
                    preceding_window
                ),
                "box": geo.bounding_box_over("member", preceding_window),
            }
        )
        .where("asks AND leader.ends >= begins")
        .where(geo.distance_to_box("point", "point", "box") <= radius)
        .select(*_REPORT_COLUMNS, "cube", "leader")
    )


def _filter_candidate_members(members: DataFrame, queries: DataFrame) -> DataFrame:
    """Keep members that may be open when their cube is probed, and set ``home`` to that cube.

    A member that ends on its first day requires a query on that day, and one that ends by its
    second hour requires a query in those two hours. Longer-running members get a null period,
    which matches every query.
    """
    members = members.withColumn("home", col("cube"))
    for period_of, num_periods in ((day_of, 1), (hour_of, 2)):
        start = period_of("begins")
        periods = array(*[start - offset for offset in range(num_periods)], lit(None))
        query_periods = queries.withColumn("period", explode(periods))
        member_periods = members.withColumn(
            "period", when(period_of("ends") - start < num_periods, start)
        )
        members = prefilter_by_keys(
            member_periods, query_periods, ["home", "direction", "period"]
        ).drop("period")
    return materialize(members)


def _join_by_cube(
    queries: DataFrame,
    members: DataFrame,
    cubes: DataFrame,
    cube_size: float,
    radius: float,
    dense_threshold: int,
) -> list[DataFrame]:
    """Match ``queries`` against the members of the ``cubes`` listed for their ``home`` cube."""
    matches = []
    for level in range(_MAX_SUBDIVISION_LEVEL + 1):
        probes = materialize(
            skew_join(queries, cubes, ["home", "direction"])
            .where(geo.distance_to_box("point", "point", "box") <= radius)
            .select(*_REPORT_COLUMNS, "cube", hour_of("begins").alias("hour"))
        )
        active_members = expand_to_active_hours(
            members.select(*_REPORT_COLUMNS, "cube"), probes, ["cube", "direction"]
        )
        outcome = (
            when(geo.distance("point", "leader.point") <= radius, "found")
            .when(
                (col("crowd") <= dense_threshold)
                | lit(level == _MAX_SUBDIVISION_LEVEL),
                "search",
            )
            .otherwise("divide")
        )
        candidates, metrics = materialize_with_metrics(
            _join_leaders(probes, active_members).withColumn("outcome", outcome),
            search=expr("count_if(outcome = 'search')"),
            divide=expr("count_if(outcome = 'divide')"),
        )
        matches.append(
            candidates.where("outcome = 'found'").select(*_REPORT_COLUMNS, "leader")
        )
        if metrics["search"]:
            matches.append(
                _search_exhaustively(
                    candidates.where("outcome = 'search'"), active_members, radius
                )
            )
        if not metrics["divide"]:
            break
        cube_size /= _SUBDIVISION
        queries = candidates.where("outcome = 'divide'").selectExpr(
            *_REPORT_COLUMNS, "cube AS home"
        )
        members = _filter_candidate_members(members, queries).withColumn(
            "cube", geo.cube("point", cube_size)
        )
        cubes = _cube_bounding_boxes(members, "home")
    return matches


def _cube_bounding_boxes(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy("direction", *keys, "cube").agg(
        geo.bounding_box("point").alias("box")
    )


def _find_neighbour_cubes(members: DataFrame, radius: float) -> DataFrame:
    """Find the occupied cubes within ``radius`` of each occupied ``home`` cube.

    The grid geometry bounds the number of neighbours per cube.
    """
    boxes = _cube_bounding_boxes(members)
    block_size = _RADII_PER_BLOCK * radius
    home_cubes = boxes.selectExpr(
        "direction", "cube AS home", "box.low", "box.high"
    ).withColumn(
        "block", explode(geo.cubes_within("low", "high", 2 * radius, block_size))
    )
    candidate_cubes = boxes.withColumn("block", geo.cube("box.low", block_size))
    return (
        home_cubes.join(candidate_cubes.hint("merge"), ["block", "direction"])
        .where(geo.distance_to_box("low", "high", "box") <= radius)
        .select("direction", "home", "cube", "box")
    )


def _leader_intervals(active_members: DataFrame) -> DataFrame:
    """Return the successive leaders of each cube and hour.

    Pre-aggregation limits each window partition to one row per second.
    """
    second = expr(f"greatest(begins, hour * {HOUR_SECONDS} - 1) AS second")
    window = Window.partitionBy(*_SLOT_KEYS).orderBy("second")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        active_members.groupBy(*_SLOT_KEYS, second)
        .agg(expr(f"min({_LEADER_STRUCT}) AS leader"), count("*").alias("crowd"))
        .withColumns(
            {
                "best": F.min("leader").over(window),
                "crowd": F.sum("crowd").over(full_window),
            }
        )
        .where("leader.id = best.id")
        .withColumn("successor", lead(expr(_LEADER_SORT_KEY)).over(window))
        .drop("best", "second")
    )


def _join_leaders(probes: DataFrame, active_members: DataFrame) -> DataFrame:
    return (
        skew_join(probes, _leader_intervals(active_members).hint("merge"), _SLOT_KEYS)
        .where("begins BETWEEN leader.begins AND least(leader.ends, successor.begins)")
        .where(
            f"{_LEADER_SORT_KEY} < {_REPORT_SORT_KEY} AND coalesce({_REPORT_SORT_KEY} <= successor, true)"
        )
        .drop("successor")
    )


def _search_exhaustively(
    probes: DataFrame, active_members: DataFrame, radius: float
) -> DataFrame:
    candidates = active_members.selectExpr(*_SLOT_KEYS, f"{_LEADER_STRUCT} AS leader")
    return (
        probes.drop("leader")
        .join(candidates, _SLOT_KEYS)
        .where(f"{_LEADER_SORT_KEY} < {_REPORT_SORT_KEY} AND leader.ends >= begins")
        .where(geo.distance("point", "leader.point") <= radius)
        .groupBy(*_REPORT_COLUMNS, "cube")
        .agg(F.min("leader").alias("leader"))
        .drop("cube")
    )
