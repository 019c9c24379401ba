"""Relationships between occurrences: duplicate reports and spillback chains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import ceil, col, count, expr, sqrt

from tailback.functions import geo
from tailback.functions.times import HOUR_SECONDS
from tailback.operators.graph import connected_groups, trace_to_roots
from tailback.operators.joins import skew_join
from tailback.operators.nearby import find_open_neighbours
from tailback.operators.ordered import hour_of, expand_to_active_hours
from tailback.operators.revisions import get_latest_occurrences
from tailback.operators.scoring import with_epoch_span
from tailback.storage.scratch import materialize

SAME_LOCATION_RADIUS_MILES = 0.25

_HEAD_COORD_COLUMNS = ("to_point_lat", "to_point_lon")


def filter_geolocated_reports(spans: DataFrame) -> DataFrame:
    """Keep rows with a valid ``begins``/``ends`` interval, a direction and a valid head point."""
    return (
        spans.where("begins <= ends AND direction IS NOT NULL")
        .where(geo.is_valid_point(*_HEAD_COORD_COLUMNS))
        .select(
            "id",
            "direction",
            geo.to_cartesian(*_HEAD_COORD_COLUMNS).alias("point"),
            "begins",
            "ends",
        )
    )


def duplicate_candidates(
    occurrences: DataFrame, miles: float = SAME_LOCATION_RADIUS_MILES
) -> DataFrame:
    """Find ids whose time interval is contained in that of another report within ``miles``.

    ``covered_by`` is the covering id with the latest end; ties break on earliest start, then
    smallest id.
    """
    return (
        _find_neighbours(_get_latest_spans(occurrences, *_HEAD_COORD_COLUMNS), miles)
        .where("leader.ends >= ends")
        .groupBy("id")
        .agg(expr("min(leader).id AS covered_by"))
    )


def duplicate_groups(
    occurrences: DataFrame, miles: float = SAME_LOCATION_RADIUS_MILES
) -> DataFrame:
    """Group ids that overlap in time and lie within ``miles``, directly or transitively."""
    latest = _get_latest_spans(occurrences, *_HEAD_COORD_COLUMNS)
    indexed = latest.withColumn("id", col("serial"))
    edges = _find_neighbours(indexed, miles).selectExpr("id AS a", "leader.id AS b")
    node_names = latest.selectExpr("serial AS node", "id AS name")
    return connected_groups(edges, node_names).withColumnRenamed("node", "id")


def trace_spillback_chains(occurrences: DataFrame) -> DataFrame:
    """Trace each queue that formed at the tail of an active queue back to the root of its chain.

    A queue's parent is the most recently started active queue whose tail is at the child's head.
    To avoid a pairwise join, heads and tails are deduplicated to distinct seconds and joined on
    time bins.
    """
    queues = (
        _get_latest_spans(occurrences, "to_intersection_name", "from_intersection_name")
        .where("begins <= ends AND direction IS NOT NULL")
        .withColumnsRenamed(
            {"to_intersection_name": "head", "from_intersection_name": "tail"}
        )
        .select("id", "head", "tail", "direction", "begins", "ends")
    )
    parents = _find_parent_queues(queues).withColumnRenamed("junction", "head")
    return trace_to_roots(skew_join(queues, parents, ["head", "direction", "begins"]))


def _get_latest_spans(occurrences: DataFrame, *location_cols: str) -> DataFrame:
    return get_latest_occurrences(
        with_epoch_span(occurrences), [*location_cols, "direction", "begins", "ends"]
    )


def _find_neighbours(spans: DataFrame, miles: float) -> DataFrame:
    return find_open_neighbours(filter_geolocated_reports(spans), miles)


def _find_parent_queues(queues: DataFrame) -> DataFrame:
    """Find the ``parent_id`` for each location and start time, using finer bins in busier hours."""
    location_keys = ["junction", "direction"]
    hour_keys = ["junction", "direction", "hour"]
    starts_per_hour = count("*").over(Window.partitionBy(*hour_keys))
    heads = materialize(
        queues.where("head != ''")
        .selectExpr("head AS junction", "direction", "begins")
        .distinct()
        .withColumn("hour", hour_of("begins"))
        .withColumn("width", ceil(HOUR_SECONDS / sqrt(starts_per_hour)))
    )
    bin_widths = heads.select(*hour_keys, "width").distinct()
    active_queues = expand_to_active_hours(
        queues.withColumnRenamed("tail", "junction"), bin_widths, location_keys
    )
    first_bin = f"floor(greatest(begins, hour * {HOUR_SECONDS}) / width)"
    last_bin = f"floor(least(ends, (hour + 1) * {HOUR_SECONDS} - 1) / width)"
    tails = (
        skew_join(active_queues, bin_widths, hour_keys)
        .selectExpr("*", f"explode(sequence({first_bin}, {last_bin})) AS bin")
        .groupBy(
            *hour_keys,
            "bin",
            expr("greatest(begins, bin * width - 1) AS after"),
            expr("least(ends, (bin + 1) * width) AS until"),
        )
        .agg(expr("min(struct(-begins AS age, id)) AS newest"))
    )
    return (
        heads.withColumn("bin", expr("floor(begins / width)"))
        .join(tails.hint("merge"), [*hour_keys, "bin"])
        .where("after < begins AND begins <= until")
        .groupBy(*hour_keys, "bin", "begins")
        .agg(expr("min(newest).id AS parent_id"))
        .select(*location_keys, "begins", "parent_id")
    )
