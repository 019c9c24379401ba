"""Geospatial column expressions.

Proximity is computed on 3D Cartesian coordinates, measured in miles from the centre of the
earth. A cubic grid avoids the discontinuity at the antimeridian and the distortion at the poles.
"""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

EARTH_RADIUS_MILES = 3958.8
AXES = ("x", "y", "z")

_BITS_PER_AXIS = 21


def chord_miles(surface_miles: float) -> float:
    """Convert a great-circle distance to a chord length, both in miles."""
    return 2 * EARTH_RADIUS_MILES * math.sin(surface_miles / (2 * EARTH_RADIUS_MILES))


def is_valid_point(lat: str, lon: str) -> Column:
    """Check that coordinates are in range and not 0,0, which the feed uses for unknown locations."""
    in_range_sql = f"abs({lat}) <= 90 AND abs({lon}) <= 180"
    return expr(f"coalesce({in_range_sql} AND NOT ({lat} = 0 AND {lon} = 0), false)")


def to_cartesian(lat: str, lon: str) -> Column:
    """Convert latitude and longitude columns in degrees to an ``x, y, z`` struct."""
    xy_radius_sql = f"{EARTH_RADIUS_MILES}d * cos(radians({lat}))"
    return expr(f"""struct(
            {xy_radius_sql} * cos(radians({lon})) AS x,
            {xy_radius_sql} * sin(radians({lon})) AS y,
            {EARTH_RADIUS_MILES}d * sin(radians({lat})) AS z)""")


def distance(point_a: str, point_b: str) -> Column:
    """Return the Euclidean distance in miles between two Cartesian point columns."""
    return _euclidean_norm([f"{point_a}.{axis} - {point_b}.{axis}" for axis in AXES])


def cube(point: str, cube_size: float) -> Column:
    """Return the id of the grid cube containing a point.

    Ids wrap around after two million cubes along an axis, so only very fine grids have collisions.
    """
    return expr(
        _encode_cube_id(*(f"floor({point}.{axis} / {cube_size!r}d)" for axis in AXES))
    )


def cube_centre(point: str, cube_size: float) -> Column:
    """Return the centre of the grid cube containing a point."""
    centre_exprs = (
        f"(floor({point}.{axis} / {cube_size!r}d) + 0.5d) * {cube_size!r}d AS {axis}"
        for axis in AXES
    )
    return expr(f"struct({', '.join(centre_exprs)})")


def cubes_within(
    min_corner: str, max_corner: str, buffer_miles: float, cube_size: float
) -> Column:
    """Return the ids of grid cubes intersecting a box expanded by ``buffer_miles`` on each side."""
    x_indexes, y_indexes, z_indexes = (
        f"sequence(floor(({min_corner}.{axis} - {buffer_miles!r}d) / {cube_size!r}d),"
        f" floor(({max_corner}.{axis} + {buffer_miles!r}d) / {cube_size!r}d))"
        for axis in AXES
    )
    cube_ids_sql = f"transform({z_indexes}, k -> {_encode_cube_id('i', 'j', 'k')})"
    return expr(
        f"flatten(transform({x_indexes}, i -> flatten(transform({y_indexes}, j -> {cube_ids_sql}))))"
    )


def bounding_box_over(point: str, window: WindowSpec) -> Column:
    """Return the :func:`bounding_box` of the points in a window, ignoring nulls."""
    min_corner, max_corner = (
        struct(*[agg_func(f"{point}.{axis}").over(window).alias(axis) for axis in AXES])
        for agg_func in (F.min, F.max)
    )
    return struct(min_corner.alias("low"), max_corner.alias("high"))


def bounding_box(point: str) -> Column:
    """Aggregate points into an axis-aligned bounding box with ``low`` and ``high`` corners."""
    min_corner, max_corner = (
        ", ".join(f"{agg_func}({point}.{axis}) AS {axis}" for axis in AXES)
        for agg_func in ("min", "max")
    )
    return expr(f"struct(struct({min_corner}) AS low, struct({max_corner}) AS high)")


def distance_to_box(min_corner: str, max_corner: str, box: str) -> Column:
    """Return the Euclidean distance in miles from the box with the given corners to ``box``."""
    return _euclidean_norm(
        [
            f"greatest({box}.low.{axis} - {max_corner}.{axis}, {min_corner}.{axis} - {box}.high.{axis}, 0d)"
            for axis in AXES
        ]
    )


def _encode_cube_id(*indexes: str) -> str:
    return " | ".join(
        f"shiftleft({index} & {2**_BITS_PER_AXIS - 1}, {axis_number * _BITS_PER_AXIS})"
        for axis_number, index in enumerate(indexes)
    )


def _euclidean_norm(components: list[str]) -> Column:
    return expr(
        "sqrt({})".format(
            " + ".join(f"pow({component}, 2)" for component in components)
        )
    )
