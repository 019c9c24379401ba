"""Column expressions for mileposts and queue metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    greatest,
    least,
    lit,
    raise_error,
    rint,
    typeof,
    when,
)

from tailback.functions.fields import DECIMAL_PATTERN

TICKS_PER_MILE = 1000

# Far larger than any real milepost, but small enough that sums of ticks cannot overflow.
_MAX_MILEPOST_MILES = 1e12


def parse_milepost(value: Column) -> Column:
    """Parse a string or numeric milepost, ignoring surrounding spaces; null if malformed."""
    text = value.cast("string")
    parsed = when(text.rlike(rf"^ *{DECIMAL_PATTERN} *\z"), text).try_cast("double")
    return when(typeof(value) == "string", parsed).otherwise(value.try_cast("double"))


def milepost_to_ticks(milepost: Column) -> Column:
    """Convert a milepost to integer ticks (thousandths of a mile) for exact comparisons and sums.

    An out-of-range milepost fails the job with an error that includes the value.
    """
    error_message = concat(lit("No road has the milepost "), milepost.cast("string"))
    range_check = when(
        F.abs(milepost) > _MAX_MILEPOST_MILES, raise_error(error_message)
    )
    return _miles_to_ticks(range_check.otherwise(milepost))


def length_to_ticks(miles: Column) -> Column:
    """Convert a length in miles to ticks; null and negative lengths become 0.

    Lengths are capped at the full milepost range, since longer ones cover no additional road.
    """
    return _miles_to_ticks(
        least(greatest(miles, lit(0.0)), lit(2 * _MAX_MILEPOST_MILES))
    )


def impact() -> Column:
    """Return an occurrence's impact factor: duration in minutes times maximum length in miles."""
    return expr("max_duration_minutes * max_length_miles")


def total(value: Column | str) -> Column:
    """Sum doubles, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0.0))


def _miles_to_ticks(miles: Column) -> Column:
    return rint(F.round(miles, 3) * TICKS_PER_MILE).cast("long")
