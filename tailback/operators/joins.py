"""Skew-tolerant joins and binned range joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64

from tailback.functions.roads import TICKS_PER_MILE

_PREFILTER_BUCKETS = 2**22


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup`` using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A table that was just grouped by the join keys does not, so a plain join to it sends
    all rows for a hot key to one task. Null-safe keys hash differently from grouping keys, which
    forces a separate shuffle of ``lookup`` and allows the split. Spark still broadcasts ``lookup``
    when its runtime size is small enough.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(aliases), F.expr(join_condition), how)
    return joined.drop(*aliases.values())


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose ``keys`` are in ``lookup``, allowing false positives.

    An exact semi-join shuffles every row once ``lookup`` is too large to broadcast. This avoids
    shuffling ``df`` by broadcasting only the bounded set of hash buckets that ``lookup`` occupies.
    The false positive rate grows with the size of ``lookup``. Matching is null-safe, and key types
    must be the same on both sides.
    """
    bucket = pmod(xxhash64(*keys), lit(_PREFILTER_BUCKETS))
    lookup_buckets = lookup.select(bucket.alias("_bucket")).distinct()
    return df.join(broadcast(lookup_buckets), bucket == col("_bucket"), "left_semi")


@dataclass(frozen=True)
class Bins:
    """Equal-width bins over the expected extent of an axis.

    Out-of-range values are clamped to the outermost bins. Results stay exact, and a range with an
    extreme endpoint costs no more than one that covers the full extent.
    """

    width: float
    lowest: float
    highest: float

    def of(self, expr: str) -> Column:
        """Return the bin index for the SQL expression ``expr``."""
        clamped = f"least(greatest({expr}, {self.lowest}d), {self.highest}d)"
        return F.expr(f"floor({clamped} / {self.width}d)")


def _year_start_epoch_day(year: int) -> int:
    return (date(year, 1, 1) - date(1970, 1, 1)).days


MILE_BINS = Bins(width=4, lowest=0, highest=1024)
TICK_BINS = Bins(width=TICKS_PER_MILE, lowest=0, highest=1024 * TICKS_PER_MILE)
WEEK_BINS = Bins(
    width=7, lowest=_year_start_epoch_day(2000), highest=_year_start_epoch_day(2060)
)
YEAR_BINS = Bins(
    width=365, lowest=_year_start_epoch_day(2000), highest=_year_start_epoch_day(2060)
)


def overlap_join(
    left: DataFrame,
    left_range: tuple[str, str],
    right: DataFrame,
    right_range: tuple[str, str],
    keys: Sequence[str],
    bins: Bins,
) -> DataFrame:
    """Join rows with equal ``keys`` and overlapping closed ranges, returning each pair once.

    A range is two numeric SQL expressions; pass the same one twice for a point. Null or reversed
    ranges match nothing. Rows are compared only within the bins they cover, which spreads a hot
    key across bins and avoids a Cartesian product per key. Apart from the join keys, the two sides
    must not share column names.

    A sort-merge join is forced to prevent broadcasting, because Spark's size estimates do not
    account for the rows added by binning.
    """
    (left_low, left_high), (right_low, right_high) = left_range, right_range
    return (
        _explode_bins(left, left_low, left_high, bins)
        .join(
            _explode_bins(right, right_low, right_high, bins).hint("merge"),
            [*keys, "_bin"],
        )
        .where(f"{left_low} <= {right_high} AND {right_low} <= {left_high}")
        .where(col("_bin") == bins.of(f"greatest({left_low}, {right_low})"))
        .drop("_bin")
    )


def _explode_bins(df: DataFrame, low: str, high: str, bins: Bins) -> DataFrame:
    if low == high:
        return df.withColumn("_bin", bins.of(low))
    bin_indices = sequence(bins.of(low), bins.of(high))
    return df.where(f"{low} <= {high}").withColumn("_bin", explode(bin_indices))
