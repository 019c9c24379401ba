"""Apply the blocklist of occurrences that analysts have labelled as duplicates."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tailback.operators.joins import skew_join

# A label indicates whether a report is genuine. Matching is case- and whitespace-sensitive.
DUPLICATE_LABEL = "No"
GENUINE_LABEL = "Yes"


@dataclass(frozen=True)
class Box:
    """Inclusive longitude and latitude bounds, in degrees."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float


def union_labels(*dfs: DataFrame) -> DataFrame:
    """Union labels from multiple sources by column name, without deduplicating."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_duplicate_labels(labels: DataFrame) -> DataFrame:
    """Return the label rows that flag a duplicate."""
    return labels.where(col("label") == DUPLICATE_LABEL)


def get_flagged_ids(labels: DataFrame) -> DataFrame:
    """Return the distinct ids flagged as duplicates, regardless of any conflicting labels."""
    return filter_duplicate_labels(labels).select("id").distinct()


def drop_flagged(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop rows whose id is flagged. A flagged null id drops all rows with a null id."""
    return skew_join(df, get_flagged_ids(labels), ["id"], "left_anti")


def keep_flagged(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows that :func:`drop_flagged` removes."""
    return skew_join(df, get_flagged_ids(labels), ["id"], "left_semi")


def mark_flagged(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a boolean ``flagged`` column that is true for rows :func:`drop_flagged` removes."""
    marked = skew_join(
        df, get_flagged_ids(labels).withColumn("flagged", lit(True)), ["id"], "left"
    )
    return marked.withColumn("flagged", col("flagged").isNotNull())


def filter_direction(df: DataFrame, direction: str) -> DataFrame:
    """Return rows whose direction of travel exactly matches ``direction``."""
    return df.where(col("direction") == direction)


def filter_bbox(df: DataFrame, bbox: Box) -> DataFrame:
    """Return rows whose queue head (the to-point) is within the bounding box."""
    return df.where(
        col("to_point_lon").between(bbox.lon_min, bbox.lon_max)
        & col("to_point_lat").between(bbox.lat_min, bbox.lat_max)
    )


def corridor_duplicates(labels: DataFrame, direction: str, bbox: Box) -> DataFrame:
    """Return label rows that flag a duplicate in ``direction`` with its queue head in ``bbox``."""
    return filter_duplicate_labels(
        filter_bbox(filter_direction(labels, direction), bbox)
    )
