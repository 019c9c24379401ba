"""Cluster locations by their hourly congestion profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tailback.analytics.locations import LOCATION_KEYS, filter_with_location
from tailback.operators.summaries import hourly_count_aggs, with_day_total
from tailback.schemas import HOUR_COLUMNS
from tailback.storage.scratch import materialize_with_metrics


def build_location_profiles(facts: DataFrame, min_hours: int = 10) -> DataFrame:
    """Build each location's ``profile``, the distribution of its ``occurrence_hours`` by hour.

    Locations with fewer than ``min_hours`` occurrence hours are dropped.
    """
    by_hour = (
        filter_with_location(facts).groupBy(*LOCATION_KEYS).agg(*hourly_count_aggs())
    )
    counts = with_day_total(by_hour, "occurrence_hours")
    return (
        counts.where(col("occurrence_hours") >= min_hours)
        .withColumn("counts", expr(f"array({', '.join(HOUR_COLUMNS)})"))
        .selectExpr(
            *LOCATION_KEYS,
            "occurrence_hours",
            "int(array_position(counts, array_max(counts)) - 1) AS busiest_hour",
            "transform(counts, n -> n / occurrence_hours) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster the profiles with k-means and add the assignment as ``cluster_no``."""
    profiles, metrics = materialize_with_metrics(profiles, locations=count("*"))
    if not metrics["locations"]:
        return profiles.withColumn("cluster_no", lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster_no").fit(
        features
    )
    return model.transform(features).drop("features")


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the location count and mean hourly shares for each cluster."""
    shares = [
        expr(f"avg(profile[{hour}]) AS {name}")
        for hour, name in enumerate(HOUR_COLUMNS)
    ]
    return clustered.groupBy("cluster_no").agg(count("*").alias("locations"), *shares)
