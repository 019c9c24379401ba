"""Predict the probability that an occurrence is a duplicate, training on analyst-labelled days.

A duplicate is typically a short report within the time span of a longer one nearby. That also
happens by chance where queues are frequent, so the segment's daily report count is a feature too.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, floor, lit, struct

from tailback.analytics.relations import (
    SAME_LOCATION_RADIUS_MILES,
    filter_geolocated_reports,
)
from tailback.functions import geo
from tailback.functions.times import HOUR_SECONDS, parse_epoch_seconds
from tailback.operators.joins import skew_join
from tailback.operators.labels import DUPLICATE_LABEL, GENUINE_LABEL
from tailback.operators.nearby import find_open_neighbours
from tailback.operators.revisions import latest_delivery_agg
from tailback.operators.scoring import with_epoch_span
from tailback.storage.scratch import materialize

FEATURES = {
    "overlapped": "int(leader IS NOT NULL)",
    "covered": "int(leader.ends >= ends)",
    "covered_when_busy": "int(leader.ends >= ends) * ln(same_day)",
    "busy": "ln(same_day)",
    "miles_to_leader": "leader.miles",
    "leader_head_start": "log1p(begins - leader.begins)",
    "minutes": "log1p(greatest(max_duration_minutes, 0))",
    "minutes_unknown": "int(coalesce(max_duration_minutes <= 0, true))",
    "length": "log1p(greatest(max_length_miles, 0))",
    "head_inside_segment": "int(end_segment_offset_miles > 0)",
}

_REPORT_COLUMNS = [
    *["id", "first_begins", "begins", "ends", "day", "xd_seg_id"],
    *["direction", "to_point_lat", "to_point_lon"],
    *["max_duration_minutes", "max_length_miles", "end_segment_offset_miles"],
]
_SCORE_BINS = 100_000


def describe_reports(occurrences: DataFrame) -> DataFrame:
    """Compute ``features`` and ``first_begins`` (earliest start) per id, without using labels."""
    latest_reports = (
        occurrences.where("id IS NOT NULL")
        .withColumn("begins", parse_epoch_seconds(col("start_date")))
        .groupBy("id")
        .agg(latest_delivery_agg().alias("row"), F.min("begins").alias("first_begins"))
        .select("id", "first_begins", "row.*")
    )
    reports = materialize(
        with_epoch_span(latest_reports)
        .withColumn("day", floor(col("begins") / (24 * HOUR_SECONDS)))
        .select(*_REPORT_COLUMNS)
    )
    miles = geo.distance("point", "leader.point").alias("miles")
    candidate = struct(
        "leader.rank", "leader.begins", "leader.id", "leader.ends", miles
    )
    leaders = (
        find_open_neighbours(
            filter_geolocated_reports(reports), SAME_LOCATION_RADIUS_MILES
        )
        .groupBy("id")
        .agg(F.min(candidate).alias("leader"))
    )
    join_keys = ["xd_seg_id", "day"]
    daily_counts = reports.dropna(subset=join_keys).groupBy(*join_keys).count()
    features_sql = ", ".join(
        f"coalesce(double({feature}), 0d)" for feature in FEATURES.values()
    )
    return (
        skew_join(
            reports,
            daily_counts.withColumnRenamed("count", "same_day"),
            join_keys,
            "left",
        )
        .join(leaders, "id", "left")
        .selectExpr("id", "first_begins", f"array({features_sql}) AS features")
    )


def label_reports(
    reports: DataFrame, labels: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Add ``known_duplicate`` (null if unlabelled) and ``held_out`` to the report features."""
    labels_by_id = (
        labels.where(col("label").isin(DUPLICATE_LABEL, GENUINE_LABEL))
        .groupBy("id")
        .agg(bool_or(col("label") == DUPLICATE_LABEL).alias("known_duplicate"))
    )
    is_held_out = col("first_begins") >= holdout_start.timestamp()
    labelled = reports.join(labels_by_id, "id", "left")
    return labelled.withColumn("held_out", coalesce(is_held_out, lit(False)))


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the labelled reports that are not held out.

    One all-zero example per class is added as a prior, so training succeeds even without labels.
    """
    examples = labelled.where(
        "known_duplicate IS NOT NULL AND NOT held_out"
    ).selectExpr("double(known_duplicate) AS label", "features")
    prior = labelled.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id)", f"array_repeat(0d, {len(FEATURES)})"
    )
    training = examples.union(prior).withColumn("features", array_to_vector("features"))
    return LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(training)


def score(model: LogisticRegressionModel, reports: DataFrame) -> DataFrame:
    """Add ``score``, the probability of being a duplicate, as a native column expression."""
    weights = model.coefficients.toArray().tolist()
    terms = [f"{weight!r}d * features[{index}]" for index, weight in enumerate(weights)]
    margin = " + ".join([f"{model.intercept!r}d", *terms])
    return reports.withColumn("score", expr(f"1 / (1 + exp(-({margin})))"))


def score_delivery(occurrences: DataFrame, model_path: str) -> DataFrame:
    """Score new occurrences with a saved model and return ``id`` and ``score``."""
    model = LogisticRegressionModel.load(model_path)
    return score(model, describe_reports(occurrences)).select("id", "score")


def compute_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC (``auc``) separately for the training and holdout sets.

    Pairs are counted from a histogram of the scores; scores in the same bin count as a tie.
    """
    score_window = Window.partitionBy("held_out").orderBy("step")
    return (
        scored.where("known_duplicate IS NOT NULL")
        .groupBy("held_out", floor(col("score") * _SCORE_BINS).alias("step"))
        .agg(
            expr("count_if(known_duplicate) AS copies"),
            expr("count_if(NOT known_duplicate) AS genuine"),
        )
        .withColumn("beaten", F.sum("genuine").over(score_window) - col("genuine") / 2)
        .groupBy("held_out")
        .agg(
            F.sum("copies").alias("duplicates"),
            F.sum("genuine").alias("true_reports"),
            expr(
                "try_divide(sum(copies * beaten), double(sum(copies)) * sum(genuine)) AS auc"
            ),
        )
    )
