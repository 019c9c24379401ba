"""Predict queue duration from start location and time of day.

Durations are approximately log-normal, so the model is additive on the log scale, with one effect
for the local hour and one for the location. Both are derived from sums and counts, which can be
computed in a single pass over the data.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, ln, percentile_approx, zeroifnull

from tailback.analytics.locations import LOCATION_KEYS, filter_with_location
from tailback.functions.times import local_time_at
from tailback.operators.joins import skew_join
from tailback.operators.revisions import get_latest_occurrences
from tailback.operators.scoring import with_epoch_span
from tailback.schemas import HOURS

# Shrinkage pseudo-counts: each effect is estimated as if this many extra queues had zero effect.
HOUR_PRIOR = 30
LOCATION_PRIOR = 3

_MEDIAN_ACCURACY = 100_000


def get_queue_durations(occurrences: DataFrame) -> DataFrame:
    """Return the location, start time and ``actual_minutes`` of the latest record for each id.

    Ids whose latest record lacks a start time or a positive duration are dropped.
    """
    return (
        with_epoch_span(get_latest_occurrences(occurrences))
        .where("begins IS NOT NULL AND max_duration_minutes > 0")
        .select(
            "id",
            *LOCATION_KEYS,
            "begins",
            F.hour(local_time_at(col("begins"))).alias("hour"),
            col("max_duration_minutes").alias("actual_minutes"),
        )
    )


@dataclass(frozen=True)
class DurationModel:
    """Fitted model holding hourly log durations, location effects and the overall median."""

    hour_levels: list[float]
    location_effects: DataFrame
    median_minutes: float

    @classmethod
    def fit(cls, queues: DataFrame) -> "DurationModel":
        """Fit the model to the output of :func:`get_queue_durations`.

        If the input is empty, the model always predicts one minute.
        """
        queues = queues.withColumn("level", ln("actual_minutes"))
        median = percentile_approx("actual_minutes", 0.5, _MEDIAN_ACCURACY)
        hourly_rollup = queues.rollup("hour").agg(F.sum("level"), F.count("*"), median)
        stats_by_hour = {hour: values for hour, *values in hourly_rollup.collect()}
        overall_sum, overall_count, median_minutes = stats_by_hour.get(
            None, (0.0, 1, 1)
        )
        levels = []
        for hour in HOURS:
            level_sum, count, _ = stats_by_hour.get(hour, (0.0, 0, None))
            prior_sum = HOUR_PRIOR * overall_sum / overall_count
            levels.append((level_sum + prior_sum) / (count + HOUR_PRIOR))
        effect = F.sum(col("level") - _level_for_hour(levels)) / (
            F.count("*") + LOCATION_PRIOR
        )
        effects = (
            filter_with_location(queues)
            .groupBy(*LOCATION_KEYS)
            .agg(effect.alias("effect"))
        )
        return cls(levels, effects, median_minutes)

    def predict(self, queues: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, using only a row's hour and location."""
        predicted = exp(_level_for_hour(self.hour_levels) + zeroifnull("effect"))
        joined = skew_join(queues, self.location_effects, LOCATION_KEYS, "left")
        return joined.withColumn("predicted_minutes", predicted).drop("effect")

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the mean absolute log error of the model and a median baseline."""
        log_actual = ln("actual_minutes")
        return predictions.agg(
            F.count("*").alias("queues"),
            avg(F.abs(ln("predicted_minutes") - log_actual)).alias("model_error"),
            avg(F.abs(log_actual - math.log(self.median_minutes))).alias(
                "baseline_error"
            ),
        )


def _level_for_hour(levels: list[float]) -> Column:
    return expr(f"array({', '.join(f'{level!r}d' for level in levels)})[hour]")
