"""Plans that train models on earlier months and evaluate them on later ones."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tailback.analytics.corridors import CorridorTraffic
from tailback.jobs.imports import ScanReport, read_and_report
from tailback.models import (
    duplicates,
    duration,
    forecast,
    go_live,
    map_matching,
    rhythms,
)
from tailback.operators.revisions import get_latest_occurrences
from tailback.plans import settings
from tailback.plans.workspace import Workspace
from tailback.session import run_concurrently
from tailback.sources import deliveries
from tailback.sources.dataset import Dataset
from tailback.sources.files import read_stored_files
from tailback.storage.scratch import materialize

log = logging.getLogger(__name__)


def learn_duplicate_labels(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a classifier, save it to ``model_path`` and return each id's duplicate probability."""
    workspace = Workspace(spark, data_dir)
    features_df = duplicates.describe_reports(workspace.data.occurrences)
    labelled_df = materialize(
        duplicates.label_reports(
            features_df, workspace.data.occurrence_labels, settings.LABELS_HELD_OUT_FROM
        )
    )
    model = duplicates.train(labelled_df)
    scored_df = duplicates.score(model, labelled_df)
    run_concurrently(
        spark,
        lambda: model.save(model_path or workspace.path("model")),
        lambda: _report_metrics(workspace, duplicates.compute_auc(scored_df)),
    )
    return scored_df.select("id", "known_duplicate", "held_out", "score")


def predict_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual queue durations for the holdout set."""
    workspace = Workspace(spark, data_dir)
    queues = materialize(duration.get_queue_durations(workspace.data.occurrences))
    is_holdout = col("begins") >= settings.DURATIONS_HELD_OUT_FROM.timestamp()
    model = duration.DurationModel.fit(queues.where(~is_holdout))
    predictions = model.predict(queues.where(is_holdout))
    _report_metrics(workspace, model.errors(predictions))
    return predictions.select("id", "actual_minutes", "predicted_minutes")


def forecast_hourly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual hourly impact."""
    workspace = Workspace(spark, data_dir)
    series = materialize(
        forecast.build_hourly_series(
            workspace.data.wide_facts, settings.FORECAST_PERIOD
        )
    )
    forecasts = materialize(forecast.forecast(series, settings.FORECAST_FROM))
    _report_metrics(
        workspace, forecast.evaluate_forecast(series, forecasts, settings.FORECAST_FROM)
    )
    return forecasts


def cluster_location_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by daily profile and store the mean profile of each cluster."""
    workspace = Workspace(spark, data_dir)
    clustered_df = rhythms.cluster_profiles(
        rhythms.build_location_profiles(workspace.data.wide_facts)
    )
    workspace.table("mean_profiles").refresh(rhythms.summarize_clusters(clustered_df))
    return clustered_df.drop("profile")


def estimate_go_live_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the congestion reduction from each lane opening, net of changes elsewhere."""
    dataset = Dataset(spark, data_dir)
    latest_df = get_latest_occurrences(dataset.occurrences)
    traffic = CorridorTraffic.of(
        latest_df, dataset.occurrence_labels, dataset.segment_map, dataset.corridors
    )
    return go_live.estimate_go_live_effect(
        traffic, dataset.corridors, settings.FEED_PERIOD
    )


def match_queues_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each archive record's queue to the road segments it covers; report invalid input."""
    workspace = Workspace(spark, data_dir)
    dataset = workspace.data
    report = ScanReport(spark, workspace.path("report"))
    archives = read_stored_files(dataset.landed_files, deliveries.ARCHIVE_SUFFIX)
    scan = deliveries.read_zipped_occurrences(archives, on_error="skip")
    records = read_and_report(scan, report, "record_no")
    learned_landmarks = map_matching.learn_landmarks(
        dataset.occurrences, dataset.segment_map
    )
    interpolated_landmarks = map_matching.interpolate_landmarks(
        dataset.segment_geometry, dataset.segment_map
    )
    return map_matching.match_queues(
        deliveries.with_source_name(records),
        ["source_name", "record_no", "id"],
        learned_landmarks.unionByName(interpolated_landmarks),
        dataset.segment_map,
    )


def _report_metrics(workspace: Workspace, metrics_df: DataFrame) -> None:
    """Store and log model evaluation metrics; only one or two rows are collected."""
    table = workspace.table("quality")
    table.refresh(metrics_df)
    for row in table.read().collect():
        log.info("Model quality: %s", row.asDict())
