"""Streaming plans that replay the dataset in batches, restarting the job between batches."""

from pyspark.sql import DataFrame, SparkSession

from tailback.jobs.archives import read_block_list
from tailback.operators.labels import filter_duplicate_labels
from tailback.plans.workspace import Workspace
from tailback.storage.ledger import Ledger
from tailback.storage.scratch import materialize
from tailback.storage.warehouse import FactTable
from tailback.streaming import archives
from tailback.streaming.congestion import CongestionAlerts, CongestionSessions
from tailback.streaming.occurrences import (
    HourSummaries,
    LabelledFeed,
    LatestOccurrences,
)
from tailback.streaming.periods import Periods
from tailback.streaming.replay import Replay, replay_files

# Each replay batch contains months of data.
_PERIODS = Periods(days=28)


def ingest_new_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each archive once as it lands and return the resulting fact table."""
    workspace = Workspace(spark, data_dir)
    labels_df = materialize(
        filter_duplicate_labels(read_block_list(spark, workspace.unpack("label_files")))
    )
    landing_dir = workspace.path("landing")
    checkpoint_dir = workspace.path("checkpoint")
    fact_table = FactTable(spark, workspace.path("facts"))
    ledger = Ledger(spark, workspace.path("ledger"))
    for _ in replay_files(workspace.data.landed_files, landing_dir):
        archives.ingest_new_archives(
            spark, landing_dir, labels_df, fact_table, ledger, checkpoint_dir
        )
    return fact_table.read()


def stream_hour_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the count and impact tables and return the combined summary."""
    workspace, feed_replay = _create_feed_replay(spark, data_dir)
    job = HourSummaries(spark, workspace.path("job"))
    for _ in feed_replay:
        job.run(feed_replay.stream, workspace.data.occurrence_labels)
    return job.summaries.read()


def stream_latest_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return the latest row for each id."""
    workspace, feed_replay = _create_feed_replay(spark, data_dir)
    job = LatestOccurrences(spark, workspace.path("job"))
    for _ in feed_replay:
        job.run(feed_replay.stream)
    return job.current.read()


def stream_apply_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish occurrences, retract them when flagged, and return the daily totals."""
    workspace, feed_replay = _create_feed_replay(spark, data_dir)
    label_replay = Replay(workspace.data.occurrence_labels, workspace.path("verdicts"))
    job = LabelledFeed(spark, workspace.path("job"), periods=_PERIODS)
    for _ in zip(feed_replay, label_replay):
        job.run(feed_replay.stream, label_replay.stream)
    return job.daily.read()


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on segments with high impact in a one-hour sliding window and return all alerts."""
    workspace, feed_replay = _create_feed_replay(spark, data_dir)
    job = CongestionAlerts(spark, workspace.path("job"), periods=_PERIODS)
    for _ in feed_replay:
        job.run(feed_replay.stream)
    return job.alerts.read()


def stream_congestion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each segment's occurrences into congestion sessions and return all sessions."""
    workspace, feed_replay = _create_feed_replay(spark, data_dir)
    job = CongestionSessions(spark, workspace.path("job"), periods=_PERIODS)
    for _ in feed_replay:
        job.run(feed_replay.stream)
    return job.spells()


def _create_feed_replay(spark: SparkSession, data_dir: str) -> tuple[Workspace, Replay]:
    workspace = Workspace(spark, data_dir)
    return workspace, Replay(workspace.data.occurrences, workspace.path("feed"))
