"""Plans for analysing the segment map and resolving report requests against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tailback.analytics import requests, roadmap
from tailback.operators import scoping
from tailback.plans import settings
from tailback.sources.dataset import Dataset


def corridor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corridor's segments in the map version current on the run date."""
    dataset = Dataset(spark, data_dir)
    version_df = scoping.current_map_version(dataset.segment_map, settings.RUN_DATE)
    current_map_df = dataset.segment_map.where(
        col("map_version") == version_df.scalar()
    )
    return scoping.segments_by_corridor(current_map_df, dataset.corridors)


def map_versions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the map versions valid on each day and the version a run would have selected."""
    return roadmap.map_versions_by_day(
        Dataset(spark, data_dir).segment_map, settings.MAP_HISTORY
    )


def locate_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each occurrence's road and mileposts in the map effective on its date."""
    dataset = Dataset(spark, data_dir)
    occurrences_df = dataset.occurrences.select(
        "id", "source_name", "xd_seg_id", "start_date"
    )
    return roadmap.locate_occurrences(occurrences_df, dataset.segment_map).drop(
        "start_date"
    )


def segment_map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments added, removed or changed in each map version."""
    return roadmap.segment_map_changes(Dataset(spark, data_dir).segment_map)


def segment_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each segment among the overlapping segments of the next map version."""
    return roadmap.segment_crosswalk(Dataset(spark, data_dir).segment_map)


def segment_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each segment id to a lineage id that is stable across map versions."""
    return roadmap.segment_lineage(Dataset(spark, data_dir).segment_map)


def lineage_monthly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly impact per segment lineage, across changes of segment id."""
    dataset = Dataset(spark, data_dir)
    return roadmap.lineage_monthly_impact(
        dataset.occurrences, dataset.occurrence_labels, dataset.segment_map
    )


def milepost_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find milepost gaps and overlaps in each map version."""
    return roadmap.milepost_gaps(Dataset(spark, data_dir).segment_map)


def queue_segment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the queues overlapping each segment and their impact on it."""
    dataset = Dataset(spark, data_dir)
    return roadmap.queue_segment_impact(
        dataset.occurrences,
        dataset.occurrence_labels,
        dataset.segment_map,
        settings.QUEUE_MAP_VERSION,
    )


def plan_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a date window, map version and segments, or a rejection reason."""
    dataset = Dataset(spark, data_dir)
    return requests.plan_report_requests(
        dataset.report_requests, dataset.corridors, dataset.segment_map
    )


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates are covered by zero, one or multiple requests for each corridor."""
    return requests.request_coverage(Dataset(spark, data_dir).report_requests)
