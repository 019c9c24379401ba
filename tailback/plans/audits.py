"""Data quality audits for the feed, labels and files."""

from pyspark.sql import DataFrame, SparkSession

from tailback.analytics import quality, relations
from tailback.jobs.imports import ValidatedOccurrences
from tailback.plans.workspace import Workspace
from tailback.sources.dataset import Dataset
from tailback.sources.files import read_stored_files
from tailback.sources.workbooks import read_legacy_workbooks


def validate_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid and quarantined rows; return the latter with validation errors."""
    workspace = Workspace(spark, data_dir)
    validated = ValidatedOccurrences(spark, workspace.path("validated"))
    validated.replace(workspace.data.occurrences, workspace.data.segment_map)
    return validated.quarantined().select("id", "source_name", "faults")


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the blocklist removes and the duplicates it misses, per delivery."""
    dataset = Dataset(spark, data_dir)
    return quality.dedup_audit(dataset.occurrences, dataset.occurrence_labels)


def allocation_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact under- or over-allocated to clock hours, by month and cause."""
    return quality.allocation_loss_audit(Dataset(spark, data_dir).wide_facts)


def audit_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts whose local times, impact or hourly values differ from recomputed ones."""
    return quality.audit_stored_facts(Dataset(spark, data_dir).wide_facts)


def reconcile_feed_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate, stale and unexpected ids in the fact table, per day."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile_feed_with_facts(
        dataset.occurrences, dataset.occurrence_labels, dataset.wide_facts
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivery lag in days for each month's occurrences."""
    return quality.delivery_lag(Dataset(spark, data_dir).occurrences)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting labels and ids whose only flag is misspelt."""
    return quality.label_conflicts(Dataset(spark, data_dir).occurrence_labels)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily label coverage and the share of labelled occurrences that were flagged."""
    dataset = Dataset(spark, data_dir)
    return quality.label_coverage(dataset.occurrences, dataset.occurrence_labels)


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each occurrence's measurements across deliveries."""
    return quality.delivery_revisions(Dataset(spark, data_dir).occurrences)


def truncation_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intersection names that collide when the warehouse truncates them."""
    return quality.truncation_collisions(Dataset(spark, data_dir).occurrences)


def audit_landed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed archive's status, record counts and ids seen in earlier archives."""
    return quality.audit_archives(Dataset(spark, data_dir).landed_files)


def reconcile_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each legacy workbook's summary sheets and its data sheet."""
    scan = read_legacy_workbooks(read_stored_files(Dataset(spark, data_dir).workbooks))
    return quality.reconcile_workbooks(scan.rows())


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates to label: ids contained in another report at a nearby location."""
    return relations.duplicate_candidates(Dataset(spark, data_dir).occurrences)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports that describe the same congestion event."""
    return relations.duplicate_groups(Dataset(spark, data_dir).occurrences)
