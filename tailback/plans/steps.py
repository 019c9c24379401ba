"""Plans that run individual ETL steps, for tracing unexpected results to their source."""

from pyspark.sql import DataFrame, SparkSession

from tailback.jobs import etl
from tailback.operators import conform, labels, scoping, scoring, summaries
from tailback.plans import settings
from tailback.plans.workspace import Workspace
from tailback.schemas import HOUR_COLUMNS, select_fields
from tailback.sources import database, deliveries, json_records, wide_csv, workbooks
from tailback.sources.dataset import Dataset
from tailback.sources.files import read_stored_files

SEGMENTS_PER_ROAD_SQL = """
    SELECT nlfid, station_direction, map_version, count(DISTINCT xd_seg_id) AS segments
    FROM {segment_map}
    WHERE :as_of BETWEEN start_date AND coalesce(end_date, :as_of)
    GROUP BY nlfid, station_direction, map_version
"""


def read_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed records from the plain extracts, with their per-file record numbers."""
    files_df = read_stored_files(
        Dataset(spark, data_dir).landed_files, deliveries.EXTRACT_SUFFIX
    )
    return deliveries.read_occurrences(files_df, on_error="skip").rows("record_no")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id and label of every record in the label files."""
    files_df = read_stored_files(Dataset(spark, data_dir).label_files)
    return deliveries.read_labels(files_df, deliveries.REQUIRED_LABEL_COLUMNS).rows()


def read_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed records from the staged files, leaving timestamps as strings."""
    return wide_csv.read_wide_csv(
        read_stored_files(Dataset(spark, data_dir).staged_files)
    ).rows()


def strip_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records' local timestamps without their UTC offsets."""
    stripped_df = conform.strip_offset(read_wide_csv(spark, data_dir))
    return stripped_df.select("file_name", "id", "start_date_et", "end_date_et")


def read_workbook_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data sheet of every workbook, keeping the original headers."""
    files_df = read_stored_files(Dataset(spark, data_dir).workbooks)
    schema = select_fields(workbooks.SHEET_COLUMNS, "Id", *workbooks.CLOCK_HEADERS)
    return workbooks.read_workbook_sheet(files_df, workbooks.DATA_SHEET, schema)


def rename_hour_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the data sheets' hour columns by hour number."""
    return workbooks.rename_hour_columns(read_workbook_sheet(spark, data_dir))


def json_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON insert batches into wide rows."""
    batches_df = Dataset(spark, data_dir).json_batches
    return json_records.json_to_rows(batches_df, "payload", keep=["batch_id"])


def read_warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segments per road using a SQL query with the run date as a bind parameter."""
    segment_map_df = Dataset(spark, data_dir).segment_map
    return database.read_warehouse_query(
        spark,
        SEGMENTS_PER_ROAD_SQL,
        {"as_of": settings.RUN_DATE},
        segment_map=segment_map_df,
    )


def effective_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment map rows effective on the run date."""
    return scoping.effective_on(Dataset(spark, data_dir).segment_map, settings.RUN_DATE)


def active_map_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map versions active on the run date."""
    return scoping.active_map_versions(
        Dataset(spark, data_dir).segment_map, settings.RUN_DATE
    )


def current_map_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map version selected for the run date."""
    return scoping.current_map_version(
        Dataset(spark, data_dir).segment_map, settings.RUN_DATE
    )


def restrict_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter occurrences to the main corridor's current segments."""
    dataset = Dataset(spark, data_dir)
    version = scoping.require_map_version(dataset.segment_map, settings.RUN_DATE)
    segments_df = scoping.corridor_segments(
        dataset.segment_map, version, settings.MAIN_CORRIDOR
    )
    return scoping.restrict_to_segments(dataset.occurrences, segments_df)


def filter_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter occurrences to the manual run's date window."""
    return scoping.filter_date_window(
        Dataset(spark, data_dir).occurrences, settings.MANUAL_WINDOW
    )


def filter_weekly_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter occurrences to the weekly run's date window."""
    occurrences_df = Dataset(spark, data_dir).occurrences
    return scoping.filter_weekly_window(occurrences_df, settings.WEEKLY_RUN_DATE)


def union_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the label table with the records from the label files."""
    labels_df = Dataset(spark, data_dir).occurrence_labels
    projected_df = labels_df.select("file_name", "id", "label", "landed_at")
    return labels.union_labels(projected_df, read_labels(spark, data_dir))


def filter_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter labels to the main corridor's direction."""
    labels_df = Dataset(spark, data_dir).occurrence_labels
    return labels.filter_direction(labels_df, settings.MAIN_DIRECTION)


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter labels to the main corridor's bounding box."""
    return labels.filter_bbox(
        Dataset(spark, data_dir).occurrence_labels, settings.MAIN_BOX
    )


def flagged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block list of flagged occurrence ids."""
    return labels.get_flagged_ids(Dataset(spark, data_dir).occurrence_labels)


def drop_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop occurrences whose ids are on the block list."""
    dataset = Dataset(spark, data_dir)
    return labels.drop_flagged(dataset.occurrences, dataset.occurrence_labels)


def parse_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each occurrence's start and end into UTC timestamps."""
    times_df = Dataset(spark, data_dir).occurrences.select(
        "id", "start_date", "end_date"
    )
    return scoring.parse_utc_times(times_df)


def with_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occurrence's start and end in both UTC and local time."""
    return scoring.with_local_times(parse_utc_times(spark, data_dir))


def with_clock_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occurrence's timestamps with local hour and minute columns."""
    return scoring.with_clock_parts(with_local_times(spark, data_dir))


def format_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each occurrence's UTC timestamps for staged files."""
    return conform.format_utc_times(parse_utc_times(spark, data_dir))


def format_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each occurrence's local timestamps for staged files."""
    return conform.format_local_times(with_local_times(spark, data_dir))


def with_impact_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occurrence's duration, length and impact factor."""
    occurrences_df = Dataset(spark, data_dir).occurrences
    return scoring.with_impact_factor(
        occurrences_df.select("id", "max_duration_minutes", "max_length_miles")
    )


def allocate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored fact's hour columns from its local times and total impact."""
    facts_df = Dataset(spark, data_dir).wide_facts.drop(*HOUR_COLUMNS)
    return scoring.allocate_hours(facts_df).select("id", *HOUR_COLUMNS)


def select_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert unflagged occurrences to wide rows, keeping the delivery's ``source_name``."""
    derived_df = scoring.derive_columns(
        scoring.parse_utc_times(drop_flagged(spark, data_dir))
    )
    return scoring.select_wide(derived_df, keep=["source_name"])


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the feed's wide rows to the warehouse schema."""
    return conform.conform_schema(select_wide(spark, data_dir))


def write_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed as one CSV output per delivery and read the records back."""
    staging_dir = Workspace(spark, data_dir).path("staged")
    wide_csv.write_wide_csv(select_wide(spark, data_dir), staging_dir)
    scan = wide_csv.read_wide_csv(wide_csv.list_wide_csv(spark, [staging_dir]))
    return scan.rows().withColumnRenamed("file_name", "source_name")


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each fact row to a JSON object."""
    return json_records.rows_to_json(Dataset(spark, data_dir).wide_facts)


def append_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the whole feed to the fact table and return the updated table."""
    fact_table = Workspace(spark, data_dir).warehouse().facts
    fact_table.append(conform_schema(spark, data_dir))
    return fact_table.read()


def with_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the local date used to group each fact in the summaries."""
    start_times_df = Dataset(spark, data_dir).wide_facts.select("id", "start_date_et")
    return summaries.with_local_date(start_times_df)


def daily_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per date, with one column per hour."""
    return summaries.daily_hour_counts(Dataset(spark, data_dir).wide_facts)


def daily_hour_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the facts' impact per date, with one column per hour."""
    return summaries.daily_hour_impact(Dataset(spark, data_dir).wide_facts)


def with_day_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a daily total column to the impact matrix."""
    return summaries.with_day_total(
        daily_hour_impact(spark, data_dir), "total_impact_factor"
    )


def order_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the count matrix by date."""
    return summaries.order_by_date(daily_hour_counts(spark, data_dir))


def unpivot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the impact matrix to one row per date and hour."""
    return summaries.unpivot_hours(daily_hour_impact(spark, data_dir), "impact_factor")


def count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the count table from the feed only."""
    return summaries.count_table(select_wide(spark, data_dir))


def impact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the impact table from the feed only."""
    return summaries.impact_table(select_wide(spark, data_dir))


def refresh_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored count table from the feed's summary, preserving the table's schema."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("counts")
    table.replace(summaries.count_table(workspace.data.wide_facts))
    table.refresh(summaries.hour_summary(select_wide(spark, data_dir)))
    return table.read()


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a stored impact matrix with its long format, overwriting the table's schema."""
    table = Workspace(spark, data_dir).table("impacts")
    table.replace(with_day_total(spark, data_dir))
    table.replace(summaries.unpivot_hours(table.read(), "impact_factor"))
    return table.read()


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manual date window for the whole network and return the rebuilt summaries."""
    workspace = Workspace(spark, data_dir)
    dataset = workspace.data
    warehouse = workspace.warehouse()
    etl.run_etl(
        dataset.occurrences,
        dataset.occurrence_labels,
        warehouse,
        settings.MANUAL_WINDOW,
    )
    return warehouse.summaries.read()
