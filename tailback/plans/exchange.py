"""Plans for file ingestion and data export."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tailback.jobs import archives, exports, imports
from tailback.jobs.dashboard import Dashboard, LegacyTables
from tailback.operators import labels
from tailback.plans import settings
from tailback.plans.workspace import Workspace
from tailback.schemas import RECORD, WIDE, select_fields
from tailback.session import run_concurrently
from tailback.sources import deliveries
from tailback.sources.csv_scan import CsvScan
from tailback.sources.deliveries import ARCHIVE_SUFFIX, EXTRACT_SUFFIX
from tailback.sources.json_records import decode_json
from tailback.sources.wide_csv import read_wide_csv

_HISTORY = "history"


def read_zipped_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed records from all landed archives; report and quarantine the rest."""
    workspace = Workspace(spark, data_dir)
    scan = deliveries.read_zipped_occurrences(
        workspace.files("landed_files", ARCHIVE_SUFFIX), "skip"
    )
    return deliveries.with_source_name(_read_with_report(scan, workspace)).select(
        "source_name", *RECORD.names
    )


def read_occurrence_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed records from all plain CSV extracts; report and quarantine the rest."""
    workspace = Workspace(spark, data_dir)
    scan = deliveries.read_occurrences(
        workspace.files("landed_files", EXTRACT_SUFFIX), "skip"
    )
    return _read_with_report(scan, workspace)


def read_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all label files into one table, reporting files that lack an id or label column."""
    workspace = Workspace(spark, data_dir)
    return _read_with_report(
        deliveries.read_labels(workspace.files("label_files")), workspace
    )


def corridor_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids flagged in label files for the main corridor's direction and bounding box."""
    files = Workspace(spark, data_dir).files("label_files")
    required_cols = ["id", "label", "direction", "to_point_lat", "to_point_lon"]
    labels_df = deliveries.read_labels(files, required_cols).rows()
    flagged_df = labels.corridor_duplicates(
        labels_df, settings.MAIN_DIRECTION, settings.MAIN_BOX
    )
    return flagged_df.select("file_name", "id")


def stage_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each landed archive as wide CSV; return the records read back from those outputs."""
    workspace = Workspace(spark, data_dir)
    staging = archives.Staging(spark, workspace.path("staging"))
    archives.stage_archives(spark, *_unpack_archives_and_labels(workspace), staging)
    return (
        read_wide_csv(staging.outputs())
        .rows()
        .withColumnRenamed("file_name", "source_name")
    )


def load_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid staged file to the fact table; return the appended rows as stored."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse()
    return archives.load_staged_files(
        workspace.files("staged_files"), warehouse.facts, warehouse.loaded
    )


def run_archive_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed archives and load them into the warehouse; return its summaries."""
    workspace = Workspace(spark, data_dir)
    staging = archives.Staging(spark, workspace.path("staging"))
    warehouse = workspace.warehouse()
    archives.run_archive_etl(
        spark, *_unpack_archives_and_labels(workspace), staging, warehouse
    )
    return warehouse.summaries.read()


def load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load legacy workbooks into four tables; return the union of the three long-format tables."""
    workspace = Workspace(spark, data_dir)
    tables = imports.WorkbookTables(spark, workspace.path("legacy"))
    imports.load_workbooks(spark, workspace.unpack("workbooks"), tables)
    facts, counts, impacts = (
        table.read().withColumn("sheet_name", lit(sheet))
        for sheet, table in tables.long.items()
    )
    return facts.unionByName(
        counts.unionByName(impacts), allowMissingColumns=True
    ).select(
        "file_name", "sheet_name", "sheet_row", "id", "date_et", "hour", "cell_value"
    )


def load_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON insert batches as wide rows; return the target table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table("records")
    imports.load_json_batches(
        workspace.data.json_batches, target, workspace.table("invalid_payloads")
    )
    return target.read()


def export_wide_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts as JSON Lines; return each line with a subset of its parsed fields."""
    workspace = Workspace(spark, data_dir)
    export_dir = exports.export_json(
        workspace.data.wide_facts, workspace.path("export")
    )
    schema = select_fields(
        WIDE, "id", "to_intersection_name", "start_date_et", "total_impact_factor"
    )
    return decode_json(spark.read.text(export_dir).toDF("record_json"), schema)


def replace_long_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts in long format, one row per clock hour; return the target table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table("long_facts")
    exports.replace_long_facts(workspace.data.wide_facts, target)
    return target.read()


def publish_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facts and both summaries over JDBC; return the database contents by day."""
    workspace = Workspace(spark, data_dir)
    dashboard = Dashboard(workspace.database())
    dashboard.publish(workspace.data.wide_facts, _HISTORY)
    return dashboard.contents_by_day(spark)


def run_database_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two weekly database loads, then rerun the second; return the database summaries."""
    workspace = Workspace(spark, data_dir)
    dataset = workspace.data
    dashboard = Dashboard(workspace.database())
    dashboard.database.append(
        dataset.segment_map, dashboard.map_table, load_id=_HISTORY
    )
    dashboard.append(dataset.wide_facts, _HISTORY)
    for weeks_back in (1, 0, 0):
        run_date = settings.WEEKLY_RUN_DATE - timedelta(weeks=weeks_back)
        dashboard.run_weekly_etl(
            dataset.occurrences, dataset.occurrence_labels, dataset.corridors, run_date
        )
    return dashboard.contents_by_hour(spark)


def migrate_workbooks_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the database's legacy tables with the workbook data; return control totals."""
    workspace = Workspace(spark, data_dir)
    tables = LegacyTables(workspace.database())
    tables.migrate(spark, workspace.unpack("workbooks"))
    return tables.control_totals(spark)


def _read_with_report(scan: CsvScan, workspace: Workspace) -> DataFrame:
    return imports.read_and_report(
        scan, imports.ScanReport(workspace.spark, workspace.path("report"))
    )


def _unpack_archives_and_labels(workspace: Workspace) -> list[str]:
    return run_concurrently(
        workspace.spark,
        lambda: workspace.unpack("landed_files", ARCHIVE_SUFFIX),
        lambda: workspace.unpack("label_files"),
    )
