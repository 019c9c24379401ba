"""File-based ETL: stage landed archives as CSV, then load the staged CSV into the fact table.

Each step tracks its progress in a ledger, so either can be interrupted and resumed at any point.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tailback.operators.conform import conform_schema, strip_offset
from tailback.operators.joins import skew_join
from tailback.operators.labels import mark_flagged
from tailback.operators.scoring import score_occurrences
from tailback.schemas import STAGED
from tailback.session import run_concurrently, get_parallelism
from tailback.sources import deliveries
from tailback.sources.csv_scan import CsvScan
from tailback.sources.files import list_files, repartition_listing
from tailback.sources.wide_csv import list_wide_csv, read_wide_csv, write_wide_csv
from tailback.storage.filesystem import Folder
from tailback.storage.ledger import Batch, Ledger
from tailback.storage.scratch import scratch_scope
from tailback.storage.table import Table
from tailback.storage.warehouse import Warehouse

_RECORDS_PER_FILE = 100_000


class Staging:
    """A staging area with one CSV output per archive and a ledger of the source archives.

    An output is visible only once its archive's receipt references it, which hides partial writes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = Ledger(spark, f"{path}/ledger")
        self._spark = spark
        self._folder = Folder(spark, path)

    def new_output_folder(self) -> str:
        return self._folder.child("csv", uuid4().hex)

    def outputs(self, not_in: Ledger | None = None) -> DataFrame:
        """List the staged files, skipping folders fully accepted by the ``not_in`` ledger."""
        staged = self.ledger.receipts.read().where("output IS NOT NULL")
        staged = deliveries.with_source_name(staged).withColumn(
            "file_name", col("source_name")
        )
        if not_in is not None:
            staged = not_in.not_accepted(staged)
        output_folders = staged.select("output").distinct().collect()
        return list_wide_csv(self._spark, [row.output for row in output_folders])


def read_block_list(spark: SparkSession, label_folder: str) -> DataFrame:
    """Read the ``id`` and ``label`` of every record in a folder of label files."""
    files = list_files(spark, label_folder)
    return deliveries.read_labels(files, deliveries.REQUIRED_LABEL_COLUMNS).rows()


def stage_archives(
    spark: SparkSession, landing: str, label_folder: str, staging: Staging
) -> None:
    """Stage each pending archive as wide rows without flagged duplicates, then mark it processed.

    The receipts list skipped archives and each archive's counts of malformed records and
    ``duplicates_removed``. Malformed records are written to the ledger's quarantine table.
    """
    labels = read_block_list(spark, label_folder)
    for batch in staging.ledger.batches(
        list_files(spark, landing, deliveries.ARCHIVE_SUFFIX)
    ):
        _stage_batch(batch, labels, staging)


def load_staged_files(files: DataFrame, facts: Table, ledger: Ledger) -> DataFrame:
    """Append each pending staged file atomically and return the appended rows as stored.

    A rejected file's receipt records the reason as its status (``bad_header``, ``field_count`` or
    ``unfit_value``) and identifies the first bad record.
    """
    load_ids = [_load_batch(batch, facts, ledger) for batch in ledger.batches(files)]
    return facts.read_load(*load_ids)


def run_archive_etl(
    spark: SparkSession,
    landing: str,
    label_folder: str,
    staging: Staging,
    warehouse: Warehouse,
) -> None:
    """Stage new archives, load all pending staged files, and rebuild the summaries."""
    stage_archives(spark, landing, label_folder, staging)
    load_staged_files(
        staging.outputs(not_in=warehouse.loaded), warehouse.facts, warehouse.loaded
    )
    warehouse.rebuild_summaries()


@scratch_scope()
def _stage_batch(batch: Batch, labels: DataFrame, staging: Staging) -> None:
    scan = deliveries.read_zipped_occurrences(
        repartition_listing(batch.files), on_error="skip"
    )
    scan = CsvScan(mark_flagged(scan.lines, labels), scan.columns).materialized()
    unflagged = _repartition_by_archive(
        scan.rows("record_no", "flagged").where("NOT flagged")
    )
    output = staging.new_output_folder()
    run_concurrently(
        unflagged.sparkSession,
        lambda: write_wide_csv(
            score_occurrences(unflagged, keep=["source_name"]), output
        ),
        lambda: staging.ledger.quarantine.append(scan.malformed(), batch.load_id),
    )
    receipts = scan.files(
        expr("count_if(flagged AND NOT malformed) AS duplicates_removed")
    )
    has_output = col("good_rows") > col("duplicates_removed")
    staging.ledger.retire(
        batch.load_id, receipts.withColumn("output", when(has_output, output))
    )


def _repartition_by_archive(records: DataFrame) -> DataFrame:
    """Repartition records by source archive, splitting large archives into chunks.

    Joining a large block list shuffles the records, so each task would otherwise write one file
    per archive.
    """
    chunk_id = expr(f"record_no div {_RECORDS_PER_FILE}")
    num_partitions = get_parallelism(records.sparkSession)
    return deliveries.with_source_name(
        records.repartition(num_partitions, "file_name", chunk_id)
    )


@scratch_scope()
def _load_batch(batch: Batch, facts: Table, ledger: Ledger) -> str:
    scan = read_wide_csv(batch.files).materialized()
    rejected = (
        scan.lines.where("problem IS NOT NULL OR malformed")
        .select("file_name")
        .distinct()
    )
    accepted = skew_join(scan.rows(), rejected, ["file_name"], "left_anti")
    run_concurrently(
        facts.spark,
        lambda: facts.append(conform_schema(strip_offset(accepted)), batch.load_id),
        lambda: ledger.quarantine.append(scan.malformed(), batch.load_id),
    )
    reason = f"if(array_size(fields) = {len(STAGED)}, 'unfit_value', 'field_count')"
    first_bad = expr(
        f"min(if(malformed, struct(record_no, {reason} AS reason), NULL)) AS bad"
    )
    receipts = scan.files(first_bad).selectExpr(
        "file_name",
        "coalesce(bad.reason, status) AS status",
        "good_rows",
        "bad_rows",
        "bad.record_no AS first_bad_record",
    )
    ledger.retire(batch.load_id, receipts)
    return batch.load_id
