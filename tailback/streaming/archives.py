"""Incremental ingestion of archives from the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from tailback.operators.conform import conform_schema
from tailback.operators.scoring import process_occurrences
from tailback.session import run_concurrently
from tailback.sources.csv_scan import CsvScan
from tailback.sources.deliveries import (
    ARCHIVE_SUFFIX,
    read_zipped_occurrences,
    with_source_name,
)
from tailback.sources.files import list_files, repartition_listing, watch_files
from tailback.storage.ledger import Batch, Ledger
from tailback.storage.table import Table
from tailback.streaming.runner import run_available_now


def ingest_new_archives(
    spark: SparkSession,
    landing_path: str,
    labels_df: DataFrame,
    target: Table,
    ledger: Ledger,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Append the fact rows from each archive that has arrived since the last run, exactly once.

    Unreadable archives do not fail the run. Every archive is marked as processed in ``ledger``
    after its rows are committed, and its malformed records go to the ledger's quarantine table.
    Spark's file stream skips empty, hidden and modified files, so a final listing picks those up.
    """

    def build_facts(scan: CsvScan) -> DataFrame:
        wide_df = process_occurrences(
            with_source_name(scan.rows()), labels_df, keep=["source_name"]
        )
        return conform_schema(wide_df, keep=["source_name"])

    def load_batch(batch: Batch) -> None:
        scan = read_zipped_occurrences(
            repartition_listing(batch.files), on_error="skip"
        ).materialized()
        run_concurrently(
            spark,
            lambda: target.append(build_facts(scan), batch.load_id),
            lambda: ledger.quarantine.append(scan.malformed(), batch.load_id),
        )
        ledger.retire(batch.load_id, scan.files())

    stream_df = watch_files(spark, landing_path, ARCHIVE_SUFFIX, files_per_batch)
    run_available_now(
        stream_df, lambda df, load_id: load_batch(ledger.claim(df, load_id)), checkpoint
    )
    for missed_batch in ledger.batches(list_files(spark, landing_path, ARCHIVE_SUFFIX)):
        load_batch(missed_batch)
