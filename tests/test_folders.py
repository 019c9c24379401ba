"""Check that ingestion tracks every file in a folder. Empty and corrupt files are synthetic."""

import os

import pytest

from tailback.jobs import archives
from tailback.sources.files import list_files
from tailback.storage.warehouse import Warehouse
from tailback.streaming.archives import ingest_new_archives
from tests import builders
from tests.builders import write_files, occurrence
from tests.compare import assert_same_rows


def read_file_statuses(table):
    return table.read().select("file_name", "status")


@pytest.mark.parametrize("streamed", [False, True])
def test_records_status_of_empty_hidden_and_modified_archives(
    spark, tmp_path, streamed
):
    landing_dir = tmp_path / "landing"
    labels_dir = write_files(tmp_path / "labels", {})
    warehouse = Warehouse(spark, str(tmp_path))
    staging = archives.Staging(spark, f"{tmp_path}/s")

    def write_and_ingest(contents, mtime):
        folder = write_files(landing_dir, contents)
        for name in contents:
            os.utime(landing_dir / name, (mtime, mtime))
        if streamed:
            sink_args = warehouse.facts, staging.ledger, f"{tmp_path}/checkpoint"
            ingest_new_archives(spark, folder, builders.labels(spark), *sink_args)
        else:
            archives.run_archive_etl(spark, folder, labels_dir, staging, warehouse)

    a, b, c, d = (builders.make_archive(occurrence(id)) for id in "abcd")
    write_and_ingest({"a.zip": a, "_b.zip": b, "empty.zip": b""}, 1_700_000_000.1234)
    write_and_ingest({"a.zip": c, "empty.zip": d}, 1_700_000_100.5678)
    assert_same_rows(warehouse.facts.read().select("id"), zip("abd"))
    assert_same_rows(
        read_file_statuses(staging.ledger.receipts),
        [
            *[(name, "ok") for name in ("a.zip", "_b.zip", "empty.zip")],
            ("empty.zip", "not_zip"),
            ("a.zip", "changed"),
        ],
    )
