"""Tests for job outputs, idempotency and failure recovery."""

import os
from datetime import date

import pytest

from tailback.analytics.network import daily_matrix
from tailback.analytics.requests import plan_report_requests
from tailback.jobs import archives, backfill, exports, maintenance
from tailback.operators.scoping import DateWindow
from tailback.operators.summaries import count_table, impact_table
from tailback.plans.settings import MAIN_CORRIDOR
from tailback.schemas import CORRIDORS, WIDE
from tailback.sources.dataset import Dataset
from tailback.sources.files import list_files, restore_files
from tailback.storage.table import Table
from tailback.storage.warehouse import Warehouse
from tests import builders
from tests.builders import facts, write_files, labels, occurrence, occurrences
from tests.compare import assert_same_rows
from tests.failures import run_with_injected_failures

JANUARY = DateWindow.manual("2024-01-01", "2024-01-31")
OLD_OCCURRENCE = occurrence("old", "2023-05-01 12:00")


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.facts.append(facts(spark, OLD_OCCURRENCE))
    return warehouse


def read_stored_ids(warehouse):
    return sorted(str(row.id) for row in warehouse.facts.read().collect())


def assert_summaries_match_facts(warehouse):
    assert_same_rows(
        warehouse.summaries.counts.read(), count_table(warehouse.facts.read())
    )
    assert_same_rows(
        warehouse.summaries.impacts.read(), impact_table(warehouse.facts.read())
    )


def test_archives_load_exactly_once_across_failures_and_reruns(
    spark, warehouse, tmp_path
):
    # The short record and the error page saved as an archive are synthetic test data.
    csv_text = (
        builders.make_record_csv(occurrence("a"), occurrence("copy")) + "too,short\n"
    )
    contents = {
        "one.zip": builders.make_zip({"BottleneckOccurrences.csv": csv_text}),
        "two.zip": "Service unavailable",
        "only copies.zip": builders.make_archive(occurrence("copy")),
    }
    landing_dir = write_files(tmp_path / "landing", contents)
    labels_dir = write_files(
        tmp_path / "labels", {"day.csv": "label,Id\nNo,copy\nNo,old\n"}
    )
    staging = archives.Staging(spark, f"{tmp_path}/staging")

    def run_job():
        archives.run_archive_etl(spark, landing_dir, labels_dir, staging, warehouse)

    assert run_with_injected_failures(run_job) >= 6
    run_job()
    assert read_stored_ids(warehouse) == ["a", "old"]
    assert_same_rows(
        staging.ledger.receipts.read().drop("output"),
        [
            ("one.zip", "ok", 2, 1, 1),
            ("two.zip", "not_zip", 0, 0, 0),
            ("only copies.zip", "ok", 1, 0, 1),
        ],
    )
    assert_same_rows(
        staging.ledger.quarantine.read(), [("one.zip", 3, ["too", "short"])]
    )

    for name in ("one.zip", "two.zip"):
        write_files(
            tmp_path / "landing",
            {name: builders.make_archive(occurrence(f"new {name}"))},
        )
    run_job()
    assert read_stored_ids(warehouse) == ["a", "new two.zip", "old"]
    assert_summaries_match_facts(warehouse)
    assert sorted(os.listdir(landing_dir)) == sorted(contents)


def test_blocklist_shuffle_join_does_not_split_staged_output(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    content = builders.make_archive(*[occurrence(str(i)) for i in range(50)])
    landing_dir = write_files(tmp_path / "landing", {"one.zip": content})
    labels_dir = write_files(tmp_path / "labels", {"day.csv": "label,Id\nNo,7\n"})
    staging = archives.Staging(session, f"{tmp_path}/staging")
    archives.stage_archives(session, landing_dir, labels_dir, staging)
    assert_same_rows(staging.outputs().select("file_name"), [("one",)])


def test_records_rejection_reason_for_invalid_staged_files(spark, warehouse, tmp_path):
    # Three of the files are deliberately malformed.
    csv_text = builders.make_staged_csv(occurrence("a", minutes=10), occurrence("b"))
    contents = {
        "sound": csv_text,
        "cut": csv_text[:-20],
        "spoilt": csv_text.replace(",40.0,", ",x,"),
        "renamed": csv_text.replace("Id", "ID"),
    }
    files = list_files(spark, write_files(tmp_path / "staged", contents))
    loaded = [
        archives.load_staged_files(files, warehouse.facts, warehouse.loaded)
        for _ in "12"
    ]
    assert [df.count() for df in loaded] == [2, 0]
    assert read_stored_ids(warehouse) == ["a", "b", "old"]
    assert_same_rows(
        warehouse.loaded.receipts.read().select(
            "file_name", "status", "first_bad_record"
        ),
        [
            ("sound", "ok", None),
            ("cut", "field_count", 2),
            ("spoilt", "unfit_value", 2),
            ("renamed", "bad_header", None),
        ],
    )


def test_upsert_reports_counts_and_is_idempotent(spark, warehouse, tmp_path):
    warehouse.facts.append(facts(spark, *[occurrence("moved", "2023-02-01 12:00")] * 2))
    warehouse.facts.append(facts(spark, occurrence("dated", start_date=None)))
    raw = occurrences(spark, *map(occurrence, ["moved", "dated", "new", "old", None]))
    quarantine = Table(spark, f"{tmp_path}/quarantine")
    reports = [
        maintenance.upsert_facts(
            raw, labels(spark, ("old", "No")), warehouse.facts, quarantine
        )
        for _ in range(2)
    ]
    assert reports == [maintenance.MergeReport(1, 2), maintenance.MergeReport(0, 3)]
    expected = facts(spark, OLD_OCCURRENCE, *map(occurrence, ["moved", "dated", "new"]))
    assert_same_rows(warehouse.facts.read(), expected)
    assert quarantine.read().count() == 1


def test_upsert_preserves_unmatched_rows_and_other_partitions(
    spark, warehouse, tmp_path
):
    [other_month_file] = warehouse.facts.read().inputFiles()
    truncated_id = "x" * 36
    unmatched = [
        occurrence(None),
        occurrence(None),
        occurrence("twice"),
        occurrence("twice"),
    ]
    matched = [
        occurrence(truncated_id),
        occurrence(truncated_id, "2023-02-01 12:00"),
        occurrence(truncated_id, start_date=None),
    ]
    warehouse.facts.append(facts(spark, *unmatched, *matched))
    quarantine = Table(spark, f"{tmp_path}/quarantine")
    labels_df = labels(spark, (None, "No"))
    for ids, expected_counts in (
        ([f"{truncated_id}1", f"{truncated_id}2", None, None], (1, 1)),
        ([], (0, 0)),
    ):
        raw = occurrences(spark, *map(occurrence, ids))
        report = maintenance.upsert_facts(raw, labels_df, warehouse.facts, quarantine)
        assert report == maintenance.MergeReport(*expected_counts)
        expected = facts(
            spark,
            OLD_OCCURRENCE,
            *unmatched,
            occurrence(truncated_id),
            occurrence(truncated_id),
        )
        assert_same_rows(warehouse.facts.read(), expected)
        assert quarantine.read().count() == ids.count(None)
    assert other_month_file in warehouse.facts.read().inputFiles()


def test_interrupted_upsert_exposes_no_partial_writes(spark, warehouse, tmp_path):
    raw = occurrences(spark, occurrence("old"), occurrence("new"))
    snapshots = []
    quarantine = Table(spark, f"{tmp_path}/quarantine")

    def run_upsert():
        snapshots.append(read_stored_ids(warehouse))
        maintenance.upsert_facts(raw, labels(spark), warehouse.facts, quarantine)

    assert run_with_injected_failures(run_upsert) == 2
    assert snapshots == [["old"]] * 3
    assert_same_rows(
        warehouse.facts.read(), facts(spark, occurrence("old"), occurrence("new"))
    )


def test_reload_clears_days_without_source_rows_and_preserves_other_partitions(
    spark, warehouse
):
    [other_month_file] = warehouse.facts.read().inputFiles()
    warehouse.facts.append(facts(spark, occurrence("gone", "2024-01-20 12:00")))
    for _ in range(2):
        raw = occurrences(spark, occurrence("fresh"))
        maintenance.reload_window(raw, labels(spark), warehouse.facts, JANUARY)
    assert read_stored_ids(warehouse) == ["fresh", "old"]
    assert other_month_file in warehouse.facts.read().inputFiles()


def test_interrupted_purge_recovers_with_consistent_summaries(spark, warehouse):
    undated = occurrence("b", start_date=None)
    warehouse.facts.append(facts(spark, occurrence("a"), occurrence(None), undated))
    warehouse.rebuild_summaries()
    labels_df = labels(spark, ("old", "No"), ("b", "No"), (None, "No"))
    assert (
        run_with_injected_failures(
            lambda: maintenance.purge_flagged(labels_df, warehouse)
        )
        == 2
    )
    assert maintenance.purge_flagged(labels_df, warehouse) == {}
    assert read_stored_ids(warehouse) == ["a"]
    assert_summaries_match_facts(warehouse)


def test_incremental_summary_update_matches_full_rebuild(spark, warehouse):
    warehouse.facts.append(facts(spark, occurrence("a")))
    warehouse.rebuild_summaries()
    for _ in range(2):
        days = maintenance.append_and_update(
            facts(spark, occurrence("late")), warehouse, "late"
        )
        assert days == [date(2024, 1, 10)]
    assert read_stored_ids(warehouse) == ["a", "late", "old"]
    assert_summaries_match_facts(warehouse)


def test_compaction_result_matches_stored_rows(spark, warehouse):
    null_id_rows = [occurrence(None), occurrence(None), occurrence(None, minutes=5)]
    warehouse.facts.append(facts(spark, OLD_OCCURRENCE, *null_id_rows))
    deduplicated = maintenance.compact_facts(warehouse.facts)
    assert sorted(row.copies for row in deduplicated.collect()) == [1, 2, 2]
    assert_same_rows(warehouse.facts.read(), deduplicated.drop("copies"))


def test_backfill_counts_match_written_rows(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    served = Table(spark, f"{tmp_path}/served")
    unserved = Table(spark, f"{tmp_path}/unserved")
    plans = plan_report_requests(data.report_requests, data.corridors, data.segment_map)
    totals = backfill.backfill_requests(
        plans, data.occurrences, data.occurrence_labels, served, unserved
    )
    assert served.read().columns == ["request_id", *WIDE.names]
    expected = totals.where("rows_kept > 0").select("request_id", "rows_kept")
    assert_same_rows(served.read().groupBy("request_id").count(), expected)
    assert totals.count() + unserved.read().count() == data.report_requests.count()


def test_export_overwrites_previous_output(spark, tmp_path):
    exports.export_json(facts(spark, OLD_OCCURRENCE, OLD_OCCURRENCE), str(tmp_path))
    assert (
        spark.read.text(
            exports.export_json(facts(spark, OLD_OCCURRENCE), str(tmp_path))
        ).count()
        == 1
    )


def test_daily_matrix_rejects_unknown_measures(spark):
    with pytest.raises(ValueError, match="measure"):
        daily_matrix(facts(spark), ["counts' OR '1"])
