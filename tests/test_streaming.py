"""Tests that streaming output is independent of arrival order, batch size, restarts and replays."""

from datetime import date, datetime

import pytest
from tailback.session import setting
from tailback.storage.keyed import KeyedTable
from tailback.storage.ledger import Ledger
from tailback.storage.table import Table
from tailback.streaming.archives import ingest_new_archives
from tailback.streaming.congestion import CongestionAlerts, CongestionSessions
from tailback.streaming.occurrences import (
    HourSummaries,
    LabelledFeed,
    LatestOccurrences,
)
from tests import builders
from tests.builders import labels, occurrence, occurrences
from tests.compare import assert_same_rows
from tests.failures import run_with_injected_failures

JOBS = {
    "stream_hour_summaries": (HourSummaries, lambda job: job.summaries.read()),
    "stream_latest_occurrences": (LatestOccurrences, lambda job: job.current.read()),
    "stream_apply_labels": (LabelledFeed, lambda job: job.daily.read()),
    "stream_congestion_alerts": (CongestionAlerts, lambda job: job.alerts.read()),
    "stream_congestion_spells": (CongestionSessions, lambda job: job.spells()),
}


def write_and_read_stream(df, path):
    df.write.parquet(str(path), mode="append")
    return df.sparkSession.readStream.schema(df.schema).parquet(str(path))


@pytest.mark.parametrize(
    "name", ["stream_latest_occurrences", "stream_congestion_spells"]
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, monkeypatch, name
):
    job_class, read_result = JOBS[name]
    job = job_class(spark, f"{tmp_path}/job")
    original_append = Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("made to fail")

    stream = write_and_read_stream(occurrences(spark, occurrence()), tmp_path / "feed")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(Table, "append", append_then_fail)
        job.run(stream)
    job.run(write_and_read_stream(occurrences(spark, occurrence()), tmp_path / "feed"))
    assert [row.rows_seen for row in read_result(job).collect()] == [2]


def test_alerts_deduplicate_ids_across_midnight_and_skip_invalid_rows(spark, tmp_path):
    job = CongestionAlerts(spark, f"{tmp_path}/job", threshold=0)
    before_midnight = "2024-01-10 23:50"
    invalid_rows = [
        occurrence(None, before_midnight),
        occurrence("b", before_midnight, xd_seg_id=None),
        occurrence("c", before_midnight, start_date=None),
        occurrence("d", before_midnight, max_length_miles=None),
    ]
    valid_rows = [occurrence("a", before_midnight, 10)] * 2 + [
        occurrence("e", "2024-01-11 00:20", 1)
    ]
    for rows in (
        invalid_rows,
        valid_rows,
        [],
        [occurrence("a", "2024-01-11 00:20", 30)],
    ):
        job.run(write_and_read_stream(occurrences(spark, *rows), tmp_path / "feed"))
    unchanged_windows = {"10 23:00": (1, 20.0), "10 23:15": (1, 20.0)}
    updated_windows = dict.fromkeys(
        ["10 23:30", "10 23:45", "11 00:00", "11 00:15"], (2, 62.0)
    )
    expected = [
        (1, datetime.fromisoformat(f"2024-01-{start}"), *totals)
        for start, totals in (unchanged_windows | updated_windows).items()
    ]
    assert_same_rows(job.alerts.read(), expected)
    changelog = Table(spark, f"{tmp_path}/job/alerts")
    assert changelog.read_load(changelog.version().load_ids[-1]).count() == len(
        updated_windows
    )


def get_shuffle_row_counts(node):
    """Yield the number of rows written by each shuffle in an executed physical plan."""
    if node.nodeName() == "Exchange":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    for i in range(node.children().size()):
        yield from get_shuffle_row_counts(node.children().apply(i))


def test_sliding_windows_do_not_multiply_shuffled_rows(spark, tmp_path, monkeypatch):
    batch_counts = []

    def fake_upsert(table, alerts_df, load_id):
        alert_count = len(alerts_df.collect())
        batch_counts.append(
            (
                alert_count,
                max(
                    get_shuffle_row_counts(
                        alerts_df._jdf.queryExecution().executedPlan()
                    )
                ),
            )
        )

    monkeypatch.setattr(KeyedTable, "upsert", fake_upsert)
    stream = write_and_read_stream(
        occurrences(spark, occurrence(minutes=200)), tmp_path / "feed"
    )
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        CongestionAlerts(spark, f"{tmp_path}/job").run(stream)
    assert batch_counts == [(4, 1)]


def test_late_row_merges_two_sessions(spark, tmp_path):
    job = CongestionSessions(spark, f"{tmp_path}/job")
    session_sizes = []
    for start_times in (["12:00", "12:25"], ["12:12"]):
        rows = [
            occurrence(start=f"2024-01-10 {start}", minutes=10) for start in start_times
        ]
        job.run(write_and_read_stream(occurrences(spark, *rows), tmp_path / "feed"))
        session_sizes.append([row.rows_seen for row in job.spells().collect()])
    assert session_sizes == [[1, 1], [3]]


def test_published_row_is_permanently_retracted_once_flagged(spark, tmp_path):
    job = LabelledFeed(spark, f"{tmp_path}/job")
    counts = []
    stream = write_and_read_stream(
        occurrences(spark, occurrence("a")), tmp_path / "feed"
    )
    for label in ("Yes", "No", "Yes"):
        job.run(
            stream,
            write_and_read_stream(labels(spark, ("a", label)), tmp_path / "verdicts"),
        )
        counts.append((job.published().count(), job.withdrawn().count()))
    assert counts == [(1, 0), (0, 1), (0, 1)]


@pytest.mark.parametrize("kind", [LabelledFeed, CongestionAlerts, CongestionSessions])
def test_late_row_reads_only_its_partition_and_cleans_up_scratch(
    spark, tmp_path, monkeypatch, kind
):
    spark = builders.session_with_scratch_dir(spark, tmp_path / "scratch")
    job = kind(spark, f"{tmp_path}/job")
    original_read = Table._read
    partitions_read = set()

    def run_batch(days, flagged_id):
        rows = [occurrence(f"{day}", f"2024-01-{day} 13:00", 200) for day in days]
        label_streams = [
            write_and_read_stream(
                labels(spark, (flagged_id, "No")), tmp_path / "verdicts"
            )
        ]
        stream = write_and_read_stream(occurrences(spark, *rows), tmp_path / "feed")
        job.run(stream, *(label_streams if kind is LabelledFeed else []))

    def spy_read(table, version, parts):
        partitions_read.update(part.partition for part in parts if part.partition)
        return original_read(table, version, parts)

    run_batch([10, 13, 16, 19], flagged_id="19")
    monkeypatch.setattr(Table, "_read", spy_read)
    run_batch([10], flagged_id="10")
    expected_epoch_day = (date(2024, 1, 10) - date(1970, 1, 1)).days
    assert [name.rpartition("_")[2] for name in partitions_read] == [
        str(expected_epoch_day)
    ]
    assert not list(tmp_path.glob("scratch/*"))


def test_multi_year_session_merges_rows_far_from_its_start(spark, tmp_path):
    job = CongestionSessions(spark, f"{tmp_path}/job")
    for years, minutes in (
        (["2024", "2025"], 10),
        (["2024"], 2_000_000),
        (["2027", "2030"], 10),
    ):
        rows = [
            occurrence(start=f"{year}-01-10 12:00", minutes=minutes) for year in years
        ]
        job.run(write_and_read_stream(occurrences(spark, *rows), tmp_path / "feed"))
    result = job.spells().selectExpr(
        "year(spell_start_utc)", "year(spell_end_utc)", "rows_seen"
    )
    assert_same_rows(result, [(2024, 2027, 4), (2030, 2030, 1)])


@pytest.mark.parametrize("verdicts", [["No", "Yes"], ["Yes", "No"]])
def test_retracting_outlier_preserves_precision_of_totals(spark, tmp_path, verdicts):
    job = LabelledFeed(spark, f"{tmp_path}/job")
    df = occurrences(spark, occurrence("a"), occurrence("huge", max_length_miles=1e30))
    stream = write_and_read_stream(df, tmp_path / "feed")
    for label in verdicts:
        job.run(
            stream,
            write_and_read_stream(
                labels(spark, ("huge", label)), tmp_path / "verdicts"
            ),
        )
    assert_same_rows(job.daily.read(), [(date(2024, 1, 10), 1, 1, 40.0)])


def test_uses_rocksdb_state_store(spark, tmp_path):
    LatestOccurrences(spark, str(tmp_path)).run(
        write_and_read_stream(occurrences(spark), tmp_path / "feed")
    )
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )


def test_each_archive_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    target = Table(spark, f"{tmp_path}/facts")
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    labels_df = labels(spark, ("copy", "No"))

    def run_ingestion():
        ingest_new_archives(
            spark,
            str(landing_dir),
            labels_df,
            target,
            ledger,
            f"{tmp_path}/checkpoint",
            1,
        )

    (landing_dir / "one.zip").write_bytes(
        builders.make_archive(occurrence("a"), occurrence("copy"))
    )
    (landing_dir / "bad.zip").write_bytes(b"made up")
    assert run_with_injected_failures(run_ingestion) == 3
    run_ingestion()
    (landing_dir / "two.zip").write_bytes(builders.make_archive(occurrence("a")))
    run_ingestion()
    assert_same_rows(
        target.read().select("source_name", "id"), [("one", "a"), ("two", "a")]
    )
    assert_same_rows(
        ledger.receipts.read().select("file_name", "status"),
        [("one.zip", "ok"), ("two.zip", "ok"), ("bad.zip", "not_zip")],
    )
