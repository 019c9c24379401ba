"""Compare the file-reading plans with row-by-row reference implementations in plain Python."""

import json
from collections import defaultdict

from tailback.plans import audits, exchange, settings, steps, streams
from tailback.schemas import RECORD, TIME, WIDE
from tests import plain
from tests.compare import assert_same_rows


def files(data_dir, table, suffix=""):
    rows = plain.read_table(data_dir, table)
    return [
        (row["file_name"], row["content"])
        for row in rows
        if row["file_name"].endswith(suffix)
    ]


def read_archived_rows(data_dir):
    return [
        (name.removesuffix(".zip"), row)
        for name, content in files(data_dir, "landed_files", ".zip")
        for row in plain.read_archive(content)[1]
    ]


def read_label_rows(data_dir):
    return [
        (name, row)
        for name, text in files(data_dir, "label_files")
        for row in plain.read_label_file(text)
    ]


def expected_wide_rows(data_dir):
    flagged = {
        row["id"] for _, row in read_label_rows(data_dir) if row["label"] == "No"
    }
    unflagged = [
        (name, row)
        for name, row in read_archived_rows(data_dir)
        if row["id"] not in flagged
    ]
    return [(name, plain.to_wide_row(row)) for name, row in unflagged]


def read_sheet_rows(data_dir, sheets=plain.SHEETS):
    return [
        (name, *row)
        for name, content in files(data_dir, "workbooks")
        for row in plain.read_workbook(content, sheets)
    ]


def flat(named_rows):
    assert named_rows
    return [(name, *row.values()) for name, row in named_rows]


def test_reads_zipped_occurrences(spark, data_dir):
    assert_same_rows(
        exchange.read_zipped_occurrences(spark, data_dir),
        flat(read_archived_rows(data_dir)),
    )


def test_reads_occurrence_csvs(spark, data_dir):
    expected = [
        (name, row)
        for name, content in files(data_dir, "landed_files", ".csv")
        for row in plain.read_extract(content.decode())[1]
    ]
    assert_same_rows(exchange.read_occurrence_csvs(spark, data_dir), flat(expected))
    occurrences_df = steps.read_occurrences(spark, data_dir)
    assert_same_rows(occurrences_df.select("file_name", *RECORD.names), flat(expected))


def test_reads_label_files(spark, data_dir):
    assert_same_rows(
        exchange.read_label_files(spark, data_dir), flat(read_label_rows(data_dir))
    )


def test_unions_label_table_and_files(spark, data_dir):
    from_files = [
        (name, row["id"], row["label"]) for name, row in read_label_rows(data_dir)
    ]
    from_table = [
        (row["file_name"], row["id"], row["label"], row["landed_at"])
        for row in plain.read_table(data_dir, "occurrence_labels")
    ]
    assert_same_rows(steps.read_labels(spark, data_dir), from_files)
    expected = from_table + [(*row, None) for row in from_files]
    assert_same_rows(steps.union_labels(spark, data_dir), expected)


def test_corridor_duplicates(spark, data_dir):
    bbox = settings.MAIN_BOX
    expected = [
        (name, row["id"])
        for name, row in read_label_rows(data_dir)
        if (row["label"], row["direction"]) == ("No", "Northbound")
        and bbox.lon_min <= (row["to_point_lon"] or 0) <= bbox.lon_max
        and bbox.lat_min <= (row["to_point_lat"] or 0) <= bbox.lat_max
    ]
    assert expected
    assert_same_rows(exchange.corridor_duplicates(spark, data_dir), expected)


def test_archive_audit(spark, data_dir):
    landed = plain.read_table(data_dir, "landed_files")
    seen, expected = set(), []
    for _, name, content in sorted(
        (r["landed_at"], r["file_name"], r["content"]) for r in landed
    ):
        if name.endswith(".zip"):
            status, valid_rows, bad_count = plain.read_archive(content)
            ids = {row["id"] for row in valid_rows} - {None}
            expected.append(
                (
                    name,
                    len(content),
                    status,
                    len(valid_rows),
                    bad_count,
                    len(ids),
                    len(ids & seen),
                )
            )
            seen |= ids
    assert_same_rows(audits.audit_landed_archives(spark, data_dir), expected)


def test_staged_outputs_round_trip(spark, data_dir):
    expected = [
        (name, plain.to_staged_row(row)) for name, row in expected_wide_rows(data_dir)
    ]
    assert_same_rows(exchange.stage_archives(spark, data_dir), flat(expected))


def test_streaming_archive_ingestion_matches_batch(spark, data_dir):
    expected = [
        (name, plain.truncate_strings(row))
        for name, row in expected_wide_rows(data_dir)
    ]
    assert_same_rows(streams.ingest_new_archives(spark, data_dir), flat(expected))


def test_archive_etl_aggregates_existing_and_new_facts(spark, data_dir):
    rows_by_day = defaultdict(list)
    for row in plain.read_table(data_dir, "wide_facts") + [
        row for _, row in expected_wide_rows(data_dir)
    ]:
        if row["start_date_et"]:
            rows_by_day[row["start_date_et"].date()].append(
                [row[f"h{h}"] or 0.0 for h in range(24)]
            )
    expected = []
    for day, rows in rows_by_day.items():
        counts = [sum(cell != 0 for cell in cells) for cells in zip(*rows)]
        impacts = [sum(cells) for cells in zip(*rows)]
        expected += [
            (day, h, counts[h], sum(counts), impacts[h], sum(impacts))
            for h in range(24)
        ]
    assert_same_rows(exchange.run_archive_etl(spark, data_dir), expected)


def test_each_staged_file_loads_atomically(spark, data_dir):
    contents = [
        plain.read_staged_records(text) for _, text in files(data_dir, "staged_files")
    ]
    expected = [
        plain.truncate_strings(row).values()
        for rows in contents
        if all(rows)
        for row in rows
    ]
    assert expected
    assert_same_rows(exchange.load_staged_files(spark, data_dir), expected)


def test_strip_offset_preserves_local_time(spark, data_dir):
    expected = [
        (name, row["id"], row["start_date_et"], row["end_date_et"])
        for name, text in files(data_dir, "staged_files")
        for row in filter(None, plain.read_staged_records(text))
    ]
    assert_same_rows(steps.strip_offset(spark, data_dir), expected)


def test_loads_json_batches(spark, data_dir):
    expected = [
        (batch["batch_id"], index, *plain.truncate_strings(row).values())
        for batch in plain.read_table(data_dir, "json_batches")
        for index, row in enumerate(plain.read_payload(batch["payload"]))
    ]
    assert expected
    assert_same_rows(exchange.load_json_batches(spark, data_dir), expected)
    assert_same_rows(steps.json_to_rows(spark, data_dir), expected)


def test_json_export_round_trips(spark, data_dir):
    expected = [
        [
            (
                row[f.name] and row[f.name].replace(microsecond=0)
                if f.dataType == TIME
                else row[f.name]
            )
            for f in WIDE
        ]
        for row in plain.read_table(data_dir, "wide_facts")
    ]
    exported = exchange.export_wide_json(spark, data_dir).collect()
    decoded = [plain.read_payload(f"[{line.record_json}]")[0] for line in exported]
    assert_same_rows([row.values() for row in decoded], expected)
    for line, row in zip(exported, decoded):
        assert list(json.loads(line.record_json)) == plain.WIDE_HEADERS
        assert all(
            line[name] == row[name] for name in line.asDict().keys() - {"record_json"}
        )
    assert_same_rows(
        steps.rows_to_json(spark, data_dir), [line[-1:] for line in exported]
    )


def test_loads_workbooks(spark, data_dir):
    expected = [
        (*keys, hour, cell)
        for *keys, cells in read_sheet_rows(data_dir)
        for hour, cell in enumerate(cells)
    ]
    assert expected
    assert_same_rows(exchange.load_workbooks(spark, data_dir), expected)


def test_reads_data_sheet_and_renames_hour_columns(spark, data_dir):
    rows = read_sheet_rows(data_dir, ("Data",))
    renamed = steps.rename_hour_columns(spark, data_dir)
    assert renamed.columns == ["file_name", "sheet_row", "Id", *map(str, range(24))]
    expected = [
        (name, sheet_row, id, *cells) for name, _, sheet_row, id, _, cells in rows
    ]
    assert_same_rows(renamed, expected)


def test_reconciles_workbooks(spark, data_dir):
    sums = defaultdict(lambda: [0.0, 0.0])
    for name, sheet, *_, cells in read_sheet_rows(data_dir):
        for hour, cell in enumerate(cells):
            if sheet == "Data":
                sums[name, "Count", hour][0] += bool(cell)
                sums[name, "ImpactFactor", hour][0] += cell or 0
            else:
                sums[name, sheet, hour][1] += cell or 0
    expected = [(*key, a, b) for key, (a, b) in sums.items() if abs(a - b) > 0.005]
    assert_same_rows(audits.reconcile_workbooks(spark, data_dir), expected)
