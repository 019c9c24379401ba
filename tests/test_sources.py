import io
import os
import random
import zipfile
from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from tailback.sources import csv_scan, deliveries, files
from tailback.sources.database import read_warehouse_query
from tailback.sources.unpacking import StorageError, StorageStream, iter_member_chunks
from tests import builders
from tests.builders import occurrence
from tests.compare import assert_same_rows


def test_strict_mode_error_names_invalid_archive(spark):
    files_df = builders.files(
        spark, {"good.zip": builders.make_archive(), "bad one.zip": b"made up"}
    )
    with pytest.raises(Exception, match="Cannot read bad one.zip: not_zip"):
        deliveries.read_zipped_occurrences(files_df).rows().collect()
    with pytest.raises(ValueError, match="on_error"):
        deliveries.read_zipped_occurrences(files_df, on_error="ignore")


def test_label_files_missing_required_columns_are_reported(spark):
    contents = {
        "whole": "label,Id\nNo,a\n",
        "no label": "Id\na\n",
        "other case": "id,label\n",
    }
    assert_same_rows(
        deliveries.read_labels(builders.files(spark, contents))
        .files()
        .drop("bad_rows"),
        [
            ("whole", "ok", 1),
            ("no label", "missing_columns", 1),
            ("other case", "missing_columns", 0),
        ],
    )


def test_large_file_and_long_field_are_not_truncated(spark):
    rows = [occurrence(str(i)) for i in range(20_000)]
    rows.append(occurrence(to_intersection_name="x" * 300_000))
    scan = deliveries.read_zipped_occurrences(
        builders.files(spark, {"a": builders.make_archive(*rows)})
    )
    stats_df = scan.rows().selectExpr(
        "count(DISTINCT id)", "max(length(to_intersection_name))"
    )
    assert_same_rows(stats_df, [(20_001, 300_000)])


@pytest.mark.parametrize("width", [2, 3])
def test_quotes_line_endings_and_blank_lines_match_stdlib_csv(spark, width):
    rng = random.Random(width)
    contents = {}
    expected = []
    for name in map(str, range(60)):
        records = [
            [
                "".join(rng.choices([*'ab ,"\\\n#é', "\r\n"], k=rng.randrange(5)))
                for _ in range(n)
            ]
            for n in rng.choices(range(5), k=4000 if name == "0" else rng.randrange(9))
        ]
        csv_rows = [[], [*"ABC"], *records]
        lines = [
            builders.make_csv([record], rng.choice(["\n", "\r\n"]))
            for record in csv_rows
        ]
        text = "".join(lines[rng.randrange(2) :])
        contents[name] = rng.choice(["", "\ufeff"]) + rng.choice(
            [text, text.rstrip("\r\n")]
        )
        padded = [[field or None for field in [*r, "", ""][:3]] for r in records if r]
        expected += [
            (name, record_no, *fields) for record_no, fields in enumerate(padded, 1)
        ]
    schema = StructType.fromDDL("a string, b string, c string")
    scan = csv_scan.scan_by_name(
        builders.files(spark, contents), schema, usual_width=width
    )
    assert_same_rows(scan.rows("record_no"), expected)


def test_quotes_and_line_endings_are_preserved_across_buffer_boundaries(spark):
    rng = random.Random(4)
    alphabet = [*'a ,"\né', "\r\n"]
    records = [
        ["".join(rng.choices(alphabet, k=6)) for _ in "ab"] for _ in range(80_000)
    ]
    files_df = builders.files(
        spark, {"long": builders.make_csv([[*"AB"], *records], "\r\n")}
    )
    df = csv_scan.scan_by_name(files_df, StructType.fromDDL("a string, b string")).rows(
        "record_no"
    )
    assert [[row.a, row.b] for row in df.orderBy("record_no").collect()] == records


def test_small_files_are_batched_into_few_tasks(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    contents = {f"{i}.csv": f"Id,label\n{i},No\n" for i in range(100 * parallelism)}
    files_df = files.list_files(spark, builders.write_files(tmp_path, contents))
    labels_df = deliveries.read_labels(files_df, ["id"]).rows()
    assert_same_rows(
        labels_df, [(name, name.removesuffix(".csv")) for name in contents]
    )
    assert len(labels_df.inputFiles()) <= parallelism + 1


def test_excess_fields_and_unclosed_quote_do_not_corrupt_other_records(spark):
    contents = {
        "wide": f"Id,label\na,No{',' * 30_000}\nb,Yes",
        "cut": 'label,Id\nNo,"c,d',
    }
    labels_df = deliveries.read_labels(
        builders.files(spark, contents), ["id", "label"]
    ).rows()
    assert_same_rows(
        labels_df, [("wide", "a", "No"), ("wide", "b", "Yes"), ("cut", "c,d", "No")]
    )


def test_corrupt_archive_status_is_independent_of_size(spark, tmp_path):
    # Deliberately corrupt the archive member's compressed stream.
    member = {deliveries.OCCURRENCE_MEMBER: builders.make_record_csv(occurrence())}
    corrupt = builders.make_zip(member, zipfile.ZIP_BZIP2).replace(b"1AY&SY", b"spoilt")
    input_dir = builders.write_files(
        tmp_path, {"small": corrupt, "large": bytes(34_000_000) + corrupt}
    )
    scan = deliveries.read_zipped_occurrences(
        files.list_files(spark, input_dir), "skip"
    )
    assert_same_rows(
        scan.files(), [("small", "not_zip", 0, 0), ("large", "not_zip", 0, 0)]
    )


def test_storage_failure_is_not_treated_as_file_corruption():
    failing_store = Mock(
        size=lambda: 500, read_at=Mock(side_effect=OSError("made to fail"))
    )
    with pytest.raises(StorageError):
        list(iter_member_chunks(io.BufferedReader(StorageStream(failing_store)), "any"))


def test_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "plain 1.csv",
        "../out",
        "/root",
        "_hidden",
        ".",
        "a:b",
        "%%41",
        "café+[1]",
        "",
    ]
    input_dir = files.restore_files(
        builders.files(spark, dict.fromkeys(names, "x")), f"{tmp_path}/in"
    )
    assert os.listdir(tmp_path) == ["in"]
    assert_same_rows(files.list_files(spark, input_dir).select("file_name"), zip(names))


def test_warehouse_query_reads_sql_file_and_binds_parameters(spark, tmp_path):
    (tmp_path / "query.sql").write_text("SELECT :text, count(*) FROM {rows}")
    result = read_warehouse_query(
        spark, tmp_path / "query.sql", {"text": "'"}, rows=spark.range(3)
    )
    assert_same_rows(result, [("'", 3)])
