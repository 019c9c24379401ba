"""Tests comparing staged CSV output with the output of Spark's partitioned writer."""

import pytest
from pyspark.sql.functions import expr

from tailback.operators.conform import format_local_times, format_utc_times
from tailback.operators.scoring import score_occurrences
from tailback.schemas import STAGED, header
from tailback.sources.wide_csv import list_wide_csv, read_wide_csv, write_wide_csv
from tests.builders import occurrence, occurrences
from tests.compare import assert_same_rows


def read_file_contents(output_dir, pattern):
    files = output_dir.glob(f"source_name=*/{pattern}")
    return sorted((file.parent.name, file.read_bytes()) for file in files)


def test_output_matches_spark_writer_byte_for_byte_with_no_extra_files(spark, tmp_path):
    names = [
        "plain",
        None,
        " outer ",
        'a,"b"\r\nc',
        "../x:y=%41+é🚧",
        "#[1]*{a}^?'\\\x7f",
    ]
    rows = [
        occurrence(source_name=name or "", to_intersection_name=name) for name in names
    ]
    rows.append(
        occurrence("", source_name="plain", start_date=None, max_length_miles=1e-9)
    )
    wide_df = score_occurrences(
        occurrences(spark, *rows), keep=["source_name"]
    ).coalesce(1)
    write_wide_csv(wide_df, f"{tmp_path}/staged")

    formatted_df = format_utc_times(format_local_times(wide_df))
    formatted_df.toDF("source_name", *map(header, STAGED.names)).write.partitionBy(
        "source_name"
    ).csv(
        f"{tmp_path}/plain",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    assert read_file_contents(tmp_path / "staged", "*") == read_file_contents(
        tmp_path / "plain", "*.csv"
    )
    files_df = list_wide_csv(spark, [f"{tmp_path}/staged"])
    assert_same_rows(files_df.select("file_name"), [(name or "",) for name in names])
    with pytest.raises(FileExistsError):
        write_wide_csv(wide_df, f"{tmp_path}/staged")


def test_writes_all_rows_of_source_spanning_tasks_and_batches(spark, tmp_path):
    id_expr = expr("explode(transform(sequence(1, 25000), n -> string(n)))")
    raw_df = occurrences(spark, occurrence(source_name="large")).withColumn(
        "id", id_expr
    )
    write_wide_csv(
        score_occurrences(raw_df.repartition(2), keep=["source_name"]),
        f"{tmp_path}/out",
    )
    result = read_wide_csv(list_wide_csv(spark, [f"{tmp_path}/out"])).rows()
    assert_same_rows(
        result.selectExpr("count(*)", "count(DISTINCT id)"), [(25_000, 25_000)]
    )
