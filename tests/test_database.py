"""Tests for the dashboard database, using an embedded in-memory Derby instance."""

import itertools
from collections import defaultdict
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter
from tailback.operators.conform import conform_schema
from tailback.operators.summaries import count_table
from tailback.plans import exchange
from tailback.schemas import CORRIDORS
from tailback.sources.database import Database
from tests.builders import facts, occurrence
from tests.compare import assert_same_rows
from tests.test_file_plans import read_sheet_rows

OLD_OCCURRENCE = occurrence("old", "2023-05-01 12:00", to_intersection_name="🚧" * 60)


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid4().hex};create=true", connections=2)


def count_tables(spark, database):
    return database.read(spark, "sys.systables").where("tabletype = 'T'").count()


def test_failed_write_leaves_database_unchanged(spark, database):
    database.replace(spark.range(2), "numbers")
    with_null = spark.range(0, 8, 1, 4).selectExpr("nullif(id, 7) AS id")
    for write in (database.append, database.refresh):
        with pytest.raises(Exception, match="cannot accept a NULL"):
            write(with_null, "numbers")
    assert_same_rows(database.read(spark, "numbers"), [(0,), (1,)])
    assert count_tables(spark, database) == 1


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_save, retries = DataFrameWriter.save, []

    def save_with_one_retry(writer, mode=None, **options):
        original_save(writer, mode=mode, **options)
        if mode == "overwrite" and not retries:
            retries.append(original_save(writer, mode="append", **options))

    monkeypatch.setattr(DataFrameWriter, "save", save_with_one_retry)
    database.append(spark.range(2), "numbers")
    assert retries
    assert_same_rows(database.read(spark, "numbers"), [(0,), (1,)])


def test_repr_omits_credentials():
    # The password is a dummy value.
    assert "made-up" not in repr(
        Database("jdbc:x;password=made-up", {"password": "made-up"})
    )


def test_migrated_workbook_totals_match_source_files(spark, data_dir):
    cells = defaultdict(list)
    for name, sheet, *_, values in read_sheet_rows(data_dir):
        tables = {
            "Data": ["wide", "long"],
            "Count": ["count"],
            "ImpactFactor": ["impact"],
        }[sheet]
        for table, (hour, value) in itertools.product(tables, enumerate(values)):
            cells[table, name, hour].append(value)
    expected = [
        (
            *key,
            len(values),
            len(values) - values.count(None),
            float(sum(filter(None, values))),
        )
        for key, values in cells.items()
    ]
    assert_same_rows(exchange.migrate_workbooks_to_database(spark, data_dir), expected)
