from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tailback.session import run_concurrently
from tailback.sources.files import list_files
from tailback.storage.keyed import KeyedTable
from tailback.storage.ledger import Ledger
from tailback.storage.scratch import frees_scratch, materialize, scratch_scope
from tailback.storage.table import Table
from tailback.storage.warehouse import FactTable
from tests.builders import facts, occurrence, session_with_scratch_dir
from tests.compare import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/a table")
    table.replace(spark.range(2))
    return table


def test_append_is_idempotent_only_with_load_id(spark, table):
    for _ in range(2):
        table.append(spark.range(1))
        table.append(spark.range(7, 8), "seven")
    assert_same_rows(table.read(), [(0,), (0,), (0,), (1,), (7,)])
    assert_same_rows(table.read_load("seven"), [(7,)])


def test_refresh_preserves_schema_and_replace_overwrites_it(spark, table):
    new_df = spark.createDataFrame([("x", 5)], "extra string, id int")
    table.refresh(new_df)
    assert table.read().dtypes == [("id", "bigint")]
    assert_same_rows(table.read(), [(5,)])
    table.replace(new_df)
    assert_same_rows(table.read(), [("x", 5)])


@pytest.mark.parametrize("write", [Table.append, Table.refresh, Table.replace])
def test_failed_write_preserves_existing_rows(spark, table, write):
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('made to fail'), id) id"
    )
    with pytest.raises(Exception, match="made to fail|TASK_WRITE_FAILED"):
        write(table, failing_df)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_reads_are_snapshot_isolated_and_unused_folders_are_listed(table):
    snapshot_df = table.read()
    [first_part] = table.version().parts
    table.refresh(snapshot_df.withColumn("id", col("id") + 10))
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert_same_rows(table.read(), [(10,), (11,)])
    assert table.unused_folders() == [first_part.path]


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    def commit_conflicting_append(df):
        table.append(spark.range(5, 6))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite([], commit_conflicting_append)
    assert_same_rows(table.read(), [(0,), (1,), (5,)])


def test_adopt_raises_if_table_exists(table, tmp_path):
    with pytest.raises(FileExistsError):
        table.adopt(str(tmp_path), table.read().schema)


def test_read_raises_if_table_does_not_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_facts_are_read_and_rewritten_by_partition_across_grains(spark, tmp_path):
    monthly, daily = (
        FactTable(spark, str(tmp_path), grain) for grain in ("month", "day")
    )
    undated = occurrence("undated", start_date=None)
    monthly.append(
        facts(spark, occurrence("jan"), occurrence("feb", "2024-02-10 12:00"), undated)
    )
    daily.append(
        facts(spark, occurrence("10th"), occurrence("11th", "2024-01-11 12:00"))
    )
    days = [date(2024, 1, 10), None]
    selected_df = daily.read_days(days)
    assert {row.id for row in selected_df.collect()} == {"jan", "10th", "undated"}

    unaffected_files = set(daily.read().inputFiles()) - set(selected_df.inputFiles())
    daily.rewrite_days(days, lambda df: df.where("id = 'jan'"))
    assert {row.id for row in daily.read().collect()} == {"jan", "feb", "11th"}
    assert len(unaffected_files) == 2 and unaffected_files < set(
        daily.read().inputFiles()
    )


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], fold_after=2)
    batches = [
        [("a", 1, False), ("b", 1, False), ("c", 1, False)],
        [("a", 2, False), ("b", 2, True)],
        [("c", 3, True)],
        [("b", 4, False)],
    ]
    for batch_id in [0, 1, 2, 3, 1]:
        df = spark.createDataFrame(
            batches[batch_id], "key string, value int, removed boolean"
        )
        keyed_table.upsert(df, f"batch-{batch_id}")
    assert_same_rows(keyed_table.read(), [("a", 2), ("b", 4)])
    assert len(Table(spark, str(tmp_path)).version().parts) <= 2


def test_incomplete_batch_is_retried_without_missing_files(spark, tmp_path):
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name in ("stays", "goes"):
        (input_dir / name).write_text("x")
    incomplete_batch = next(ledger.batches(list_files(spark, str(input_dir))))
    (input_dir / "goes").rename(input_dir / "new")

    processed = []
    for batch in ledger.batches(list_files(spark, str(input_dir))):
        file_names = [row.file_name for row in batch.files.collect()]
        processed.append((batch.load_id == incomplete_batch.load_id, file_names))
        ledger.retire(
            batch.load_id, batch.files.selectExpr("file_name", "'ok' AS status")
        )
    assert processed == [(True, ["stays"]), (False, ["new"])]
    assert ledger.waiting(list_files(spark, str(input_dir))).isEmpty()


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    files = materialize(session_with_scratch_dir(spark, tmp_path).range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_scratch_scope_cleans_up_only_its_own_files(spark, tmp_path):
    session = session_with_scratch_dir(spark, tmp_path)
    Path(tmp_path, "taken").mkdir()
    existing_df = materialize(session.range(3))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        run_concurrently(session, lambda: materialize(existing_df), lambda: 1 / 0)
    result = frees_scratch(lambda: materialize(materialize(existing_df)))()
    assert (
        len(list(tmp_path.iterdir())) == 3
        and existing_df.count() == result.count() == 3
    )


def test_table_path_may_contain_glob_characters(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/wh[1]/t{{a,b}}*", "string(id % 2)")
    for _ in range(3):
        table.append(spark.range(2))
    assert table.version().number == 3
    assert_same_rows(table.read(["1"]), [(1,)] * 3)
