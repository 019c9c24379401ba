import pytest

from tailback.cli import main
from tailback.operators.summaries import hour_summary
from tailback.plans.audits import dedup_audit
from tailback.plans.exchange import corridor_duplicates
from tailback.plans.settings import MAIN_BOX
from tailback.sources.dataset import Dataset
from tailback.sources.files import restore_files
from tailback.storage.warehouse import Warehouse
from tests.awkward import write_dataset
from tests.builders import occurrence
from tests.compare import assert_same_rows

SPRING_ARGS = "--first-day 2024-03-01 --last-day 2024-05-31"
CORRIDOR_ARGS = (
    "--route RT000001 --station-direction Downstation --mileposts 28.92 35.3"
)


def test_each_command_commits_fact_version_and_keeps_summaries_in_sync(
    spark, awkward_dir, tmp_path
):
    for table in ("landed_files", "label_files", "staged_files"):
        restore_files(
            getattr(Dataset(spark, awkward_dir), table), f"{tmp_path}/{table}"
        )
    data_args = f"--data {awkward_dir}"
    dir_args = f"--landing {tmp_path}/landed_files --labels {tmp_path}/label_files"
    commands = [
        f"adopt --facts {awkward_dir}/wide_facts.parquet",
        f"weekly {data_args} --run-date 2024-03-18 --grain day",
        f"manual {data_args} --run-date 2024-06-03 {SPRING_ARGS} {CORRIDOR_ARGS}",
        f"load-archives {dir_args} --staging {tmp_path}/staging",
        f"load-staged --files {tmp_path}/staged_files",
        f"reload {data_args} {SPRING_ARGS}",
        f"merge {data_args}",
        f"purge {data_args}",
        "compact",
    ]
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for expected_version, command in enumerate(commands, 1):
        main([*command.split(), "--warehouse", f"{tmp_path}/warehouse"])
        assert warehouse.facts.version().number == expected_version
        assert_same_rows(
            warehouse.summaries.read(), hour_summary(warehouse.facts.read())
        )


def test_saved_model_scores_new_batch(spark, sample_dir, tmp_path):
    contained = occurrence("inside", "2025-01-10 13:10", 10)
    enclosing = occurrence("a", "2025-01-10 13:00", 40)
    batch_dir = write_dataset(tmp_path, {"occurrences": [enclosing, contained]})
    main(f"learn-duplicates --data {sample_dir} --model {tmp_path}/model".split())
    main(
        f"score-duplicates --data {batch_dir} --model {batch_dir}/model --output {batch_dir}/out".split()
    )
    scores = dict(spark.read.parquet(f"{tmp_path}/out").collect())
    assert 0 < scores["a"] < scores["inside"] < 1


def test_lists_and_runs_plans(spark, awkward_dir, tmp_path, capsys):
    main(["plans"])
    assert "dedup_audit" in capsys.readouterr().out
    main(
        [
            "run",
            "--plan",
            "dedup_audit",
            "--data",
            awkward_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), dedup_audit(spark, awkward_dir)
    )


def test_rejects_invalid_date(spark, awkward_dir, tmp_path, capsys):
    date_args = "--first-day 2024-02-30 --last-day 2024-03-01"
    with pytest.raises(SystemExit):
        main(f"reload --data {awkward_dir} --warehouse {tmp_path} {date_args}".split())
    assert "2024-02-30" in capsys.readouterr().err and not list(tmp_path.iterdir())
