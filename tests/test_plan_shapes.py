"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tailback.analytics import relations
from tailback.models import duplicates
from tailback.operators.joins import skew_join
from tailback.operators.summaries import count_table, hour_summary, impact_table
from tailback.plans import audits, exchange, learning, loading, reports, roads, steps
from tailback.session import setting
from tailback.sources.dataset import Dataset
from tests.builders import occurrence, occurrences


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def physical_plans(spark, sample_dir, explain, monkeypatch):
    """Provide a function that returns the physical plans of a job's writes, then of its result."""
    written_dfs = []
    original_write = type(spark.range(0)).write

    def spy_write(df):
        written_dfs.append(df)
        return original_write.fget(df)

    def collect_plans(plan):
        result = plan(spark, sample_dir)
        return [explain(df, "formatted") for df in (*written_dfs, result)]

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_write))
    return collect_plans


@pytest.mark.parametrize(
    "plan", [steps.read_occurrences, steps.read_labels, steps.read_wide_csv]
)
def test_csv_parsing_uses_no_python_udfs(physical_plans, plan):
    plan_text = "".join(physical_plans(plan))
    assert "Scan csv" in plan_text and not re.search("Python|Arrow|Pandas", plan_text)


@pytest.mark.parametrize("plan", [audits.duplicate_groups, reports.spillback_chains])
def test_graph_jobs_avoid_python_udfs_and_single_partitions(physical_plans, plan):
    plan_text = "".join(physical_plans(plan))
    assert not re.search("Python|Arrow|Pandas|Coalesce|SinglePartition", plan_text)


def get_position_shuffles(physical_plans, operator):
    """Count position shuffles, excluding the time-bucket join used only for multi-day reports."""
    rows = [occurrence("a"), occurrence("b", "2024-01-10 13:10:00")]
    plan_text = "".join(
        physical_plans(lambda spark, _: operator(occurrences(spark, *rows)))
    )
    return len(re.findall(r"\) Exchange\nInput (?!.*_cell#).*\bpoint#", plan_text))


def test_describe_reports_shuffles_positions_once(physical_plans):
    assert get_position_shuffles(physical_plans, duplicates.describe_reports) == 1


@pytest.mark.parametrize(
    "operator", [relations.duplicate_groups, relations.duplicate_candidates]
)
def test_duplicate_detection_shuffles_positions_once(physical_plans, operator):
    assert get_position_shuffles(physical_plans, operator) == 1


def test_duplicate_groups_prunes_unused_columns_and_uses_numeric_vertex_ids(
    physical_plans,
):
    rows = [occurrence("a"), occurrence("a"), occurrence("b", "2024-01-10 13:10:00")]
    plans = physical_plans(
        lambda spark, _: relations.duplicate_groups(occurrences(spark, *rows))
    )
    plan_text = "".join(plans)
    assert not re.search(
        r"\) Exchange\nInput .*_name#|partial_max\(.*_name#", plan_text
    )
    assert set(re.findall(r"ReadSchema: struct<a:(\w+)", plan_text)) == {"bigint"}


def test_distant_leader_does_not_trigger_full_shuffle(spark, physical_plans):
    df = occurrences(
        spark,
        occurrence("far", minutes=30, to_point_lat=39.26),
        occurrence("near", to_point_lat=39.26004),
        occurrence("asker", "2024-01-10 13:10:00", to_point_lat=39.26364),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan_text = "".join(physical_plans(lambda *_: relations.duplicate_groups(df)))
    assert "outcome#" in plan_text
    assert set(re.findall(r"(\w+Join) LeftSemi", plan_text)) == {"BroadcastHashJoin"}


@pytest.mark.parametrize(
    ("plan", "exchanges"),
    [
        (exchange.replace_long_facts, [0, 0]),
        (exchange.load_json_batches, [0, 0, 0, 0]),
        (loading.compact_wide_facts, [1, 1, 0]),
    ],
)
def test_no_redundant_shuffles_or_json_parsing(physical_plans, plan, exchanges):
    plans = physical_plans(plan)
    assert [plan_text.count(") Exchange") for plan_text in plans] == exchanges
    assert "".join(plans).count("from_json") <= 1


def test_upsert_does_not_reread_all_columns_of_incoming_rows(physical_plans):
    *write_plans, _ = physical_plans(loading.upsert_wide_facts)
    scans = re.findall(
        r"Location: .*/(.*)\]\n(?:Pushed.*\n)?ReadSchema: (.*)", "".join(write_plans)
    )
    unpruned_sources = sorted(
        source for source, columns in scans if "max_length_miles" in columns
    )
    assert unpruned_sources == [
        "occurrences.parquet",
        "occurrences.parquet",
        "wide_facts.parquet",
    ]


@pytest.mark.parametrize(
    ("plan", "column"),
    [
        (loading.refresh_touched_dates, "landed_at"),
        (learning.forecast_hourly_impact, "start_date_et"),
    ],
)
def test_timestamp_filters_are_pushed_down(physical_plans, plan, column):
    plan_text = "".join(physical_plans(plan))
    assert re.search(rf"PushedFilters: .*GreaterThanOrEqual\({column}", plan_text)


@pytest.mark.parametrize("summarise", [count_table, impact_table, hour_summary])
def test_summary_shuffles_once_and_prunes_string_columns(
    spark, sample_dir, explain, summarise
):
    summary_df = summarise(Dataset(spark, sample_dir).wide_facts)
    assert explain(summary_df).count("Exchange") == 1
    assert (
        "string" not in re.search("ReadSchema: .*", explain(summary_df, "formatted"))[0]
    )


def test_date_window_filter_is_pushed_down(spark, sample_dir, explain):
    plan_text = explain(steps.filter_date_window(spark, sample_dir), "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(start_date.*LessThanOrEqual", plan_text
    )


@pytest.mark.parametrize(
    "plan",
    [
        loading.process_occurrences,
        roads.corridor_segments,
        roads.locate_occurrences,
        roads.plan_report_requests,
        roads.segment_crosswalk,
        roads.queue_segment_impact,
        reports.corridor_box_duplicates,
        reports.corridor_congested_time,
        reports.weekday_hour_profile,
        reports.top_bottlenecks_by_month,
    ],
)
def test_no_python_udfs_or_joins_without_keys(spark, sample_dir, explain, plan):
    plan_text = explain(plan(spark, sample_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    "plan", [steps.conform_schema, steps.read_wide_csv, steps.json_to_rows]
)
def test_codegen_methods_stay_under_jit_size_limit(spark, sample_dir, explain, plan):
    df = plan(spark, sample_dir)
    df.collect()
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", explain(df, "codegen"))
    assert method_sizes and all(0 < int(size) < 8000 for size in method_sizes)


def test_skewed_partition_is_split_when_lookup_table_is_too_large_to_broadcast(
    spark, explain
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    df = session.range(0, 600_000, 1, 8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), 1) key", "id"
    )
    lookup_df = session.range(5000).groupBy(expr("nullif(id % 999, 1) AS key")).count()
    totals_df = skew_join(df, lookup_df, ["key"], "left").agg(
        F.sum("id"), F.sum("count")
    )
    totals_df.collect()
    assert "skew=true" in explain(totals_df)
