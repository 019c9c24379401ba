"""Plans for loading and maintaining the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tailback.analytics import requests
from tailback.functions.roads import total
from tailback.functions.times import utc_literal
from tailback.jobs import backfill, etl, maintenance
from tailback.operators import scoring, summaries
from tailback.plans import settings
from tailback.plans.workspace import Workspace
from tailback.sources.dataset import Dataset
from tailback.storage.warehouse import is_in_days


def process_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert unflagged occurrences to wide rows with local times and total and hourly impact."""
    dataset = Dataset(spark, data_dir)
    return scoring.process_occurrences(dataset.occurrences, dataset.occurrence_labels)


def run_manual_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manual date window for the main corridor and return the rebuilt summaries."""
    workspace = Workspace(spark, data_dir)
    dataset = workspace.data
    warehouse = workspace.warehouse()
    etl.run_manual_etl(
        dataset.occurrences,
        dataset.occurrence_labels,
        dataset.segment_map,
        warehouse,
        settings.MAIN_CORRIDOR,
        settings.RUN_DATE,
        settings.MANUAL_WINDOW,
    )
    return warehouse.summaries.read()


def run_weekly_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly load for all corridors and return the appended rows."""
    workspace = Workspace(spark, data_dir)
    dataset = workspace.data
    return etl.run_weekly_etl(
        dataset.occurrences,
        dataset.occurrence_labels,
        dataset.segment_map,
        dataset.corridors,
        workspace.warehouse(),
        settings.WEEKLY_RUN_DATE,
    )


def refresh_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the counts by date and hour from all facts and return the stored table."""
    warehouse = Workspace(spark, data_dir).warehouse()
    warehouse.summaries.counts.refresh(summaries.count_table(warehouse.facts.read()))
    return warehouse.summaries.counts.read()


def refresh_impact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the impact by date and hour from all facts and return the stored table."""
    warehouse = Workspace(spark, data_dir).warehouse()
    warehouse.summaries.impacts.refresh(summaries.impact_table(warehouse.facts.read()))
    return warehouse.summaries.impacts.read()


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all valid report requests and return row counts and impact per request."""
    workspace = Workspace(spark, data_dir)
    dataset = workspace.data
    return backfill.backfill_requests(
        requests.plan_report_requests(
            dataset.report_requests, dataset.corridors, dataset.segment_map
        ),
        dataset.occurrences,
        dataset.occurrence_labels,
        served=workspace.table("served"),
        unserved=workspace.table("unserved"),
    )


def upsert_wide_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the fact table by id and return the full updated table."""
    workspace = Workspace(spark, data_dir)
    fact_table = workspace.warehouse().facts
    maintenance.upsert_facts(
        workspace.data.occurrences,
        workspace.data.occurrence_labels,
        fact_table,
        workspace.table("without_id"),
    )
    return fact_table.read()


def reload_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a date range of the fact table and return daily row counts before and after."""
    workspace = Workspace(spark, data_dir)
    fact_table = workspace.warehouse().facts
    before_df = fact_table.read().withColumn("is_after", lit(False))
    maintenance.reload_window(
        workspace.data.occurrences,
        workspace.data.occurrence_labels,
        fact_table,
        settings.RELOAD_WINDOW,
    )
    after_df = fact_table.read().withColumn("is_after", lit(True))
    return (
        summaries.filter_dated_rows(before_df.unionByName(after_df))
        .groupBy("date_et")
        .agg(
            expr("count_if(NOT is_after) AS rows_before"),
            expr("count_if(is_after) AS rows_after"),
            total(expr("if(is_after, total_impact_factor, NULL)")).alias(
                "impact_after"
            ),
        )
    )


def purge_late_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete facts flagged after loading and return before/after summaries for affected dates."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse()

    def read_summary_with_suffix(suffix: str) -> DataFrame:
        return warehouse.summaries.read().selectExpr(
            "date_et",
            "hour",
            f"count AS count_{suffix}",
            f"impact_factor AS impact_{suffix}",
        )

    warehouse.rebuild_summaries()
    before_df = read_summary_with_suffix("before")
    affected_dates = maintenance.purge_flagged(
        workspace.data.occurrence_labels, warehouse
    )
    return (
        before_df.where(is_in_days("date_et", affected_dates))
        .join(read_summary_with_suffix("after"), ["date_et", "hour"], "left")
        .fillna(0)
        .select(
            "date_et",
            "hour",
            "count_before",
            "count_after",
            "impact_before",
            "impact_after",
        )
    )


def refresh_touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load older, then newer deliveries and return summaries for dates the second load affects."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse()
    is_new = col("landed_at") >= utc_literal(settings.NEW_DELIVERIES_FROM)
    for load_id, predicate in (
        ("older-deliveries", ~is_new),
        ("newer-deliveries", is_new),
    ):
        raw_df = workspace.data.occurrences.where(predicate)
        wide_df = scoring.process_occurrences(raw_df, workspace.data.occurrence_labels)
        affected_dates = maintenance.append_and_update(wide_df, warehouse, load_id)
    return warehouse.summaries.read().where(is_in_days("date_et", affected_dates))


def compact_wide_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table by id and return the retained rows with their copy counts."""
    return maintenance.compact_facts(Workspace(spark, data_dir).warehouse().facts)
