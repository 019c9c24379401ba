"""Maintenance jobs that modify stored facts. Each job is safe to retry after a failure."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, expr, posexplode

from tailback.operators.conform import conform_schema
from tailback.operators.labels import (
    drop_flagged,
    filter_duplicate_labels,
    keep_flagged,
)
from tailback.operators.revisions import deduplicate_facts, get_latest_occurrences
from tailback.operators.scoping import DateWindow, filter_date_window
from tailback.operators.scoring import process_occurrences, score_occurrences
from tailback.schemas import RECORD
from tailback.session import run_concurrently
from tailback.storage.scratch import materialize, materialize_with_metrics
from tailback.storage.table import Table
from tailback.storage.warehouse import (
    FactTable,
    Warehouse,
    count_rows_by_start_day,
    starts_on,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Counts of the ids inserted and replaced by an upsert."""

    inserted: int
    replaced: int


def upsert_facts(
    occurrences: DataFrame, labels: DataFrame, facts: FactTable, quarantine: Table
) -> MergeReport:
    """Upsert the latest record for each unflagged id, replacing all stored rows with that id.

    Incoming rows are written once, to their final location. Only partitions containing a replaced
    row are rewritten, and both changes are committed atomically. Rows with a null id cannot be
    merged and overwrite ``quarantine`` instead.
    """
    latest = conform_schema(
        drop_flagged(get_latest_occurrences(occurrences), labels), RECORD
    )
    (folders, incoming), _ = run_concurrently(
        facts.spark,
        lambda: facts.prepare(score_occurrences(latest)),
        lambda: quarantine.refresh(occurrences.where("id IS NULL")),
    )
    replaced, metrics = materialize_with_metrics(
        _get_distinct_start_days(facts.read().join(incoming, "id", "left_semi")),
        ids=count_if(col("number") == 0),
        starts=collect_set("start"),
    )
    report = MergeReport(incoming.count() - metrics["ids"], metrics["ids"])
    facts.rewrite_days(
        [start.day for start in metrics["starts"]],
        lambda stored: stored.join(replaced, "id", "left_anti"),
        added=folders,
    )
    log.info("Inserted %d ids and replaced %d", report.inserted, report.replaced)
    return report


def reload_window(
    occurrences: DataFrame, labels: DataFrame, facts: FactTable, window: DateWindow
) -> None:
    """Atomically replace the facts that start in ``window`` with the feed's current data."""
    incoming = conform_schema(
        process_occurrences(filter_date_window(occurrences, window), labels)
    )
    days = window.days
    facts.rewrite_days(
        days, lambda stored: stored.where(~starts_on(days)).unionByName(incoming)
    )


def purge_flagged(labels: DataFrame, warehouse: Warehouse) -> dict[date | None, int]:
    """Delete facts that were flagged after loading; return the deleted row count per start day.

    The summaries are updated first. If the job fails between the two steps, the flagged facts
    remain, so a retry can still identify the affected days.
    """
    flags = materialize(filter_duplicate_labels(labels).select("id", "label"))
    removed_by_day = count_rows_by_start_day(
        keep_flagged(warehouse.facts.read(), flags)
    )
    if removed_by_day:
        warehouse.update_summaries(
            removed_by_day, lambda facts: drop_flagged(facts, flags)
        )
        warehouse.facts.rewrite_days(
            removed_by_day, lambda facts: drop_flagged(facts, flags)
        )
    log.info("Removed %d flagged rows", sum(removed_by_day.values()))
    return removed_by_day


def append_and_update(
    wide_df: DataFrame, warehouse: Warehouse, load_id: str
) -> list[date]:
    """Append wide rows idempotently and recompute the summaries for their start days only.

    Returns the affected days, with no cutoff for late data. The result matches a full rebuild.
    """
    warehouse.facts.append(conform_schema(wide_df), load_id)
    days = sorted(
        day
        for day in count_rows_by_start_day(warehouse.facts.read_load(load_id))
        if day
    )
    warehouse.update_summaries(days)
    return days


def compact_facts(facts: Table) -> DataFrame:
    """Deduplicate the table by id; return each retained row with its ``copies`` count."""
    deduplicated = materialize(deduplicate_facts(facts.read()))
    facts.refresh(deduplicated.drop("copies"))
    return deduplicated


def _get_distinct_start_days(facts: DataFrame) -> DataFrame:
    """Return the distinct ``start`` days for each id, numbered from 0.

    Days are wrapped in a struct because ``collect_set`` would otherwise drop nulls.
    """
    starts = collect_set(expr("struct(date(start_date_et) AS day)"))
    return (
        facts.groupBy("id")
        .agg(starts.alias("starts"))
        .select("id", posexplode("starts").alias("number", "start"))
    )
