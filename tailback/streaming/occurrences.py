"""Tables maintained incrementally from the occurrence stream.

Deliveries can be weeks late and no row may be dropped, so there is no watermark. Each job keeps its
tables and its checkpoint in one folder, and ``run`` processes all available data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, inline, struct

from tailback.functions.roads import impact, total
from tailback.operators.labels import (
    drop_flagged,
    filter_duplicate_labels,
    keep_flagged,
    mark_flagged,
)
from tailback.operators.revisions import latest_delivery_agg
from tailback.operators.scoring import (
    parse_utc_times,
    process_occurrences,
    with_start_day,
)
from tailback.operators.summaries import hour_summary
from tailback.session import run_concurrently
from tailback.storage.keyed import KeyedTable
from tailback.storage.scratch import materialize, scratch_scope
from tailback.storage.table import Table
from tailback.storage.warehouse import Summaries
from tailback.streaming.periods import Periods, collect_periods
from tailback.streaming.runner import run_available_now


class HourSummaries:
    """Maintains the count and impact tables by adding each micro-batch to the stored sums."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.summaries = Summaries(spark, path)
        self._checkpoint = f"{path}/checkpoint"

    def run(self, occurrences_df: DataFrame, labels_df: DataFrame) -> None:
        def add_batch(batch_df: DataFrame, load_id: str) -> None:
            self.summaries.store(
                hour_summary(process_occurrences(batch_df, blocklist_df)),
                lambda table, df: _upsert_sums(table, df, ["date_et", "hour"], load_id),
            )

        with scratch_scope():
            blocklist_df = materialize(
                filter_duplicate_labels(labels_df).select("id", "label").distinct()
            )
            run_available_now(occurrences_df, add_batch, self._checkpoint)


class LatestOccurrences:
    """Maintains the latest record for each id, even when deliveries arrive out of order.

    Spark's state store holds each id's latest record and emits only the ids updated by a batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.current = KeyedTable(spark, f"{path}/current", ["id"])
        self._checkpoint = f"{path}/checkpoint"

    def run(self, occurrences_df: DataFrame) -> None:
        latest_df = (
            occurrences_df.where("id IS NOT NULL")
            .groupBy("id")
            .agg(
                latest_delivery_agg().alias("row"),
                F.min("landed_at").alias("first_landed_at"),
                count("*").alias("rows_seen"),
            )
            .select("*", "row.*")
            .transform(parse_utc_times)
            .select(
                "id",
                "start_date_utc",
                "end_date_utc",
                "max_duration_minutes",
                "max_length_miles",
                "xd_seg_id",
                "source_name",
                "landed_at",
                "first_landed_at",
                "rows_seen",
            )
        )
        run_available_now(
            latest_df, self._store, self._checkpoint, output_mode="update"
        )

    def _store(self, updates_df: DataFrame, load_id: str) -> None:
        if self.current.has_load(load_id):
            # A replayed batch must be fully consumed for the state store to commit.
            updates_df.write.save(format="noop", mode="append")
        else:
            self.current.upsert(updates_df, load_id)


class LabelledFeed:
    """Publishes occurrences immediately and retracts them if they are flagged as duplicates.

    Spark's state store tracks each id's dates and flag status, so a flag produces a retraction for
    each affected date. Rows and retractions go to append-only tables partitioned by period.
    ``daily`` holds the retained and retracted row counts and the remaining impact per date; each
    micro-batch reads and recomputes only the affected periods.
    """

    def __init__(
        self, spark: SparkSession, path: str, periods: Periods = Periods()
    ) -> None:
        self.daily = Table(spark, f"{path}/daily")
        self._period = periods.of_date("date_et")
        self._rows = Table(spark, f"{path}/rows", self._period, gather=True)
        self._withdrawals = Table(
            spark, f"{path}/withdrawals", self._period, gather=True
        )
        self._checkpoint = f"{path}/checkpoint"

    def published(self) -> DataFrame:
        return drop_flagged(self._rows.read(), self._withdrawals.read())

    def withdrawn(self) -> DataFrame:
        return keep_flagged(self._rows.read(), self._withdrawals.read())

    def run(self, occurrences_df: DataFrame, labels_df: DataFrame) -> None:
        records_df = with_start_day(occurrences_df).select(
            "id", "source_name", "date_et", impact().alias("impact")
        )
        flags_df = filter_duplicate_labels(labels_df).select("id", "label")
        retractions_df = (
            records_df.select("id", struct("date_et").alias("day"))
            .unionByName(flags_df, allowMissingColumns=True)
            .groupBy("id")
            .agg(collect_set("day").alias("days"), F.max("label").alias("label"))
            .where("label IS NOT NULL")
            .select("id", "label", inline("days"))
        )
        events_df = records_df.unionByName(retractions_df, allowMissingColumns=True)
        run_available_now(
            events_df, self._apply, self._checkpoint, output_mode="update"
        )

    def _apply(self, events_df: DataFrame, load_id: str) -> None:
        events_df = materialize(events_df)
        retractions_df = filter_duplicate_labels(events_df).select(
            "id", "date_et", "label"
        )
        affected_periods, *_ = run_concurrently(
            events_df.sparkSession,
            lambda: collect_periods(events_df, self._period),
            lambda: self._withdrawals.append(retractions_df, load_id),
            lambda: self._rows.append(
                events_df.where("label IS NULL").drop("label"), load_id
            ),
        )
        daily_df = (
            mark_flagged(
                self._rows.read(affected_periods),
                self._withdrawals.read(affected_periods),
            )
            .where("date_et IS NOT NULL")
            .groupBy("date_et")
            .agg(
                expr("count_if(NOT flagged) AS rows_kept"),
                expr("count_if(flagged) AS rows_withdrawn"),
                total(expr("if(flagged, NULL, impact)")).alias("impact_kept"),
            )
        )
        if self.daily.exists():
            daily_df = daily_df.unionByName(
                self.daily.read().where(~expr(self._period).isin(affected_periods))
            )
        self.daily.refresh(daily_df, load_id)


def _upsert_sums(table: Table, df: DataFrame, keys: list[str], load_id: str) -> None:
    if table.exists():
        sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        df = df.unionByName(table.read()).groupBy(*keys).agg(*sums)
    table.refresh(df, load_id)
