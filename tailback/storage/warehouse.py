"""The three tables behind the dashboard: wide facts, hourly counts and hourly impact."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tailback.operators.summaries import COUNT_COLUMNS, IMPACT_COLUMNS, hour_summary
from tailback.session import run_concurrently
from tailback.storage.ledger import Ledger
from tailback.storage.scratch import materialize
from tailback.storage.table import Part, Table

Days = Collection[date | None]

# Length of the ISO date prefix used as the partition value for each grain.
GRAIN_PREFIX_LENGTHS = {"month": len("2024-01"), "day": len("2024-01-31")}

_UNDATED_PARTITION = "undated"


class FactTable(Table):
    """The wide fact table, partitioned by the ``month`` or ``day`` of the local start date.

    Choose ``day`` once a day's data fills several files. The grain may be changed at any time: it
    applies to new writes, and reads support both layouts.
    """

    def __init__(self, spark: SparkSession, path: str, grain: str = "month") -> None:
        prefix_sql = f"left(string(date(start_date_et)), {GRAIN_PREFIX_LENGTHS[grain]})"
        super().__init__(
            spark, path, f"coalesce({prefix_sql}, '{_UNDATED_PARTITION}')", gather=True
        )

    def read_days(self, days: Days) -> DataFrame:
        """Read the rows that start on the given local days; ``None`` matches a null start date."""
        return self.read(_partition_values(days)).where(starts_on(days))

    def rewrite_days(
        self,
        days: Days,
        transform: Callable[[DataFrame], DataFrame],
        added: Collection[Part] = (),
    ) -> None:
        """Rewrite the partitions containing these days; ``transform`` receives whole partitions."""
        self.rewrite(_partition_values(days), transform, added)


class Summaries:
    """The hourly count and impact tables, each with 24 rows per date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.counts = Table(spark, f"{path}/counts")
        self.impacts = Table(spark, f"{path}/impacts")

    def exists(self) -> bool:
        return self.counts.exists() and self.impacts.exists()

    def read(self) -> DataFrame:
        """Return the count and impact tables joined on date and hour."""
        return (
            self.counts.read()
            .join(self.impacts.read(), ["date_et", "hour"])
            .select(
                "date_et",
                "hour",
                "count",
                "total_count",
                "impact_factor",
                "total_impact_factor",
            )
        )

    def store(
        self, summary_df: DataFrame, write: Callable[[Table, DataFrame], None]
    ) -> None:
        """Materialize a combined summary, then ``write`` each table's columns concurrently."""
        summary_df = materialize(summary_df)
        run_concurrently(
            summary_df.sparkSession,
            lambda: write(self.counts, summary_df.select(*COUNT_COLUMNS)),
            lambda: write(self.impacts, summary_df.select(*IMPACT_COLUMNS)),
        )


class Warehouse:
    """The fact table, its summaries and the ledger of loaded files, in one folder."""

    def __init__(self, spark: SparkSession, path: str, grain: str = "month") -> None:
        self.facts = FactTable(spark, f"{path}/facts", grain)
        self.summaries = Summaries(spark, path)
        self.loaded = Ledger(spark, f"{path}/loaded")

    def rebuild_summaries(self) -> None:
        """Rebuild both summaries from a single full scan of the fact table."""
        self.summaries.store(hour_summary(self.facts.read()), Table.refresh)

    def update_summaries(
        self, days: Days, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Recompute the summaries for the given days, applying ``transform`` to the facts first.

        If the summaries do not exist yet, they are built for all days.
        """
        if not self.summaries.exists():
            self.summaries.store(
                hour_summary(transform(self.facts.read())), Table.refresh
            )
            return

        def replace_days(table: Table, df: DataFrame) -> None:
            table.refresh(
                table.read().where(~is_in_days("date_et", days)).unionByName(df)
            )

        self.summaries.store(
            hour_summary(transform(self.facts.read_days(days))), replace_days
        )


def count_rows_by_start_day(facts_df: DataFrame) -> dict[date | None, int]:
    """Count fact rows by local start day. Only one row per day is collected to the driver."""
    counts_df = facts_df.groupBy(col("start_date_et").cast("date")).count()
    return {day: row_count for day, row_count in counts_df.collect()}


def starts_on(days: Days) -> Column:
    """Return a null-safe predicate matching fact rows that start on one of the given local days."""
    return is_in_days("date(start_date_et)", days)


def is_in_days(day_sql: str, days: Days) -> Column:
    """Return a null-safe predicate testing whether the expression ``day_sql`` is in ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days if day)
    in_clause = f"{day_sql} IN ({date_literals})" if date_literals else "false"
    return expr(f"if({day_sql} IS NULL, {None in days}, {in_clause})")


def _partition_values(days: Days) -> set[str]:
    return {
        day.isoformat()[:length] if day else _UNDATED_PARTITION
        for day in days
        for length in GRAIN_PREFIX_LENGTHS.values()
    }
