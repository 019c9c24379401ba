"""Time-based partitioning of streaming state, to limit how much each micro-batch reads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tailback.functions.times import HOUR_SECONDS


@dataclass(frozen=True)
class Periods:
    """Partition periods of ``days`` days. Longer periods mean fewer files for low-volume feeds.

    The period length must not change after a job's first run.
    """

    days: int = 1

    @property
    def seconds(self) -> int:
        return self.days * 24 * HOUR_SECONDS

    def of_second(self, epoch_sql: str) -> str:
        """Return SQL mapping epoch seconds to a partition value."""
        return f"string(floor(({epoch_sql}) / {self.seconds}))"

    def of_date(self, date_sql: str) -> str:
        """Return SQL mapping a date to a partition value; null dates map to ``undated``."""
        return (
            f"coalesce(string(floor(unix_date({date_sql}) / {self.days})), 'undated')"
        )


def collect_periods(df: DataFrame, *period_exprs: str) -> list[str]:
    """Collect distinct values of the period expressions; the driver gets one row per period."""
    periods_df = df.selectExpr(f"explode(array({', '.join(period_exprs)}))").distinct()
    return [period for (period,) in periods_df.collect()]
