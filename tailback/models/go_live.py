"""Estimate the effect of a lane opening using difference-in-differences.

Seasonality, weather and trend affect all corridors, so a corridor's impact after its opening is
compared with its impact before, scaled by the change in control corridors over the same days.
Controls are the corridor segments with no opening during the data period. Controls in the same
region are preferred; when they have few queues, their trend is shrunk toward that of all controls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    least,
    lit,
)

from tailback.analytics.corridors import COMPARISON_DAYS, CorridorTraffic
from tailback.functions.roads import impact, total
from tailback.operators.joins import skew_join
from tailback.operators.scoping import DateWindow
from tailback.operators.scoring import with_start_day
from tailback.storage.scratch import materialize

REGION_DEGREES = 4

# Regional queue count at which the regional and network trends are weighted equally.
REGION_PRIOR_QUEUES = 2000

_Z_95 = 1.96
# Rule of three: the 95% upper confidence bound on the expected count when no events are observed.
_ZERO_COUNT_BOUND_95 = 3
_SUM_COLUMNS = ("queues", "impact", "squares")
_COMPARISON_PERIODS = ("before", "after")


def estimate_go_live_effect(
    traffic: CorridorTraffic,
    corridors: DataFrame,
    period: DateWindow,
    max_days: int = COMPARISON_DAYS,
) -> DataFrame:
    """Estimate the impact reduction for each corridor with a go-live date.

    Compares as many whole weeks as the feed's ``period`` covers both before and after go-live, up
    to ``max_days``. A ``relative_effect`` of -0.3 means 30% less impact than expected. Outliers
    are not capped, and the 95% confidence interval treats queues as independent, so one very large
    queue widens it. ``status`` is ``estimated`` or the reason there is no estimate:
    ``outside_data``, ``no_baseline`` or ``no_controls``.
    """
    traffic = CorridorTraffic(traffic.rows, materialize(traffic.members))
    segment_days = materialize(_aggregate_segment_days(traffic.rows))
    first = lit(period.first_day)
    last = lit(period.last_day)
    covered_days = least(
        datediff("go_live_date", first), datediff(last, "go_live_date") + 1
    )
    usable_days = least(greatest(covered_days, lit(0)), lit(max_days))
    corridors = corridors.select(
        "corridor_id",
        "go_live_date",
        _region_key().alias("region"),
        (usable_days - usable_days % 7).alias("days_compared"),
        coalesce(col("go_live_date").between(first, last), lit(False)).alias("opens"),
    )
    openings = corridors.where("go_live_date IS NOT NULL").drop("opens")

    control_segments = (
        traffic.members.join(corridors, "corridor_id")
        .groupBy("xd_seg_id")
        .agg(F.min("region").alias("region"), bool_or("opens").alias("touched"))
        .where("NOT touched")
    )
    control_days = skew_join(segment_days, control_segments, ["xd_seg_id"])
    series = {
        "own": (traffic.by_corridor(segment_days), ["corridor_id", "date_et"]),
        "regional": (control_days.where("region IS NOT NULL"), ["region", "date_et"]),
        "network": (control_days, ["date_et"]),
    }
    offsets = "if(days_compared > 0, sequence(-days_compared, days_compared - 1), NULL)"
    panel = openings.selectExpr("*", f"explode_outer({offsets}) AS offset").selectExpr(
        "*",
        "go_live_date + offset AS date_et",
        "if(offset < 0, 'before', 'after') AS side",
    )
    for name, (df, keys) in series.items():
        sums = df.groupBy(*keys).agg(
            *[F.sum(metric).alias(f"{name}_{metric}") for metric in _SUM_COLUMNS]
        )
        panel = skew_join(panel, sums, keys, "left")
    period_totals = panel.groupBy(*openings.columns).agg(
        *[
            total(expr(f"if(side = '{side}', {name}_{metric}, 0)")).alias(
                f"{name}_{metric}_{side}"
            )
            for name in series
            for metric in _SUM_COLUMNS
            for side in _COMPARISON_PERIODS
        ]
    )
    return _compute_estimates(period_totals)


def _aggregate_segment_days(df: DataFrame) -> DataFrame:
    return (
        with_start_day(df)
        .where(
            "date_et IS NOT NULL AND max_duration_minutes > 0 AND max_length_miles > 0"
        )
        .groupBy("xd_seg_id", "date_et")
        .agg(
            count("*").alias("queues"),
            F.sum(impact()).alias("impact"),
            F.sum(impact() ** 2).alias("squares"),
        )
    )


def _region_key() -> Column:
    return expr(
        f"floor(lat_min / {REGION_DEGREES}) || '/' || floor(lon_min / {REGION_DEGREES})"
    )


def _compute_estimates(period_totals: DataFrame) -> DataFrame:
    def growth_sql(name: str) -> str:
        return f"coalesce(try_divide({name}_impact_after, {name}_impact_before), 0d)"

    def log_variance_sql(name: str) -> str:
        terms = (
            f"try_divide({name}_squares_{s}, pow({name}_impact_{s}, 2))"
            for s in _COMPARISON_PERIODS
        )
        return f"({' + '.join(terms)})"

    status = """CASE WHEN days_compared = 0 THEN 'outside_data'
                     WHEN own_queues_before = 0 THEN 'no_baseline'
                     WHEN least(network_queues_before, network_queues_after) = 0 THEN 'no_controls'
                     ELSE 'estimated' END"""
    regional_weight = (
        f"regional_queues_before / (regional_queues_before + {REGION_PRIOR_QUEUES})"
    )
    trend = (
        f"weight * {growth_sql('regional')} + (1 - weight) * {growth_sql('network')}"
    )
    variance = f"""{log_variance_sql("own")} + pow(1 - weight, 2) * {log_variance_sql("network")}
                   + pow(weight, 2) * coalesce({log_variance_sql("regional")}, 0d)"""
    effective_count = (
        "control_trend * try_divide(pow(own_impact_before, 2), own_squares_before)"
    )
    upper_bound = f"coalesce(ratio * margin, try_divide({_ZERO_COUNT_BOUND_95}, {effective_count}))"
    return (
        period_totals.selectExpr(
            "*", f"{status} AS status", f"{regional_weight} AS weight"
        )
        .selectExpr("*", f"if(status = 'estimated', {trend}, NULL) AS control_trend")
        .selectExpr("*", "own_impact_before * control_trend AS expected")
        .selectExpr(
            "*",
            "own_impact_after / expected AS ratio",
            f"exp({_Z_95}d * sqrt({variance})) AS margin",
        )
        .selectExpr(
            "corridor_id",
            "go_live_date",
            "status",
            "days_compared",
            "own_impact_before AS impact_before",
            "own_impact_after AS impact_after",
            "control_trend",
            "expected AS expected_impact_after",
            "expected - own_impact_after AS impact_removed",
            "ratio - 1 AS relative_effect",
            "ratio / coalesce(margin, 1) - 1 AS relative_effect_low",
            f"{upper_bound} - 1 AS relative_effect_high",
        )
    )
