"""Backfill multiple run requests in a single pass over the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tailback.functions.roads import impact, total
from tailback.operators.joins import WEEK_BINS, overlap_join
from tailback.operators.labels import mark_flagged
from tailback.operators.scoping import filter_by_segments
from tailback.operators.scoring import score_occurrences, with_start_day
from tailback.session import run_concurrently
from tailback.storage.scratch import materialize
from tailback.storage.table import Table


def backfill_requests(
    plans: DataFrame,
    occurrences: DataFrame,
    labels: DataFrame,
    served: Table,
    unserved: Table,
) -> DataFrame:
    """Write each accepted request's wide rows and return its row counts and total impact.

    ``plans`` comes from ``analytics.requests.plan_report_requests``. ``served`` is overwritten with
    the rows and their ``request_id``, and ``unserved`` with the other requests and their status.
    """
    plans = materialize(plans)
    accepted = plans.where("status = 'ok'")
    scopes = accepted.selectExpr(
        "request_id",
        "unix_date(window_start) AS first_day",
        "unix_date(window_end) AS last_day",
        "explode(array_distinct(segment_ids)) AS xd_seg_id",
    )
    in_scope = with_start_day(filter_by_segments(occurrences, scopes))
    rows = materialize(mark_flagged(in_scope, labels))

    request_rows = _join_request_scopes(rows.where("NOT flagged"), scopes)
    run_concurrently(
        served.spark,
        lambda: served.replace(score_occurrences(request_rows, keep=["request_id"])),
        lambda: unserved.replace(
            plans.where("status != 'ok'").select("request_id", "status")
        ),
    )

    segment_days = rows.groupBy("xd_seg_id", "date_et").agg(
        count("*").alias("rows_in"),
        count_if("flagged").alias("rows_removed"),
        count_if(~col("flagged")).alias("rows_kept"),
        total(when(~col("flagged"), impact())).alias("total_impact_factor"),
    )
    measures = ["rows_in", "rows_removed", "rows_kept", "total_impact_factor"]
    totals = (
        _join_request_scopes(segment_days, scopes)
        .groupBy("request_id")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    return (
        accepted.select("request_id")
        .join(totals, "request_id", "left")
        .fillna(0, measures)
    )


def _join_request_scopes(df: DataFrame, scopes: DataFrame) -> DataFrame:
    day = "unix_date(date_et)"
    window = ("first_day", "last_day")
    return overlap_join(df, (day, day), scopes, window, ["xd_seg_id"], WEEK_BINS)
