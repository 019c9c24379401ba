"""Data quality audits for the feed, its labels and its source files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lag,
    lead,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
)

from tailback.functions.geo import is_valid_point
from tailback.functions.roads import impact, total
from tailback.functions.times import (
    epoch_seconds,
    local_day_at,
    month_start,
    parse_epoch_seconds,
)
from tailback.operators.computed import with_computed
from tailback.operators.joins import skew_join
from tailback.operators.labels import DUPLICATE_LABEL, GENUINE_LABEL, mark_flagged
from tailback.operators.revisions import get_latest_occurrences
from tailback.operators.scoring import (
    ENDPOINTS,
    derive_columns,
    parse_utc_times,
    with_epoch_span,
)
from tailback.operators.summaries import unpivot_hours, with_day_total
from tailback.schemas import HOUR_COLUMNS, DIRECTIONS, TEXT_LIMITS
from tailback.sources import workbooks
from tailback.sources.deliveries import ARCHIVE_SUFFIX, read_zipped_occurrences
from tailback.sources.files import read_stored_files
from tailback.storage.scratch import materialize

# Absolute tolerance for treating two impact values as equal.
IMPACT_TOLERANCE = 0.005

_MEASUREMENT_COLUMNS = (
    "start_date_utc",
    "end_date_utc",
    "max_duration_minutes",
    "max_length_miles",
)


def with_failed_checks(occurrences: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Add a ``faults`` column listing the validation checks that each raw occurrence fails."""
    known_segments = (
        segment_map.select("xd_seg_id")
        .dropna()
        .distinct()
        .withColumn("known", lit(True))
    )
    joined = with_epoch_span(
        skew_join(occurrences, known_segments, ["xd_seg_id"], "left")
    )
    checks = {
        "no_id": expr("id IS NULL OR id = ''"),
        "bad_time": expr("begins IS NULL OR ends IS NULL"),
        "reversed": expr("ends < begins"),
        "bad_minutes": expr("max_duration_minutes IS NULL OR max_duration_minutes < 0"),
        "minutes_mismatch": expr(
            "abs(max_duration_minutes * 60L - (ends - begins)) > 60"
        ),
        "bad_length": expr("max_length_miles IS NULL OR max_length_miles < 0"),
        "bad_direction": col("direction").isNull()
        | ~col("direction").isin(*DIRECTIONS),
        "bad_point": ~is_valid_point("from_point_lat", "from_point_lon")
        | ~is_valid_point("to_point_lat", "to_point_lon"),
        "unknown_segment": expr("known IS NULL"),
    }
    failures = array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )
    return joined.select(*occurrences.columns, failures.alias("faults"))


def dedup_audit(occurrences: DataFrame, labels: DataFrame) -> DataFrame:
    """Report, per delivery, what the blocklist removes and how many redelivered rows remain."""
    deliveries = occurrences.groupBy("id", "source_name", "landed_at").agg(
        count("*").alias("copies"), F.sum(impact()).alias("impact")
    )
    first_seen = (
        occurrences.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("landed_at").alias("first_at"))
    )
    return (
        skew_join(mark_flagged(deliveries, labels), first_seen, ["id"], "left")
        .groupBy("source_name")
        .agg(
            expr("sum(copies) AS rows_in"),
            expr("sum(if(flagged, copies, 0)) AS rows_removed"),
            expr("sum(if(flagged, 0, copies)) AS rows_kept"),
            total(expr("if(flagged, impact, NULL)")).alias("impact_removed"),
            expr(
                "sum(if(NOT flagged AND first_at < landed_at, copies, 0)) AS repeats_kept"
            ),
        )
    )


def allocation_loss_audit(facts: DataFrame) -> DataFrame:
    """Compare scored impact with the impact allocated to hourly columns, by month and cause."""
    cause_sql = f"""
        CASE WHEN total_impact_factor IS NULL OR end_date_et IS NULL
                  OR start_date_utc IS NULL OR end_date_utc IS NULL THEN 'incomplete'
             WHEN abs(allocated - total_impact_factor) <= {IMPACT_TOLERANCE}d THEN 'exact'
             WHEN date(start_date_et) != date(end_date_et) THEN 'other_day'
             WHEN end_date_et - start_date_et != end_date_utc - start_date_utc THEN 'clock_change'
             ELSE 'minutes' END AS cause"""
    return (
        with_day_total(facts.where("start_date_et IS NOT NULL"), "allocated")
        .groupBy(
            month_start(col("start_date_et")).alias("month_start"), expr(cause_sql)
        )
        .agg(
            count("*").alias("fact_rows"),
            total("total_impact_factor").alias("scored_impact"),
            total("allocated").alias("allocated_impact"),
        )
    )


def audit_stored_facts(facts: DataFrame) -> DataFrame:
    """Recompute derived columns from UTC times, duration and length, and return mismatched rows.

    ``wrong_columns`` lists the mismatched columns, and ``impact_error`` is the stored sum of the
    hourly columns minus the recomputed sum.
    """
    time_cols = [f"{endpoint}_date_et" for endpoint in ENDPOINTS]
    time_cols += [
        f"{endpoint}_{part}_et" for endpoint in ENDPOINTS for part in ("hour", "minute")
    ]
    impact_cols = ["total_impact_factor", *HOUR_COLUMNS]
    derived = expr(
        f"struct({', '.join(time_cols)}, array({', '.join(impact_cols)}) AS amounts)"
    )
    recomputed = derive_columns(
        facts.withColumn("stored", derived).drop(*time_cols, *impact_cols)
    )

    times_differ = ", ".join(
        f"stored.{name} IS DISTINCT FROM fresh.{name}" for name in time_cols
    )
    impacts_differ = (
        f"(a, b) -> coalesce(abs(a - b) > {IMPACT_TOLERANCE}d, a IS DISTINCT FROM b)"
    )
    diff_flags = f"array({times_differ}) || zip_with(stored.amounts, fresh.amounts, {impacts_differ})"
    col_names = ", ".join(f"'{name}'" for name in time_cols + impact_cols)
    mismatches = f"zip_with({diff_flags}, array({col_names}), (differs, name) -> if(differs, name, NULL))"
    stored_sum, expected_sum = (
        f"aggregate(slice({side}.amounts, 2, 24), 0d, (total, cell) -> total + coalesce(cell, 0))"
        for side in ("stored", "fresh")
    )
    return (
        recomputed.withColumn("fresh", derived)
        .transform(with_computed, {"wrong_columns": array_compact(expr(mismatches))})
        .where("array_size(wrong_columns) > 0")
        .selectExpr(
            "id",
            "start_date_utc",
            "wrong_columns",
            f"{stored_sum} - {expected_sum} AS impact_error",
        )
    )


def reconcile_feed_with_facts(
    occurrences: DataFrame, labels: DataFrame, facts: DataFrame
) -> DataFrame:
    """Reconcile the feed with the fact table, counting ids by start date and ``state``.

    An id is ``flagged`` (stored although it is a duplicate), ``missing`` (delivered, not stored),
    ``undelivered`` (stored only), ``outdated`` (stored values differ from the latest delivery),
    ``repeated`` or ``current``. The state indicates whether to purge, merge or compact.
    """
    delivered = parse_utc_times(get_latest_occurrences(occurrences)).select(
        substring("id", 1, TEXT_LIMITS["id"]).alias("id"),
        struct(*_MEASUREMENT_COLUMNS).alias("latest"),
    )
    stored = facts.where("id IS NOT NULL").select(
        "id", struct(*_MEASUREMENT_COLUMNS).alias("stored")
    )
    per_id = (
        delivered.unionByName(stored, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("latest").alias("latest"),
            F.min("stored").alias("lowest"),
            F.max("stored").alias("highest"),
            count("stored").alias("copies"),
        )
    )
    state = """CASE WHEN flagged THEN 'flagged'
                    WHEN copies = 0 THEN 'missing'
                    WHEN latest IS NULL THEN 'undelivered'
                    WHEN lowest != latest OR highest != latest THEN 'outdated'
                    WHEN copies > 1 THEN 'repeated'
                    ELSE 'current' END AS state"""
    start_seconds = epoch_seconds(expr("coalesce(latest, highest).start_date_utc"))
    return (
        mark_flagged(per_id, labels)
        .where("copies > 0 OR NOT flagged")
        .groupBy(local_day_at(start_seconds).alias("date_et"), expr(state))
        .agg(count("*").alias("ids"), F.sum("copies").alias("stored_rows"))
    )


def delivery_lag(occurrences: DataFrame) -> DataFrame:
    """Count ids per month by the lag in days between their start date and first arrival.

    ``arrived_share`` is the cumulative share of the month's ids received within that lag. It shows
    the delay or lookback window a load needs to capture all late-arriving data.
    """
    first_seen = _get_first_seen_times(occurrences)
    start_date = local_day_at(col("begins"))
    arrival_date = local_day_at(epoch_seconds(col("first_at")))
    month_window = Window.partitionBy("month_start")
    return (
        first_seen.groupBy(
            month_start(start_date).alias("month_start"),
            datediff(arrival_date, start_date).alias("lag_days"),
        )
        .agg(count("*").alias("ids"))
        .withColumn(
            "arrived_share",
            F.sum("ids").over(month_window.orderBy("lag_days"))
            / F.sum("ids").over(month_window),
        )
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Find ids with conflicting labels, or left off the blocklist only by a misspelt label.

    File names are deduplicated and collected only after the problem ids have been identified.
    """
    labels = labels.where("id IS NOT NULL")
    label = col("label")
    is_misspelt = (label != DUPLICATE_LABEL) & label.rlike(
        rf"(?i)^ *{DUPLICATE_LABEL} *\z"
    )
    problem = """CASE WHEN no_rows > 0 AND yes_rows > 0 THEN 'disputed'
                      WHEN no_rows = 0 AND misspelt_rows > 0 THEN 'escapes' END AS problem"""
    conflicts = (
        labels.groupBy("id")
        .agg(
            count_if(label == DUPLICATE_LABEL).alias("no_rows"),
            count_if(label == GENUINE_LABEL).alias("yes_rows"),
            count_if(is_misspelt).alias("misspelt_rows"),
        )
        .selectExpr("id", problem, "no_rows", "yes_rows", "misspelt_rows")
        .where("problem IS NOT NULL")
    )
    return (
        conflicts.join(labels.select("id", "file_name").distinct(), "id")
        .groupBy(*conflicts.columns)
        .agg(sort_array(collect_list("file_name")).alias("file_names"))
    )


def label_coverage(occurrences: DataFrame, labels: DataFrame) -> DataFrame:
    """Count total, reviewed and flagged ids by start date."""
    reviews = (
        labels.where(col("label").isin(DUPLICATE_LABEL, GENUINE_LABEL))
        .groupBy("id")
        .agg(
            count("*").alias("verdicts"),
            F.min(when(col("label") == DUPLICATE_LABEL, col("landed_at"))).alias(
                "flagged_at"
            ),
        )
    )
    return (
        _get_first_seen_times(occurrences)
        .join(reviews, "id", "left")
        .groupBy(local_day_at(col("begins")).alias("date_et"))
        .agg(
            count("*").alias("ids"),
            count("verdicts").alias("reviewed_ids"),
            count("flagged_at").alias("flagged_ids"),
            expr("count_if(flagged_at > first_at) AS flagged_late"),
        )
        .withColumn("duplicate_rate", try_divide("flagged_ids", "reviewed_ids"))
    )


def delivery_revisions(occurrences: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each id's times, duration and length.

    Rows are first deduplicated by id and delivery, so duplicates cannot inflate a window partition.
    """
    arrival_window = Window.partitionBy("id").orderBy("landed_at")
    return (
        parse_utc_times(occurrences.where("id IS NOT NULL"))
        .groupBy("id", "landed_at")
        .agg(F.max(struct(*_MEASUREMENT_COLUMNS)).alias("reading"))
        .withColumn("previous", lag("reading").over(arrival_window))
        .where("reading IS DISTINCT FROM previous")
        .select(
            "id",
            row_number().over(arrival_window).alias("revision"),
            "reading.*",
            col("landed_at").alias("valid_from"),
            lead("landed_at").over(arrival_window).alias("valid_to"),
        )
    )


def truncation_collisions(
    occurrences: DataFrame, max_length: int = TEXT_LIMITS["to_intersection_name"]
) -> DataFrame:
    """Find junction names that collide when truncated to ``max_length`` for storage."""
    junction_names = array("from_intersection_name", "to_intersection_name")
    return (
        occurrences.select(explode(junction_names).alias("name"))
        .where(length("name") >= max_length)
        .groupBy("name")
        .count()
        .groupBy(substring("name", 1, max_length).alias("stored_name"))
        .agg(
            count("*").alias("full_names"),
            F.sum("count").alias("mentions"),
            F.max(length("name")).alias("longest"),
            expr("min(struct(-count, name)).name AS commonest_name"),
        )
        .where("full_names > 1")
    )


def audit_archives(landed_files: DataFrame) -> DataFrame:
    """Report each landed archive's status, record counts and number of previously seen ids."""
    scan = read_zipped_occurrences(
        read_stored_files(landed_files, ARCHIVE_SUFFIX), on_error="skip"
    )
    id_counts = materialize(
        scan.lines.groupBy("file_name", expr("if(NOT malformed, id, NULL) AS id")).agg(
            F.max("problem").alias("problem"),
            expr("count_if(NOT malformed) AS good_rows"),
            expr("count_if(malformed) AS bad_rows"),
        )
    )
    archives = landed_files.selectExpr(
        "file_name", "landed_at", "bigint(length(content)) AS size_bytes"
    )
    new_id_counts = (
        id_counts.where("id IS NOT NULL")
        .join(archives, "file_name")
        .groupBy("id")
        .agg(expr("min(struct(landed_at, file_name)).file_name AS file_name"))
        .groupBy("file_name")
        .agg(count("*").alias("new_ids"))
    )
    file_stats = id_counts.groupBy("file_name").agg(
        expr("coalesce(max(problem), 'ok') AS status"),
        F.sum("good_rows").alias("good_rows"),
        F.sum("bad_rows").alias("bad_rows"),
        count("id").alias("distinct_ids"),
    )
    return (
        archives.join(file_stats, "file_name")
        .join(new_id_counts, "file_name", "left")
        .withColumn("ids_seen_before", expr("distinct_ids - coalesce(new_ids, 0)"))
        .drop("landed_at", "new_ids")
    )


def reconcile_workbooks(sheet_rows: DataFrame) -> DataFrame:
    """Return the hours where a workbook's summary sheets do not match its data sheet."""

    def sheet_sum_sql(sheet_name: str, value_expr: str) -> str:
        return f"coalesce(sum(if(sheet_name = '{sheet_name}', {value_expr}, NULL)), 0d)"

    hourly_totals = (
        unpivot_hours(sheet_rows, "cell", workbooks.HOUR_COLUMNS)
        .groupBy("file_name", "hour")
        .agg(
            expr(
                f"{sheet_sum_sql(workbooks.DATA_SHEET, 'double(cell != 0)')} AS data_count"
            ),
            expr(f"{sheet_sum_sql(workbooks.DATA_SHEET, 'cell')} AS data_impact"),
            expr(f"{sheet_sum_sql(workbooks.COUNT_SHEET, 'cell')} AS sheet_count"),
            expr(f"{sheet_sum_sql(workbooks.IMPACT_SHEET, 'cell')} AS sheet_impact"),
        )
    )
    unpivot_sql = f"""stack(2, '{workbooks.COUNT_SHEET}', hour, data_count, sheet_count,
                               '{workbooks.IMPACT_SHEET}', hour, data_impact, sheet_impact)
                      AS (sheet_name, hour, data_value, sheet_value)"""
    return hourly_totals.selectExpr("file_name", unpivot_sql).where(
        f"abs(data_value - sheet_value) > {IMPACT_TOLERANCE}d"
    )


def _get_first_seen_times(occurrences: DataFrame) -> DataFrame:
    """Return the earliest start and arrival times for each id with a parseable start time."""
    return (
        occurrences.where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.min(parse_epoch_seconds(col("start_date"))).alias("begins"),
            F.min("landed_at").alias("first_at"),
        )
        .where("begins IS NOT NULL")
    )
