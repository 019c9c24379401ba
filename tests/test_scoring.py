from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailback.operators import conform, scoring, summaries
from tailback.operators.labels import Box, drop_flagged, filter_bbox
from tailback.schemas import HOUR_COLUMNS, WIDE
from tests import plain
from tests.builders import facts, labels, occurrence, occurrences
from tests.compare import assert_same_rows

# UTC start, UTC end, reported minutes, and expected non-zero hourly impacts for a two-mile queue.
ALLOCATION_CASES = {
    "one hour": ("01-10T13:05:00", "01-10T13:25:00", 20, {8: 40}),
    "two hours": ("01-10T12:50:00", "01-10T13:10:00", 20, {7: 20, 8: 20}),
    "full middle hour": (
        "01-10T11:45:00",
        "01-10T13:15:00",
        90,
        {6: 30, 7: 120, 8: 30},
    ),
    "ends in minute 0": ("01-10T12:40:10", "01-10T13:00:20", 20, {7: 40}),
    "under its total": ("01-10T12:50:00", "01-10T13:10:45", 21, {7: 20, 8: 20}),
    "over its total": ("01-10T12:50:55", "01-10T13:10:05", 19, {7: 20, 8: 20}),
    "local midnight": ("01-11T04:30:00", "01-11T05:30:00", 60, {}),
    "UTC midnight": ("01-10T23:30:00", "01-11T00:30:00", 60, {18: 60, 19: 60}),
    "same hour next day": ("01-10T13:10:00", "01-11T13:20:00", 1450, {8: 2900}),
    "spring change": ("03-10T06:30:00", "03-10T07:30:00", 60, {1: 60, 2: 120, 3: 60}),
    "within repeated hour": ("11-03T05:30:00", "11-03T06:30:00", 60, {1: 120}),
    "across repeated hour": (
        "11-03T04:30:00",
        "11-03T07:30:00",
        180,
        {0: 60, 1: 120, 2: 60},
    ),
    "zero minutes": ("01-10T12:59:50", "01-10T13:00:10", 0, {}),
    "last hour": ("01-11T04:10:00", "01-11T04:20:00", 10, {23: 20}),
    "unknown minutes": ("01-10T12:50:00", "01-10T13:10:00", None, {7: None, 8: None}),
    "unreadable end": ("01-10T12:50:00", "01-32T13:10:00", 20, {}),
}

DATETIMES = st.datetimes(datetime(2007, 1, 1), datetime(2036, 1, 1))
RAW_TIMES = st.builds(
    lambda timestamp, offset: timestamp.isoformat() + offset,
    DATETIMES,
    st.sampled_from(["Z", "+00:00", "-05:00", "+13:45", ""]),
)
RAW_ROWS = st.builds(
    occurrence,
    start_date=RAW_TIMES,
    end_date=RAW_TIMES,
    max_duration_minutes=st.none() | st.integers(-(2**31), 2**31 - 1),
    max_length_miles=st.none() | st.floats(-100, 100),
)


def test_impact_is_allocated_across_clock_hours(spark):
    rows = [
        occurrence(
            case,
            start_date=f"2024-{start}Z",
            end_date=f"2024-{end}Z",
            max_duration_minutes=minutes,
        )
        for case, (start, end, minutes, _) in ALLOCATION_CASES.items()
    ]
    scored = {
        row.id: row
        for row in scoring.score_occurrences(occurrences(spark, *rows)).collect()
    }
    for case, (*_, expected) in ALLOCATION_CASES.items():
        hourly_impacts = [scored[case][column] for column in HOUR_COLUMNS]
        assert hourly_impacts == pytest.approx(
            [expected.get(hour, 0) for hour in range(24)]
        ), case


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(RAW_ROWS, min_size=10, max_size=30))
def test_scoring_matches_python_reference(spark, raw_rows):
    wide_df = scoring.score_occurrences(occurrences(spark, *raw_rows))
    assert wide_df.schema.simpleString() == WIDE.simpleString()
    assert wide_df.toArrow().to_pylist() == [plain.to_wide_row(row) for row in raw_rows]


def test_scoring_supports_custom_time_zone(spark):
    wide_df = scoring.score_occurrences(
        occurrences(spark, occurrence()), zone="Asia/Kolkata"
    )
    formatted_df = conform.format_local_times(wide_df)
    assert formatted_df.first().start_date_et == "2024-01-10 18:35:00+05:30"
    assert conform.strip_offset(formatted_df).first().start_date_et == datetime(
        2024, 1, 10, 18, 35
    )


def test_drop_flagged_requires_exact_no_and_ignores_other_labels(spark):
    df = occurrences(spark, *map(occurrence, ["both", "lower", "twice", "twice", None]))
    label_rows = [("both", "Yes"), ("both", "No"), ("lower", "no"), ("twice", None)]
    expected = [("lower",), ("twice",), ("twice",)]
    assert_same_rows(
        drop_flagged(df, labels(spark, *label_rows)).select("id"), [*expected, (None,)]
    )
    assert_same_rows(
        drop_flagged(df, labels(spark, *label_rows, (None, "No"))).select("id"),
        expected,
    )


def test_bbox_filter_is_inclusive_and_checks_only_queue_head(spark):
    heads = {
        "low": (1.0, 3.0),
        "high": (2.0, 4.0),
        "outside": (2.1, 3.5),
        "unknown": (None, 3.5),
    }
    tail = {"from_point_lon": 1.5, "from_point_lat": 3.5}
    rows = [
        occurrence(id, to_point_lon=x, to_point_lat=y, **tail)
        for id, (x, y) in heads.items()
    ]
    filtered_df = filter_bbox(occurrences(spark, *rows), Box(1, 2, 3, 4))
    assert {row.id for row in filtered_df.collect()} == {"low", "high"}


def test_strings_are_truncated_by_code_point(spark):
    result = conform.conform_schema(
        facts(spark, occurrence(to_intersection_name="🚧" * 60))
    )
    assert result.first().to_intersection_name == "🚧" * 50


def test_hour_summary_is_all_zeros_when_only_queue_crosses_midnight(spark):
    wide_df = facts(spark, occurrence(start="2024-01-11 04:30:00", minutes=60))
    expected = [(date(2024, 1, 10), hour, 0, 0, 0.0, 0.0) for hour in range(24)]
    assert_same_rows(summaries.hour_summary(wide_df), expected)
    assert (
        summaries.with_local_date(wide_df, as_text=True).first().date_et == "2024-01-10"
    )


def test_daily_total_counts_occurrence_hours(spark):
    wide_df = facts(spark, occurrence(minutes=130), occurrence(minutes=10))
    assert {row.total_count for row in summaries.count_table(wide_df).collect()} == {4}


def test_out_of_range_hours_do_not_shift_hour_columns(spark):
    hour_ranges = [(-1, 1), (-1, -1), (23, 99)]
    hours_df = spark.createDataFrame(hour_ranges, "start_hour_et int, end_hour_et int")
    literals = ["30 start_minute_et", "15 end_minute_et", "60 max_duration_minutes"]
    result = scoring.allocate_hours(
        hours_df.selectExpr("*", *literals, "60d total_impact_factor")
    )
    nonzero = [
        {h: value for h, value in enumerate(row[-24:]) if value}
        for row in result.collect()
    ]
    assert nonzero == [{0: 60.0, 1: 15.0}, {}, {23: 30.0}]
