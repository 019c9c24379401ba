from datetime import date

import pytest

from tailback.analytics.roadmap import to_tick_intervals
from tailback.operators import scoping
from tailback.operators.scoping import DateWindow, ScopeError
from tailback.plans.settings import MAIN_CORRIDOR
from tests.builders import occurrence, occurrences, segment, segment_map


@pytest.mark.parametrize(
    "first", [None, "", "2024-02-30", "20240301", "1/3/2024", "2024-06-01"]
)
def test_manual_window_rejects_invalid_or_reversed_dates(first):
    with pytest.raises(ScopeError):
        DateWindow.manual(first, "2024-05-31")


def test_weekly_window_spans_nine_to_three_days_ago():
    assert DateWindow.weekly(date(2024, 3, 18)).days == [
        date(2024, 3, d) for d in range(9, 16)
    ]


def test_date_window_covers_full_local_days_for_any_utc_offset(spark):
    in_window = {
        "2024-03-09T04:59:59Z": False,
        "2024-03-09T05:00:00Z": True,
        "2024-03-08T11:00:00-18:00": True,
        "2024-03-11T21:59:59.999+18:00": True,
        "2024-03-11T04:00:00Z": False,
        "2024-03-10": False,
    }
    raw_df = occurrences(spark, *[occurrence(start_date=start) for start in in_window])
    result = scoping.filter_date_window(
        raw_df, DateWindow.manual("2024-03-09", "2024-03-10")
    )
    assert {row.start_date for row in result.collect()} == set(
        filter(in_window.get, in_window)
    )


def test_map_version_validity_range_is_inclusive(spark):
    map_df = segment_map(
        spark,
        segment(map_version=23.2),
        segment(start_date=date(2024, 3, 1), end_date=date(2024, 3, 31)),
    )
    days = [date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 31), date(2024, 4, 1)]
    assert [scoping.require_map_version(map_df, day) for day in days] == [
        23.2,
        24.1,
        24.1,
        23.2,
    ]
    assert scoping.current_map_version(map_df, date(2020, 1, 1)).isEmpty()


def test_corridor_segments_match_on_either_endpoint(spark):
    mileposts = [
        ("28", "28.92"),
        (" 35.3 ", "36"),
        ("n/a", "30"),
        ("20", "40"),
        ("10", "20"),
    ]
    map_df = segment_map(
        spark, *[segment(i, *endpoints) for i, endpoints in enumerate(mileposts)]
    )
    corridor_df = scoping.corridor_segments(map_df, 24.1, MAIN_CORRIDOR)
    assert {row.xd_seg_id for row in corridor_df.collect()} == {0, 1, 2}


def test_with_mileposts_accepts_very_small_and_large_numbers(spark):
    numeric_df = spark.createDataFrame([(0.0005, 10**7)], "ctl_beg double, ctl_end int")
    assert scoping.with_mileposts(numeric_df).collect() == [(0.0005, 1e7)]


def test_out_of_range_milepost_raises(spark):
    with pytest.raises(Exception, match="No road has the milepost 1.0E20"):
        to_tick_intervals(segment_map(spark, segment(ctl_beg=str(10**20)))).collect()
