"""Test reports on small synthetic datasets against manually calculated expected results.

Unless a case overrides the defaults, a queue is northbound to Birch St on segment 1, starts on
Wednesday 2024-01-10 at 08:05 local time (13:05 UTC), and lasts 20 minutes over 2 miles (impact 40).
"""

from dataclasses import dataclass
from datetime import date, datetime

import pytest

from tailback.plans.catalog import all_plans
from tests import plain
from tests.awkward import write_dataset
from tests.builders import corridor, occurrence, segment
from tests.compare import assert_same_rows

JANUARY = date(2024, 1, 1)
TENTH = date(2024, 1, 10)
BIRCH = ("Birch St", "Northbound")
ROAD = ("RT000001", "Downstation")
CORRIDOR_TABLES = {"segment_map": [segment(), segment()], "corridors": [corridor()]}
TWO_WORKING_WEEKS = [8, 9, 10, 11, 12, 15, 16, 17, 18, 19]
LONG_NAME_PREFIX = "é" * 50


@dataclass
class Case:
    plan: str
    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


def fact(*arguments, **changes) -> dict:
    return plain.to_wide_row(occurrence(*arguments, **changes))


def label(id, verdict="No", file_name="first", **changes) -> dict:
    return occurrence(id, label=verdict, file_name=file_name, **changes)


def request(request_id, mode="weekly", date_range=(None, None), **changes) -> dict:
    defaults = dict(
        request_id=request_id, corridor_id=1, run_date=date(2024, 1, 15), run_mode=mode
    )
    return defaults | dict(zip(("start_date", "end_date"), date_range)) | changes


def january_timestamp(day: int, utc_time: str = "13:05") -> str:
    return f"2024-01-{day:02d} {utc_time}"


def at(text: str) -> datetime:
    return datetime.fromisoformat(f"2024-{text}")


CORRIDOR_CASES = [
    Case("lane_opening_hours", {"occurrences": [occurrence()], **CORRIDOR_TABLES}, []),
    Case(
        "lane_opening_hours",
        {
            "occurrences": [
                *[
                    occurrence(start=january_timestamp(day), xd_seg_id=2)
                    for day in TWO_WORKING_WEEKS
                ],
                *[
                    occurrence(start=january_timestamp(day, "12:50"))
                    for day in (10, 11)
                ],
                *[
                    occurrence(start=january_timestamp(day, "22:05"))
                    for day in (12, 13, 14)
                ],
            ],
            **CORRIDOR_TABLES,
        },
        [(1, 7, 8, 0.2, 80 / 120)],
    ),
    Case(
        "corridor_hour_summaries",
        {
            "occurrences": [
                occurrence(),
                occurrence(start=january_timestamp(10, "12:50")),
                occurrence(None),
            ],
            "occurrence_labels": [label(None)],
            **CORRIDOR_TABLES,
        },
        [(1, TENTH, 7, 1, 3, 20.0, 80.0), (1, TENTH, 8, 2, 3, 60.0, 80.0)],
        where="count > 0",
    ),
    Case(
        "go_live_before_after",
        {
            "occurrences": [
                occurrence(start=start)
                for start in map(
                    at, ["01-10 04:59", "01-10 05:00", "03-05 13:00", "03-06 13:00"]
                )
            ],
            "segment_map": [segment()],
            "corridors": [corridor(go_live_date=TENTH), corridor(2)],
        },
        [(1, 1, 2, 40.0, 80.0, 2.0)],
    ),
    Case(
        "rolling_corridor_impact",
        {
            "occurrences": [
                occurrence(),
                occurrence(start=january_timestamp(16), minutes=15),
            ],
            **CORRIDOR_TABLES,
        },
        [
            (1, date(2024, 1, 15), 0.0, None, None),
            (1, date(2024, 1, 16), 30.0, 10.0, None),
        ],
        where="date_et >= '2024-01-15'",
    ),
    Case(
        "corridor_congested_time",
        {
            "occurrences": [
                *[
                    occurrence(start=january_timestamp(10, utc_time))
                    for utc_time in ("13:00", "13:20", "15:00")
                ],
                occurrence(start=at("03-10 05:00"), minutes=24 * 60),
            ],
            **CORRIDOR_TABLES,
        },
        [
            (1, TENTH, 3600, 2, 2400),
            (1, date(2024, 3, 10), 23 * 3600, 1, 23 * 3600),
            (1, date(2024, 3, 11), 3600, 1, 3600),
        ],
    ),
    Case(
        "corridor_box_duplicates",
        {
            "occurrence_labels": [
                label(None),
                label("a", "no"),
                label("b", to_point_lat=39.261),
            ],
            "corridors": [
                corridor(
                    direction="Northbound",
                    lon_min=-85,
                    lon_max=0,
                    lat_min=0,
                    lat_max=39.26,
                )
            ],
        },
        [(1, None, "first")],
    ),
]

REQUEST_CASES = [
    Case(
        "plan_report_requests",
        {
            "report_requests": [
                request(1),
                request(2, "Weekly"),
                request(3, "manual", ("2024-02-30", "2024-03-01")),
                request(4, corridor_id=9),
                request(5, run_date=date(2023, 1, 10)),
            ],
            **CORRIDOR_TABLES,
        },
        [
            (1, "ok", date(2024, 1, 6), date(2024, 1, 12), 24.1, [1, 1]),
            (2, "bad_mode", None, None, None, None),
            (3, "bad_dates", None, None, None, None),
            (4, "no_corridor", date(2024, 1, 6), date(2024, 1, 12), None, None),
            (5, "no_version", date(2023, 1, 1), date(2023, 1, 7), None, None),
        ],
    ),
    Case(
        "backfill_requests",
        {
            "report_requests": [
                request(1),
                request(2, "manual", ("2024-01-11", "2024-01-11")),
            ],
            "occurrences": [
                occurrence(),
                occurrence(start=january_timestamp(11, "04:59")),
                occurrence(None),
            ],
            "occurrence_labels": [label(None)],
            **CORRIDOR_TABLES,
        },
        [(1, 3, 1, 2, 80.0), (2, 0, 0, 0, 0.0)],
    ),
    Case(
        "request_coverage",
        {
            "report_requests": [
                request(1),
                request(2),
                request(3, "manual", ["2024-01-15"] * 2),
            ]
        },
        [
            (1, date(2024, 1, 6), date(2024, 1, 12), "overlap", 2),
            (1, date(2024, 1, 13), date(2024, 1, 14), "gap", 0),
            (1, date(2024, 1, 15), date(2024, 1, 15), "once", 1),
        ],
    ),
]

SPLIT_SEGMENTS = [
    segment(),
    segment(2, "31", "30.25", map_version=24.2),
    segment(3, "30.25", "29", map_version=24.2),
]
MAP_CASES = [
    Case(
        "map_versions_by_day",
        {
            "segment_map": [
                *[segment(end_date=TENTH)] * 2,
                segment(map_version=24.2, start_date=TENTH, end_date=TENTH),
            ]
        },
        [
            (date(2024, 1, 9), 24.1, 1, True),
            (TENTH, 24.1, 1, False),
            (TENTH, 24.2, 1, True),
        ],
        where="as_of >= '2024-01-09'",
    ),
    Case(
        "locate_occurrences",
        {
            "occurrences": [
                occurrence(),
                occurrence(None, january_timestamp(1, "04:59")),
            ],
            "segment_map": [segment(), segment(1, "9", "8"), segment(1, "n/a", "1")],
        },
        [
            ("a", "delivery", 1, TENTH, 24.1, *ROAD, 9.0, 8.0),
            (None, "delivery", 1, date(2023, 12, 31), None, None, None, None, None),
        ],
    ),
    Case(
        "segment_map_changes",
        {
            "segment_map": [
                *map(segment, (1, 2, 3)),
                *[
                    segment(*row, map_version=24.2)
                    for row in ((1, " 31.0"), (2, "32"), (4, "31"))
                ],
            ]
        },
        [
            (24.2, 2, 24.1, "changed"),
            (24.2, 3, 24.1, "removed"),
            (24.2, 4, 24.1, "added"),
        ],
    ),
    Case(
        "segment_crosswalk",
        {"segment_map": SPLIT_SEGMENTS},
        [
            (*ROAD, 24.1, 1, 24.2, 2, 0.75, 0.75, 1.0),
            (*ROAD, 24.1, 1, 24.2, 3, 0.25, 0.25, 0.2),
        ],
    ),
    Case(
        "segment_lineage",
        {"segment_map": SPLIT_SEGMENTS},
        [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    ),
    Case(
        "lineage_monthly_impact",
        {
            "segment_map": SPLIT_SEGMENTS,
            "occurrences": [
                *[occurrence(xd_seg_id=segment_id) for segment_id in (1, 2, 9, None)],
                occurrence(None, at("02-01 04:00"), xd_seg_id=2),
            ],
        },
        [(1, JANUARY, 2, 3, 120.0), (9, JANUARY, 1, 1, 40.0)],
    ),
    Case(
        "milepost_gaps",
        {
            "segment_map": [
                segment(),
                segment(),
                segment(2, "30.5", "29"),
                segment(3, "28", "27"),
            ]
        },
        [(24.1, *ROAD, 28.0, 29.0, "gap"), (24.1, *ROAD, 30.0, 30.5, "overlap")],
    ),
    Case(
        "queue_segment_impact",
        {
            "segment_map": [segment(n, str(30 + n), str(29 + n)) for n in range(4)],
            "occurrences": [
                occurrence(max_length_miles=1.5),
                occurrence(max_length_miles=1e300),
            ],
        },
        [(*ROAD, 1, 2, 40.0), (*ROAD, 2, 2, 30.0), (*ROAD, 3, 1, 20.0)],
    ),
]

AUDIT_CASES = [
    Case(
        "validate_occurrences",
        {
            "occurrences": [
                occurrence(max_duration_minutes=21),
                occurrence(None, max_duration_minutes=22),
                occurrence("b", minutes=-5, xd_seg_id=2),
            ],
            "segment_map": [segment()],
        },
        [
            (None, "delivery", ["no_id", "minutes_mismatch"]),
            ("b", "delivery", ["reversed", "bad_minutes", "unknown_segment"]),
        ],
    ),
    Case(
        "dedup_audit",
        {
            "occurrences": [
                *map(occurrence, ["a", "a", None]),
                occurrence(landed_at=at("07-01")),
            ],
            "occurrence_labels": [label(None), label(None), label("a", "No ")],
        },
        [("delivery", 4, 1, 3, 40.0, 1)],
    ),
    Case(
        "allocation_loss_audit",
        {
            "wide_facts": [
                fact(),
                fact(start=january_timestamp(11, "04:50")),
                fact("a", at("03-10 06:30"), 60),
            ]
        },
        [
            (JANUARY, "exact", 1, 40.0, 40.0),
            (JANUARY, "other_day", 1, 40.0, 0.0),
            (date(2024, 3, 1), "clock_change", 1, 120.0, 240.0),
        ],
    ),
    Case(
        "audit_stored_facts",
        {
            "wide_facts": [
                fact("right", at("11-03 05:30"), 60),
                fact(None) | {"h8": 50.0},
                fact() | {"start_hour_et": 9},
            ]
        },
        [
            (None, at("01-10 13:05"), ["h8"], 10.0),
            ("a", at("01-10 13:05"), ["start_hour_et"], 0.0),
        ],
    ),
    Case(
        "reconcile_feed_with_facts",
        {
            "occurrences": [
                *map(occurrence, [*"abdef", None]),
                occurrence("c", minutes=30),
            ],
            "wide_facts": list(map(fact, [*"abbceg", None])),
            "occurrence_labels": [label("e"), label("f")],
        },
        [
            (TENTH, "current", 1, 1),
            (TENTH, "repeated", 1, 2),
            (TENTH, "outdated", 1, 1),
            (TENTH, "missing", 1, 0),
            (TENTH, "flagged", 1, 1),
            (TENTH, "undelivered", 1, 1),
        ],
    ),
    Case(
        "delivery_lag",
        {
            "occurrences": [
                occurrence(landed_at=at("01-11 04:59")),
                *[occurrence(id, landed_at=at("01-11 05:00")) for id in [*"abc", None]],
            ]
        },
        [(JANUARY, 0, 1, 1 / 3), (JANUARY, 1, 2, 1.0)],
    ),
    Case(
        "label_conflicts",
        {
            "occurrence_labels": [
                *map(label, ["a", "a", "c", None]),
                *[label(id, "Yes", "another") for id in ("a", None)],
                *[label(id, " NO") for id in "bc"],
            ]
        },
        [
            ("a", "disputed", 2, 1, 0, ["another", "first"]),
            ("b", "escapes", 0, 0, 1, ["first"]),
        ],
    ),
    Case(
        "label_coverage",
        {
            "occurrences": [
                *map(occurrence, [*"abcd", None]),
                occurrence(start=january_timestamp(11)),
            ],
            "occurrence_labels": [
                label("a"),
                label("b", landed_at=at("07-01")),
                label("c", "Yes"),
            ],
        },
        [(TENTH, 4, 3, 2, 1, 2 / 3)],
    ),
    Case(
        "delivery_revisions",
        {
            "occurrences": [
                occurrence(minutes=minutes, landed_at=at(f"0{month}-01"))
                for month, minutes in ((2, 20), (3, 20), (4, 10), (4, 30), (5, 20))
            ]
        },
        [
            (
                "a",
                1,
                at("01-10 13:05"),
                at("01-10 13:25"),
                20,
                2.0,
                at("02-01"),
                at("04-01"),
            ),
            (
                "a",
                2,
                at("01-10 13:05"),
                at("01-10 13:35"),
                30,
                2.0,
                at("04-01"),
                at("05-01"),
            ),
            ("a", 3, at("01-10 13:05"), at("01-10 13:25"), 20, 2.0, at("05-01"), None),
        ],
    ),
    Case(
        "truncation_collisions",
        {
            "occurrences": [
                occurrence(to_intersection_name=LONG_NAME_PREFIX + suffix)
                for suffix in ["", *"bbaa"]
            ]
        },
        [(LONG_NAME_PREFIX, 3, 5, 51, f"{LONG_NAME_PREFIX}a")],
    ),
]

FACT_CASES = [
    Case(
        "query_daily_matrix",
        {
            "wide_facts": [
                fact(),
                fact(None, january_timestamp(10, "12:50")),
                fact(start_date=None),
            ]
        },
        [
            ("counts", TENTH, 1, 3.0, *[0.0] * 7, 1.0, 2.0, *[0.0] * 15),
            ("impact_factor", TENTH, 1, 80.0, *[0.0] * 7, 20.0, 60.0, *[0.0] * 15),
        ],
    ),
    Case(
        "calendar_hour_impact",
        {"wide_facts": [fact("a", at("11-03 05:45"), 60)]},
        [
            (at("11-03 05:00"), date(2024, 11, 3), 1, 1, 30.0),
            (at("11-03 06:00"), date(2024, 11, 3), 1, 1, 90.0),
        ],
    ),
    Case(
        "weekday_hour_profile",
        {"wide_facts": [fact(), fact(), fact(start=january_timestamp(18))]},
        [("Northbound", 3, 8, 2, 40.0, 0.5), ("Northbound", 4, 8, 2, 20.0, 0.5)],
        where="mean_impact > 0",
    ),
    Case(
        "impact_subtotals",
        {"wide_facts": [fact(), fact(), fact(None, minutes=50, direction=None)]},
        [
            (5, None, "Northbound", None, 2, 1, 80.0, 20.0, 2.0),
            (5, None, None, None, 1, 0, 100.0, 50.0, 2.0),
            (7, None, None, None, 3, 1, 180.0, 30.0, 2.0),
        ],
        where="summed_over IN (5, 7)",
    ),
    Case(
        "peak_concurrency",
        {
            "wide_facts": [
                *map(fact, ["a", "a", None]),
                fact("b", january_timestamp(10, "13:25")),
                fact("c", january_timestamp(10, "13:30"), 24 * 60),
            ]
        },
        [
            (TENTH, 3, 2, at("01-10 13:30")),
            (date(2024, 1, 11), 1, 1, at("01-11 05:00")),
        ],
    ),
    Case(
        "top_bottlenecks_by_month",
        {
            "wide_facts": [
                fact(),
                fact(to_intersection_name="Ash"),
                fact(start=at("02-10 13:00")),
            ]
        },
        [
            (JANUARY, 1, "Ash", "Northbound", 1, 40.0, None),
            (JANUARY, 2, *BIRCH, 1, 40.0, None),
            (date(2024, 2, 1), 1, *BIRCH, 1, 40.0, 2),
        ],
    ),
    Case(
        "peak_period_by_location",
        {
            "wide_facts": [
                fact(start=january_timestamp(10, utc_time))
                for utc_time in ("04:05", "05:05", "13:05")
            ]
        },
        [(*BIRCH, 22, 80.0, 2 / 3)],
    ),
    Case(
        "duration_percentiles",
        {"wide_facts": [fact(minutes=minutes) for minutes in (-1, 10, 20, 20, 40, 50)]},
        [(*BIRCH, 5, 20, 40, 50, 2.0, 2.0, 2.0)],
    ),
    Case(
        "impact_concentration",
        {
            "wide_facts": [
                fact(to_intersection_name=name) for name in ["a", "B", "c", "c", None]
            ]
        },
        [
            ("c", "Northbound", 80.0, 1, 0.5, 0.5),
            ("B", "Northbound", 40.0, 2, 0.25, 0.75),
            ("a", "Northbound", 40.0, 3, 0.25, 1.0),
        ],
    ),
    Case(
        "unusual_days",
        {
            "wide_facts": [
                fact(start=january_timestamp(day), minutes=minutes)
                for day, minutes in enumerate([9, 9, 9, 10, 10, 10, 11, 11, 15, 16], 1)
            ]
        },
        [(*BIRCH, TENTH, 32.0, 20.0, 2.0)],
    ),
    Case(
        "recurring_streaks",
        {
            "wide_facts": [
                fact(start=january_timestamp(day)) for day in (10, 12, 13, 15, 15)
            ]
        },
        [(*BIRCH, date(2024, 1, 12), date(2024, 1, 15), 2, 120.0)],
    ),
    Case(
        "hotspot_zones",
        {
            "wide_facts": [
                fact(to_point_lat=degrees, to_point_lon=-degrees)
                for degrees in [1.005] * 3 + [1.015] * 3 + [1.025] * 2
            ]
        },
        [(100, -101, 3, 100, -101, 2, 240.0), (101, -102, 3, 100, -101, 2, 240.0)],
    ),
]


@pytest.mark.parametrize(
    "case",
    [*CORRIDOR_CASES, *REQUEST_CASES, *MAP_CASES, *AUDIT_CASES, *FACT_CASES],
    ids=lambda case: case.plan,
)
def test_report_returns_expected_rows(spark, tmp_path, case):
    result = all_plans()[case.plan](spark, write_dataset(tmp_path, case.tables))
    assert_same_rows(result.where(case.where), case.expected)
