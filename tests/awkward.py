"""A small synthetic test dataset covering the edge cases that the input formats allow.

Values are drawn from short lists, so ties, adjacent intervals, hot keys, nulls, DST transitions
and window boundaries are common. The dataset includes deliberately corrupted files.
"""

import json
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tailback.sources.dataset import TABLE_SCHEMAS
from tailback.sources.deliveries import OCCURRENCE_MEMBER
from tests import builders, plain

LONG_NAME = "Exit 9 🚧 / Very Long Road Name That Goes On And On"
ROAD_NAMES = [
    *["Alder Rd", "Birch St", "Cedar Ave"] * 5,
    *[
        LONG_NAME,
        LONG_NAME + " East",
        LONG_NAME + " West",
        LONG_NAME + "\uff5e",
        LONG_NAME + "🚗",
    ],
    *[
        'O\'Neil, "Old" Rd',
        "two\nlines",
        "two\r\nlines",
        " padded ",
        "back\\",
        "caf\u00e9",
        "",
    ],
]
DIRECTIONS = [
    *["Northbound"] * 12,
    "Southbound",
    "northbound",
    "Eastbound (express lanes)",
    "",
]
BASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in """2024-01-03T05:00 2024-03-01T05:00 2024-03-09T05:00 2024-03-10T02:00
    2024-03-10T07:00 2024-03-16T04:00 2024-04-15T04:00 2024-06-01T04:00 2024-09-01T00:00
    2024-10-01T00:00 2024-11-03T06:00 2024-11-04T05:00 2025-01-01T05:00""".split()
]
INVALID_TIMESTAMPS = [
    *[
        "",
        "N/A",
        "2024-02-30T10:00:00Z",
        "2024-03-10T24:00:00Z",
        "2024-03-10T10:00:60Z",
    ],
    *["2024-03-10T10:00:00", "2024-03-10 10:00:00Z", "2024-03-10T10:00:00Z\n"],
]
COORDINATES = [
    *[(39.26, -84.35)] * 12,
    *[(0.0, 0.0), (0.0, 0.001), (999.0, 10.0), (10.0, 179.999), (10.0, -179.999)],
    *[(89.999, 0.0), (89.999, 180.0), (39.238639244, -84.40074758438617)],
]
ARRIVAL_TIMES = [
    datetime(2024, 2, 1),
    datetime(2024, 7, 1),
    datetime(2024, 12, 1),
    datetime(2025, 2, 1),
]
OPENING_DATES = [None, date(2024, 4, 15), date(2024, 4, 26), date(2028, 5, 1)]
INVALID_NUMBERS = [
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    " 1",
    "2,5",
    "0x10",
    "\u0661",
]
ROADS = [("RT000001", "Downstation")] * 3 + [
    ("RT000001", "Upstation"),
    ("RT2", "upstation"),
]
MAP_VALIDITY_RANGES = {
    23.2: (date(2023, 10, 3), date(2024, 3, 18)),
    24.1: (date(2024, 3, 10), date(2024, 10, 1)),
    24.2: (date(2024, 10, 1), None),
}


def write_dataset(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            builders.table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def tables(seed: int) -> dict[str, list[dict]]:
    generator = _DatasetGenerator(seed)
    recurring_occurrences = [
        builders.occurrence(
            f"commute-{day}", f"2024-05-{day:02d} 11:30:00", 60, xd_seg_id=99
        )
        for day in (2, 3, 4, 6, 10)
    ]
    segments = [builders.segment(), builders.segment(99, nlfid="RT3")]
    corridors = [builders.corridor(0), builders.corridor(99, nlfid="RT3")]
    return {
        "occurrences": generator.with_repeats(
            [generator.occurrence() for _ in range(900)] + recurring_occurrences
        ),
        "occurrence_labels": generator.with_repeats(
            [generator.label() for _ in range(250)]
        ),
        "wide_facts": generator.with_repeats([generator.fact() for _ in range(700)]),
        "segment_map": generator.with_repeats(
            [generator.segment() for _ in range(160)] + segments
        ),
        "corridors": [*corridors, *map(generator.corridor, range(1, 14))],
        "report_requests": [generator.request(request_id) for request_id in range(120)],
        "landed_files": generator.landed_files(),
        "label_files": generator.label_files(),
        "staged_files": generator.staged_files(),
        "workbooks": generator.workbooks(),
        "json_batches": generator.json_batches(),
    }


class _DatasetGenerator(random.Random):
    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10)

    def with_nulls(self, row: dict, *non_nullable: str) -> dict:
        return {
            k: None if k not in non_nullable and self.random() < 0.02 else v
            for k, v in row.items()
        }

    def written(self, timestamp: datetime) -> str:
        if self.random() < 0.03:
            return self.choice(INVALID_TIMESTAMPS)
        offset_minutes, suffix = self.choice(
            [(0, ".000Z"), (0, "Z"), (0, ".9999999Z"), (330, "+05:30")]
        )
        return (timestamp + timedelta(minutes=offset_minutes)).isoformat() + suffix

    def occurrence(self, base_time: datetime | None = None) -> dict:
        jitter = timedelta(
            minutes=5 * self.randint(-24, 24), seconds=self.choice([0, 0, 0, -1, 30])
        )
        start = (base_time or self.choice(BASE_TIMESTAMPS)) + jitter
        minutes = self.choice([*[5, 10, 15, 30] * 8, 0, 0, -10, 60, 125, 1440, 3000])
        lat, lon = self.choice(COORDINATES)
        if lat == 39.26 and self.random() < 0.7:
            lat = lat + self.uniform(-0.012, 0.012)
            lon = lon + self.uniform(-0.006, 0.006)
        row = builders.occurrence(
            id=self.choice(
                [*[f"id-{self.randrange(900)}"] * 12, "hot", "hot", "", "long-" * 9]
            ),
            bottleneck_summary_index=self.randrange(2),
            start_date=self.written(start),
            end_date=self.written(start + timedelta(minutes=minutes)),
            from_intersection_name=self.choice(ROAD_NAMES),
            to_intersection_name=self.choice(ROAD_NAMES),
            direction=self.choice(DIRECTIONS),
            max_duration_minutes=self.choice(
                [*[minutes] * 20, 0, minutes + 1, minutes + 2]
            ),
            max_length_miles=self.choice([0.25, 0.5, 1.0, 1.0, 2.0, 10.0, 0.0, -1.0]),
            to_point_lat=lat,
            to_point_lon=lon,
            xd_seg_id=self.choice([1, self.randrange(45), self.randrange(45)]),
            source_name=self.choice(["first", "007", "a/b=c %41+d", "caf\u00e9 *", ""]),
            landed_at=self.choice(ARRIVAL_TIMES),
        )
        return self.with_nulls(row, "source_name", "landed_at")

    def label(self) -> dict:
        label = self.choice(
            [*["Yes"] * 4, *["No"] * 3, "no", " NO ", "No\t", "Unsure", None]
        )
        return {**self.occurrence(), "label": label, "file_name": self.choice("abcd")}

    def fact(self) -> dict:
        daily_timestamp = datetime(2023, 11, 20, 12) + timedelta(
            days=self.randrange(50)
        )
        row = plain.truncate_strings(
            plain.to_wide_row(
                self.occurrence(self.choice([daily_timestamp, daily_timestamp, None]))
            )
        )
        if row["end_date_utc"] and self.random() < 0.05:
            row["end_date_utc"] += timedelta(microseconds=250_000)
        return self.with_nulls(row)

    def segment(self) -> dict:
        version = self.choice(list(MAP_VALIDITY_RANGES))
        start_milepost = 25 + self.randrange(30) / 2
        mileposts = [
            start_milepost,
            start_milepost + self.choice([-1, -0.5, 0, 0.0004, 0.0005, 0.5, 1, 12]),
        ]
        edge_cases = ["n/a", "NaN", "-3", "5000"]
        raw_mileposts = [
            self.choice([*[f"{milepost:.4f}"] * 20, f" {milepost} ", *edge_cases])
            for milepost in mileposts
        ]
        nlfid, station_direction = self.choice(ROADS)
        valid_from, valid_to = self.choice(
            [*[MAP_VALIDITY_RANGES[version]] * 9, (date(2024, 5, 1), date(2024, 4, 1))]
        )
        row = builders.segment(
            self.randrange(40),
            *raw_mileposts,
            map_version=version,
            nlfid=nlfid,
            station_direction=station_direction,
            start_date=valid_from,
            end_date=valid_to,
        )
        return self.with_nulls(row)

    def corridor(self, corridor_id: int) -> dict:
        milepost_lo, (nlfid, station_direction) = 26 + self.randrange(
            20
        ) / 2, self.choice(ROADS)
        bbox_margin = self.choice([0.0, 0.005, 3.0, 500.0, -1.0])
        row = builders.corridor(
            corridor_id,
            nlfid=nlfid,
            station_direction=station_direction,
            milepost_lo=milepost_lo,
            milepost_hi=milepost_lo + self.choice([0, 0.25, 3, 3, 1e300, -1]),
            direction=self.choice(DIRECTIONS),
            lat_min=39.26 - bbox_margin,
            lat_max=39.26 + bbox_margin,
            lon_min=-84.35 - bbox_margin,
            lon_max=-84.35 + bbox_margin,
            go_live_date=self.choice(OPENING_DATES),
        )
        return self.with_nulls(row, *builders.corridor())

    def request(self, request_id: int) -> dict:
        dates = ["2024-03-01", "2024-03-10", "2024-03-11", "2024-06-01"] * 3
        dates += ["2024-02-30", "2024-3-1"]
        return {
            "request_id": request_id,
            "corridor_id": self.choice([0, self.randrange(16)]),
            "run_date": date(2024, 3, 18)
            + timedelta(self.choice([-900, -7, 0, 1, 7, 35, 197])),
            "run_mode": self.choice([*["weekly", "manual"] * 5, "Weekly", None]),
            "start_date": self.choice([*dates, None]),
            "end_date": self.choice([*dates, ""]),
        }

    def records(self, count: int) -> list[list]:
        rows = [builders.record_fields(self.occurrence()) for _ in range(count)]
        for fields in self.sample(rows, count // 5):
            fields[self.choice([0, 7, 10, 14])] = self.choice(
                [*INVALID_NUMBERS, "+7", "7.0", "9999999999"]
            )
        return [*rows, [], rows[0][:9], [*rows[0], "surplus"], [" "]]

    def landed_files(self) -> list[dict]:
        def generate_csv() -> str:
            return builders.make_csv([plain.RECORD_HEADERS, *self.records(30)])

        uncompressed_zip = builders.make_zip(
            {OCCURRENCE_MEMBER: generate_csv()}, zipfile.ZIP_STORED
        )
        names = [
            "a.zip",
            "a copy.zip",
            "007.zip",
            "_a.zip",
            "../up: 5%41+[x].zip",
            ".zip",
            "b.ZIP",
        ]
        contents = {
            **{
                n: builders.make_zip({"notes": "", OCCURRENCE_MEMBER: generate_csv()})
                for n in names
            },
            "marked.zip": builders.make_zip(
                {OCCURRENCE_MEMBER: "\ufeff" + generate_csv()}
            ),
            "no records.zip": builders.make_archive(),
            "empty member.zip": builders.make_zip({OCCURRENCE_MEMBER: ""}),
            "other member.zip": builders.make_zip({"Other.csv": generate_csv()}),
            "km.zip": builders.make_zip(
                {OCCURRENCE_MEMBER: generate_csv().replace("Miles", "Km")}
            ),
            "cut.zip": uncompressed_zip[:-30],
            "altered.zip": uncompressed_zip.replace(b"surplus", b"SURPLUS"),
            "nothing.zip": b"",
            "plain.csv": generate_csv().encode(),
            "marked.csv": ("\ufeff" + generate_csv().rstrip()).encode(),
            "lower.csv": generate_csv().lower().encode(),
            "nothing.csv": b"",
        }
        return [
            {**row, "landed_at": self.choice(ARRIVAL_TIMES)}
            for row in _to_file_rows(contents)
        ]

    def label_files(self) -> list[dict]:
        headers = ["", *plain.RECORD_HEADERS, "label", "label", "ID"]
        contents = {"nothing": ""}
        for file_index in range(8):
            labeled_rows = [
                [0, *fields, self.label()["label"], "No", "x"]
                for fields in self.records(15)
            ]
            column_order = (
                self.sample(range(len(headers)), 17)
                if file_index % 2
                else range(len(headers))
            )
            rows = [
                [row[i] for i in column_order if i < len(row)]
                for row in [headers, *labeled_rows]
            ]
            contents[f"verdicts {file_index}.csv"] = builders.make_csv(rows)
        return _to_file_rows(contents)

    def staged_files(self) -> list[dict]:
        def generate_csv() -> str:
            rows = [self.occurrence() for _ in range(20)]
            return builders.make_staged_csv(*rows, builders.occurrence())

        return _to_file_rows(
            {
                "sound.csv": generate_csv(),
                "terse.csv": generate_csv().replace(",0.0,", ",0,") + "\r\n\r\n",
                "no records.csv": builders.make_staged_csv(),
                "cut.csv": generate_csv()[:-20],
                "number.csv": generate_csv().replace(",40.0,", ",forty,"),
                "utc.csv": generate_csv().replace(
                    "2024-01-10 13:05:00", "2024-01-10 13:05"
                ),
                "local.csv": generate_csv().replace("2024-01-10 08:05:00-05:00", "n/a"),
                "header.csv": generate_csv().replace("EndDateET", "EndDate"),
            }
        )

    def workbooks(self) -> list[dict]:
        def generate_sheet(key_column: str, keys: list) -> list[list]:
            hours = self.sample(range(24), self.choice([24, 24, 23]))
            header = [self.choice([f"{hour:02d}:00:00", hour / 24]) for hour in hours]
            cell_values = [0, 0, 0, 1, 2.5, -1, None, "n/a", "3"]
            rows = [[key, *self.choices(cell_values, k=24)] for key in keys]
            return [[key_column, *header], *rows, [], rows[0], [*[None] * 25, "note"]]

        def generate_sheets() -> dict[str, list[list]]:
            dates = ["2022-01-09", 44599, 44599.75, "2022-02-30", "9 Jan", None]
            return {
                "Notes": [["made up"]],
                "Count": generate_sheet("DateET", dates),
                "Data": generate_sheet("Id", ["a", "b & <c>", None]),
                "ImpactFactor": generate_sheet("DateET", dates),
            }

        return _to_file_rows(
            {
                "inline.xlsx": builders.make_workbook(generate_sheets()),
                "shared.xlsx": builders.make_workbook(generate_sheets(), shared=True),
                "blank sheet.xlsx": builders.make_workbook(
                    {**generate_sheets(), "Count": []}
                ),
                "one sheet.xlsx": builders.make_workbook(
                    {"Data": generate_sheets()["Data"]}
                ),
                "cut.xlsx": builders.make_workbook(generate_sheets())[:400],
            }
        )

    def json_batches(self) -> list[dict]:
        def generate_record() -> dict:
            values = dict(
                zip(plain.WIDE_HEADERS, plain.to_wide_row(self.occurrence()).values())
            )
            values[self.choice(["7", "EndHourET", "EndDateET"])] = self.choice(
                ["8", "", *INVALID_NUMBERS]
            )
            values[self.choice(["8", "MaxDurationMinutes"])] = self.choice(
                [7.5, True, [1], 2**40]
            )
            return dict(
                self.sample([*values.items(), ("id", "other"), ("Note", {"a": 1})], 46)
            )

        well_formed = [
            json.dumps([generate_record() for _ in range(12)], default=str)
            for _ in range(4)
        ]
        malformed = [
            "",
            "null",
            "{}",
            "[1]",
            "[{},null]",
            "[[]]",
            "[{}] x",
            "[{}],[{}]",
            "[{},]",
        ]
        payloads = [
            *well_formed,
            " [ ] ",
            "[{}]",
            well_formed[0][:-1],
            "[{'Id':'a'}]",
            '[{"0":NaN}]',
            *malformed,
        ]
        return [
            {"batch_id": batch_id, "payload": payload}
            for batch_id, payload in enumerate(payloads)
        ]


def _to_file_rows(contents: dict) -> list[dict]:
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]
