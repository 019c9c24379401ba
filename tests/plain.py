"""Pure-Python, row-by-row reference implementations of the file formats and scoring rules."""

import io
import json
import math
import re
import zipfile
import zlib
from datetime import UTC, date, datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from tailback.schemas import DOUBLE, INT, LABELLED_RECORD, RECORD, TEXT, TIME, WIDE

EASTERN = ZoneInfo("America/New_York")
QUEUE_HEADERS = """FromIntersectionName ToIntersectionName Direction MaxDurationMinutes
    StartSegmentOffsetMiles EndSegmentOffsetMiles MaxLengthMiles FromPointLat FromPointLon
    ToPointLat ToPointLon"""
RECORD_HEADERS = f"BottleneckSummaryIndex Id StartDate EndDate {QUEUE_HEADERS}".split()
WIDE_HEADERS = (
    f"""BottleneckSummaryIndex Id StartDateUTC EndDateUTC {QUEUE_HEADERS} StartDateET
    EndDateET StartHourET StartMinuteET EndHourET EndMinuteET TotalImpactFactor
    {" ".join(map(str, range(24)))}""".split()
)
SHEETS = ("Data", "Count", "ImpactFactor")


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def value(text: str | None, data_type):
    """Parse a field as ``data_type``, returning ``None`` if it is empty or invalid."""
    if not text or data_type == TEXT:
        return text or None
    try:
        if data_type == INT and re.fullmatch(r"[+-]?[0-9]+", text):
            return int(text) if -(2**31) <= int(text) < 2**31 else None
        if data_type == DOUBLE and re.fullmatch(r"[0-9eE.+-]+", text):
            return float(text) if math.isfinite(float(text)) else None
        if data_type == TIME and len(text) == 19:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        pass
    return None


def parse_timestamp(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text or ""
    ):
        return None
    try:
        return datetime.fromisoformat(text).astimezone(UTC).replace(microsecond=0)
    except ValueError:
        return None


def to_wide_row(raw_row: dict) -> dict:
    row = dict(raw_row)
    minutes = raw_row["max_duration_minutes"]
    miles = raw_row["max_length_miles"]
    total_impact = row["total_impact_factor"] = (
        None if None in (minutes, miles) else minutes * miles
    )
    for boundary in ("start", "end"):
        utc = parse_timestamp(raw_row[f"{boundary}_date"])
        local = utc and utc.astimezone(EASTERN).replace(tzinfo=None, fold=0)
        row[f"{boundary}_date_utc"] = utc and utc.replace(tzinfo=None)
        row[f"{boundary}_date_et"] = local
        row[f"{boundary}_hour_et"] = local and local.hour
        row[f"{boundary}_minute_et"] = local and local.minute
    start = row["start_date_et"]
    end = row["end_date_et"]
    for hour in range(24):
        if not (start and end and start.hour <= hour <= end.hour):
            hourly_impact = 0.0
        elif total_impact is None or start.hour == end.hour:
            hourly_impact = total_impact
        else:
            overlap_minutes = {start.hour: 60 - start.minute, end.hour: end.minute}.get(
                hour, 60
            )
            hourly_impact = (
                total_impact * (overlap_minutes / minutes) if minutes else 0.0
            )
        row[f"h{hour}"] = hourly_impact
    return {name: row[name] for name in WIDE.names}


def truncate_strings(row: dict) -> dict:
    limits = {
        "id": 36,
        "from_intersection_name": 50,
        "to_intersection_name": 50,
        "direction": 15,
    }
    return {
        **row,
        **{name: row[name] and row[name][:limit] for name, limit in limits.items()},
    }


def to_staged_row(wide_row: dict) -> dict:
    row = dict(wide_row)
    for boundary in ("start", "end"):
        if utc := wide_row[f"{boundary}_date_utc"]:
            row[f"{boundary}_date_utc"] = str(utc)
            row[f"{boundary}_date_et"] = str(
                utc.replace(tzinfo=UTC).astimezone(EASTERN)
            )
    return row


def parse_csv_records(text: str) -> list[list[str]]:
    lines = re.findall(r'(?:"[^"]*(?:"|\Z)|[^"\n])+', text.removeprefix("\ufeff"))
    records = []
    for line in filter(None, (line.removesuffix("\r") for line in lines)):
        fields = re.findall(r',((?:"[^"]*(?:"|\Z)|[^",])*)', "," + line)
        records.append(
            [f[1:-1].replace('""', '"') if f.startswith('"') else f for f in fields]
        )
    return records


def read_extract(text: str) -> tuple[str, list[dict], int]:
    """Parse a CSV extract and return its status, valid rows and malformed record count."""
    header, *records = parse_csv_records(text) or [[]]
    if header != RECORD_HEADERS:
        return "bad_header", [], 0
    valid_rows = [
        row for fields in records if (row := _parse_row_strict(fields, RECORD))
    ]
    return "ok", valid_rows, len(records) - len(valid_rows)


def read_archive(content: bytes) -> tuple[str, list[dict], int]:
    try:
        member = zipfile.ZipFile(io.BytesIO(content)).read("BottleneckOccurrences.csv")
    except KeyError:
        return "no_member", [], 0
    except (zipfile.BadZipFile, zlib.error):
        return "not_zip", [], 0
    return read_extract(member.decode())


def read_label_file(text: str) -> list[dict]:
    header, *records = parse_csv_records(text) or [[]]
    rows = []
    for fields in records:
        raw_row = dict(reversed(list(zip(header, fields))))
        columns = zip([*RECORD_HEADERS, "label"], LABELLED_RECORD)
        rows.append(
            {f.name: value(raw_row.get(name), f.dataType) for name, f in columns}
        )
    return rows


def read_staged_records(text: str) -> list[dict | None]:
    """Parse each record as a wide row (``None`` if malformed); return ``[]`` on a bad header."""
    header, *records = parse_csv_records(text) or [[]]
    for fields in records:
        fields[15:17] = [field and (field[:-6] or "?") for field in fields[15:17]]
    return (
        [_parse_row_strict(fields, WIDE) for fields in records]
        if header == WIDE_HEADERS
        else []
    )


def read_payload(payload: str) -> list[dict]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        records = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return []
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return []
    return [
        {
            f.name: _parse_json_value(record.get(key), f.dataType)
            for key, f in zip(WIDE_HEADERS, WIDE)
        }
        for record in records
    ]


def read_workbook(content: bytes, sheets: tuple[str, ...] = SHEETS) -> list[tuple]:
    """Return (sheet, row number, ID, date, 24 hourly values) per row; ``[]`` for invalid files."""
    try:
        workbook = zipfile.ZipFile(io.BytesIO(content))

        def read_elements(part: str, tag: str) -> list:
            return minidom.parseString(
                workbook.read(f"xl/{part}")
            ).getElementsByTagName(tag)

        has_strings = "xl/sharedStrings.xml" in workbook.namelist()
        shared_strings = (
            [_text(item) for item in read_elements("sharedStrings.xml", "si")]
            if has_strings
            else []
        )
        relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
        parts = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        sheet_nodes = read_elements("workbook.xml", "sheet")
        rel_ids = {
            node.getAttribute("name"): node.getAttribute("r:id") for node in sheet_nodes
        }
        return [
            (sheet, *row)
            for sheet in sheets
            for row in _parse_sheet_rows(
                sheet, read_elements(parts[rel_ids[sheet]], "c"), shared_strings
            )
        ]
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return []


def _parse_json_value(raw_value, data_type):
    return raw_value if data_type == TEXT else value(str(raw_value), data_type)


def _parse_sheet_rows(
    sheet: str, cells: list, shared_strings: list[str]
) -> list[tuple]:
    grid: dict[int, dict] = {}
    for cell in cells:
        column, row_number = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        parsers = {
            "s": lambda text: shared_strings[int(text)],
            "inlineStr": str,
            "": float,
        }
        grid.setdefault(int(row_number), {})[column] = parsers[cell.getAttribute("t")](
            _text(cell)
        )
    column_by_header = {
        header if isinstance(header, str) else f"{round(header * 24):02d}:00:00": column
        for column, header in grid.pop(1, {}).items()
    }
    rows = []
    for row_number, row in grid.items():
        hourly_values = [
            row.get(column_by_header.get(f"{hour:02d}:00:00")) for hour in range(24)
        ]
        key = row.get(column_by_header.get("Id" if sheet == "Data" else "DateET"))
        keys = (key, None) if sheet == "Data" else (None, _parse_sheet_date(key))
        rows.append(
            (
                row_number,
                *keys,
                [cell if isinstance(cell, float) else None for cell in hourly_values],
            )
        )
    return rows


def _parse_sheet_date(cell) -> date | None:
    if isinstance(cell, float):
        return date(1899, 12, 30) + timedelta(int(cell))
    midnight = value(f"{cell} 00:00:00", TIME)
    return midnight and midnight.date()


def _text(node) -> str:
    return node.nodeValue or "".join(map(_text, node.childNodes))


def _parse_row_strict(fields: list[str], schema) -> dict | None:
    row = {f.name: value(text, f.dataType) for text, f in zip(fields, schema)}
    all_parsed = all(
        parsed is not None for text, parsed in zip(fields, row.values()) if text
    )
    return row if all_parsed and len(fields) == len(schema) else None
