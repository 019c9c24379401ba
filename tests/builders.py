"""Builders for test rows and files. All names, IDs and locations are synthetic."""

import csv
import io
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailback import schemas
from tailback.sources.deliveries import OCCURRENCE_MEMBER
from tailback.storage.scratch import CHECKPOINT_SETTING
from tests import plain


def session_with_scratch_dir(spark: SparkSession, scratch_dir: Path) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(scratch_dir))
    return session


def table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(table(rows, schema), schema)


def occurrence(id="a", start="2024-01-10 13:05:00", minutes=20, **changes) -> dict:
    start_time = datetime.fromisoformat(start) if isinstance(start, str) else start
    return {
        "bottleneck_summary_index": 1,
        "id": id,
        "start_date": f"{start_time.isoformat()}.000Z",
        "end_date": f"{(start_time + timedelta(minutes=minutes)).isoformat()}.000Z",
        "from_intersection_name": "Alder Rd",
        "to_intersection_name": "Birch St",
        "direction": "Northbound",
        "max_duration_minutes": minutes,
        "start_segment_offset_miles": 0.0,
        "end_segment_offset_miles": 0.0,
        "max_length_miles": 2.0,
        "from_point_lat": 39.23,
        "from_point_lon": -84.35,
        "to_point_lat": 39.26,
        "to_point_lon": -84.35,
        "xd_seg_id": 1,
        "source_name": "delivery",
        "landed_at": datetime(2024, 6, 1),
        **changes,
    }


def segment(xd_seg_id=1, ctl_beg="31", ctl_end="30", **changes) -> dict:
    return {
        "xd_seg_id": xd_seg_id,
        "map_version": 24.1,
        "nlfid": "RT000001",
        "station_direction": "Downstation",
        "ctl_beg": ctl_beg,
        "ctl_end": ctl_end,
        "start_date": date(2024, 1, 1),
        "end_date": None,
        **changes,
    }


def corridor(corridor_id=1, **changes) -> dict:
    return {
        "corridor_id": corridor_id,
        "nlfid": "RT000001",
        "station_direction": "Downstation",
        "milepost_lo": 28.92,
        "milepost_hi": 35.3,
        **changes,
    }


def occurrences(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.OCCURRENCES)


def facts(spark: SparkSession, *raw_rows: dict) -> DataFrame:
    return make_df(spark, [plain.to_wide_row(row) for row in raw_rows], schemas.WIDE)


def labels(spark: SparkSession, *id_label_pairs: tuple) -> DataFrame:
    rows = [{"id": id, "label": label} for id, label in id_label_pairs]
    return make_df(spark, rows, schemas.OCCURRENCE_LABELS)


def segment_map(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.SEGMENT_MAP)


def files(spark: SparkSession, contents: dict[str, str | bytes]) -> DataFrame:
    rows = [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]
    return make_df(spark, rows, schemas.BINARY_FILES)


def write_files(path: Path, contents: dict[str, str | bytes]) -> str:
    path.mkdir(exist_ok=True)
    for name, content in contents.items():
        (path / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(path)


def make_csv(rows: list[list], line_terminator: str = "\r\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def record_fields(row: dict) -> list:
    return [row[name] for name in schemas.RECORD.names]


def make_record_csv(*rows: dict) -> str:
    return make_csv([plain.RECORD_HEADERS, *map(record_fields, rows)])


def make_staged_csv(*raw_rows: dict) -> str:
    rows = [
        list(plain.to_staged_row(plain.to_wide_row(row)).values()) for row in raw_rows
    ]
    return make_csv([plain.WIDE_HEADERS, *rows])


def make_zip(members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_archive(*rows: dict) -> bytes:
    return make_zip({OCCURRENCE_MEMBER: make_record_csv(*rows)})


def make_workbook(sheets: dict[str, list[list]], shared: bool = False) -> bytes:
    """Build an XLSX file with at most 26 columns per sheet. ``None`` cells are omitted."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_uri = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        runs = "".join(f"<r><t>{escape(run)}</t></r>" for run in (value[:1], value[1:]))
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = "".join(
            render_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    members, sheet_entries = {}, ""
    relationships = f'<Relationship Id="s" Type="{relationships_uri}/sharedStrings" Target="sharedStrings.xml"/>'
    for sheet_index, (name, rows) in enumerate(sheets.items()):
        rows_xml = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        sheet_path = f"worksheets/sheet{9 - sheet_index}.xml"
        members[f"xl/{sheet_path}"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheet_entries += (
            f'<sheet name="{name}" sheetId="{sheet_index + 1}" r:id="r{sheet_index}"/>'
        )
        relationships += f'<Relationship Id="r{sheet_index}" Type="{relationships_uri}/worksheet" Target="{sheet_path}"/>'
    package_xmlns = (
        'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    )
    workbook_xml = f'<workbook {main_xmlns} xmlns:r="{relationships_uri}"><sheets>{sheet_entries}</sheets></workbook>'
    return make_zip(
        {
            "xl/workbook.xml": workbook_xml,
            "xl/_rels/workbook.xml.rels": f"<Relationships {package_xmlns}>{relationships}</Relationships>",
            "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
            **members,
        }
    )
