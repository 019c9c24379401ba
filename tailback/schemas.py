"""Table schemas and the mapping from column names to file headers."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
BYTES = BinaryType()

HOURS = range(24)
HOUR_COLUMNS = [f"h{hour}" for hour in HOURS]
DIRECTIONS = ("Northbound", "Southbound", "Eastbound", "Westbound")

# Maximum string length, in code points, that the warehouse stores in each column.
TEXT_LIMITS = {
    "id": 36,
    "from_intersection_name": 50,
    "to_intersection_name": 50,
    "direction": 15,
}


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_QUEUE_FIELDS = dict(
    from_intersection_name=TEXT,
    to_intersection_name=TEXT,
    direction=TEXT,
    max_duration_minutes=INT,
    start_segment_offset_miles=DOUBLE,
    end_segment_offset_miles=DOUBLE,
    max_length_miles=DOUBLE,
    from_point_lat=DOUBLE,
    from_point_lon=DOUBLE,
    to_point_lat=DOUBLE,
    to_point_lon=DOUBLE,
)
_RECORD_FIELDS = dict(
    bottleneck_summary_index=INT,
    id=TEXT,
    start_date=TEXT,
    end_date=TEXT,
    **_QUEUE_FIELDS,
)

RECORD = _build_schema(**_RECORD_FIELDS)
LABELLED_RECORD = _build_schema(**_RECORD_FIELDS, label=TEXT)
OCCURRENCES = _build_schema(
    **_RECORD_FIELDS, xd_seg_id=LONG, source_name=TEXT, landed_at=TIME
)
OCCURRENCE_LABELS = _build_schema(
    row_index=INT, **_RECORD_FIELDS, label=TEXT, file_name=TEXT, landed_at=TIME
)
WIDE = _build_schema(
    bottleneck_summary_index=INT,
    id=TEXT,
    start_date_utc=TIME,
    end_date_utc=TIME,
    **_QUEUE_FIELDS,
    start_date_et=TIME,
    end_date_et=TIME,
    start_hour_et=INT,
    start_minute_et=INT,
    end_hour_et=INT,
    end_minute_et=INT,
    total_impact_factor=DOUBLE,
    **dict.fromkeys(HOUR_COLUMNS, DOUBLE),
)
STAGED = _build_schema(
    **{f.name: TEXT if f.dataType == TIME else f.dataType for f in WIDE}
)
SEGMENT_MAP = _build_schema(
    xd_seg_id=LONG,
    map_version=DOUBLE,
    nlfid=TEXT,
    station_direction=TEXT,
    ctl_beg=TEXT,
    ctl_end=TEXT,
    start_date=DATE,
    end_date=DATE,
)
SEGMENT_GEOMETRY = _build_schema(
    xd_seg_id=LONG,
    map_version=DOUBLE,
    direction=TEXT,
    beg_lat=DOUBLE,
    beg_lon=DOUBLE,
    end_lat=DOUBLE,
    end_lon=DOUBLE,
)
CORRIDORS = _build_schema(
    corridor_id=LONG,
    nlfid=TEXT,
    station_direction=TEXT,
    milepost_lo=DOUBLE,
    milepost_hi=DOUBLE,
    direction=TEXT,
    lon_min=DOUBLE,
    lon_max=DOUBLE,
    lat_min=DOUBLE,
    lat_max=DOUBLE,
    go_live_date=DATE,
)
REPORT_REQUESTS = _build_schema(
    request_id=LONG,
    corridor_id=LONG,
    run_date=DATE,
    run_mode=TEXT,
    start_date=TEXT,
    end_date=TEXT,
)
LANDED_FILES = _build_schema(file_name=TEXT, landed_at=TIME, content=BYTES)
TEXT_FILES = _build_schema(file_name=TEXT, content=TEXT)
BINARY_FILES = _build_schema(file_name=TEXT, content=BYTES)
JSON_BATCHES = _build_schema(batch_id=LONG, payload=TEXT)


def header(column: str) -> str:
    """Return a column's CSV and JSON name, e.g. ``StartDateUTC`` for ``start_date_utc``."""
    if column in HOUR_COLUMNS:
        return str(HOUR_COLUMNS.index(column))
    if column == "label":
        return column
    words = column.split("_")
    return "".join(
        word.upper() if word in ("utc", "et") else word.capitalize() for word in words
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])
