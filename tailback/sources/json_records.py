"""Convert rows to and from JSON objects keyed by column header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    sha2,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from tailback.functions.times import WALL_CLOCK_FORMAT
from tailback.operators.computed import with_computed
from tailback.operators.conform import conform_schema
from tailback.schemas import TEXT, WIDE, header

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": WALL_CLOCK_FORMAT}
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def rows_to_json(df: DataFrame) -> DataFrame:
    """Serialize each row to ``record_json``, preserving column order and nulls.

    Timestamps are written with second precision.
    """
    fields = ", ".join(f"`{name}` AS `{header(name)}`" for name in df.columns)
    record_json = to_json(
        expr(f"struct({fields})"), {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS}
    )
    return df.select(record_json.alias("record_json"))


def decode_json(json_df: DataFrame, schema: StructType = WIDE) -> DataFrame:
    """Parse :func:`rows_to_json` output into the ``schema`` columns, followed by the raw JSON."""
    json_schema = StructType(
        [StructField(header(field.name), field.dataType) for field in schema]
    )
    decoded_df = json_df.withColumn(
        "record", from_json("record_json", json_schema, _TIMESTAMP_OPTIONS)
    )
    return decoded_df.selectExpr(*_header_select_exprs(schema), "record_json")


def parse_json_arrays(
    batches_df: DataFrame, column: str, schema: StructType = WIDE
) -> DataFrame:
    """Parse a JSON column into ``records``, or null unless it is exactly one array of objects.

    Values are read as strings, so a type mismatch affects only its own column. The parser stops
    after the first value and accepts a bare object, so the input is wrapped in an outer array that
    ends with a sentinel. The sentinel holds the input's own hash, which the input cannot forge, and
    is the second element only if the input is a single, complete array.
    """
    string_schema = StructType(
        [StructField(header(name), TEXT) for name in schema.names]
    )
    key = string_schema.names[0]
    sentinel = sha2(column, 256)
    wrapped_json = concat(
        lit("["), col(column), lit(f',[{{"{key}":"'), sentinel, lit('"}]]')
    )
    arrays = from_json(
        wrapped_json, ArrayType(ArrayType(string_schema)), _STRICT_OPTIONS
    )
    parsed_df = with_computed(batches_df, {"records": arrays})
    has_sentinel = expr(f"get(get(records, 1), 0).`{key}`") == sentinel
    has_only_objects = expr("forall(get(records, 0), record -> record IS NOT NULL)")
    return parsed_df.withColumn(
        "records", when(has_sentinel & has_only_objects, get("records", 0))
    )


def json_to_rows(
    batches_df: DataFrame,
    column: str,
    schema: StructType = WIDE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode a column of JSON arrays into one typed, length-limited row per object.

    ``record_no`` is the object's index in its array. Invalid arrays produce no rows.
    """
    return records_to_rows(parse_json_arrays(batches_df, column, schema), schema, keep)


def records_to_rows(
    parsed_df: DataFrame, schema: StructType = WIDE, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode :func:`parse_json_arrays` output into typed rows; see :func:`json_to_rows`."""
    exploded_df = parsed_df.selectExpr(
        *keep, "posexplode(records) AS (record_no, record)"
    )
    flattened_df = exploded_df.selectExpr(
        *keep, "record_no", *_header_select_exprs(schema)
    )
    return conform_schema(flattened_df, schema, keep=[*keep, "record_no"])


def _header_select_exprs(schema: StructType) -> list[str]:
    return [f"record.`{header(name)}` AS `{name}`" for name in schema.names]
