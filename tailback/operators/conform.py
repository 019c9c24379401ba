"""Convert columns between warehouse types and their string representations in files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat
from pyspark.sql.types import StructType

from tailback.functions.fields import FieldParser, strict_cast_sql, strip_offset_sql
from tailback.functions.times import format_utc_offset, format_wall_clock
from tailback.operators.scoring import ENDPOINTS
from tailback.schemas import TEXT, TEXT_LIMITS, TIME, WIDE


def conform_schema(
    df: DataFrame,
    schema: StructType = WIDE,
    max_lengths: Mapping[str, int] = TEXT_LIMITS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select and cast the columns in ``schema``, truncating strings to ``max_lengths``.

    Columns in ``keep`` are passed through and come first. Strings that cannot be parsed as the
    target type become null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    fields_to_parse = [
        f for f in schema if source_types[f.name] == TEXT and f.dataType != TEXT
    ]
    parser = FieldParser({f.name: (f"`{f.name}`", f.dataType) for f in fields_to_parse})
    columns = []
    for field in schema:
        expr = f"`{field.name}`"
        if field in fields_to_parse:
            expr = parser.value_sql(field.name)
        elif source_types[field.name] != field.dataType:
            expr = f"cast({expr} AS {field.dataType.simpleString()})"
        if field.name in max_lengths:
            expr = f"left({expr}, {max_lengths[field.name]})"
        columns.append(f"{expr} AS `{field.name}`")
    return df.withColumns(parser.arrays()).selectExpr(*keep, *columns)


def format_utc_times(df: DataFrame) -> DataFrame:
    """Write the two UTC times like ``2024-01-10 13:05:00``."""
    names = [f"{endpoint}_date_utc" for endpoint in ENDPOINTS]
    return df.withColumns({name: format_wall_clock(col(name)) for name in names})


def format_local_times(df: DataFrame) -> DataFrame:
    """Write the two local times like ``2024-01-10 08:05:00-05:00``.

    The offset comes from the UTC times, so apply this before :func:`format_utc_times`.
    """
    formatted = {}
    for endpoint in ENDPOINTS:
        utc = col(f"{endpoint}_date_utc")
        local = col(f"{endpoint}_date_et")
        formatted[f"{endpoint}_date_et"] = concat(
            format_wall_clock(local), format_utc_offset(utc, local)
        )
    return df.withColumns(formatted)


def strip_offset(df: DataFrame) -> DataFrame:
    """Parse the local start and end strings as wall-clock timestamps, dropping the UTC offset."""
    names = [f"{endpoint}_date_et" for endpoint in ENDPOINTS]
    return df.withColumns(
        {name: F.expr(strict_cast_sql(strip_offset_sql(name), TIME)) for name in names}
    )
