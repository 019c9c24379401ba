"""Read plain or zipped CSV files, with a validation result for every file and record.

By default, Spark's CSV source fails the whole scan on one wrong header, reads multiple files by
position even if their columns differ, and accepts ``NaN`` as a number. It is therefore only used
for tokenizing. Each file's header is validated separately and the result joined to its records.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    lit,
    min_by,
    when,
)
from pyspark.sql.types import DataType, StructType

from tailback.functions.fields import FieldParser
from tailback.operators.computed import with_computed
from tailback.operators.joins import skew_join
from tailback.schemas import TEXT, header
from tailback.session import batched_listing, batched_reading
from tailback.sources.files import percent_decode, resolve_readable_paths
from tailback.storage.filesystem import escape_glob
from tailback.storage.scratch import materialize

# A fixed line separator preserves CRLF inside quoted fields and allows mixed line endings.
# The parser preallocates ``maxColumns`` fields for every file; a wider record fails the scan.
# It also allocates a new input buffer per file, which defaults to a million characters.
_CSV_OPTIONS = {
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "maxColumns": 50_000,
    "inputBufferSize": 65_536,
    "columnNameOfCorruptRecord": "raw",
}
_PARSE_SPLIT_BYTES = 2 * 1024 * 1024
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f',("{_QUOTED_CONTENT_PATTERN}"?|[^,]*+)'


@dataclass(frozen=True)
class CsvScan:
    """The result of a CSV scan: one row per file plus one row per record."""

    lines: DataFrame
    columns: list[str]

    def materialized(self) -> "CsvScan":
        """Materialize the scan so that using several of the views below reads the files once."""
        return CsvScan(materialize(self.lines), self.columns)

    def rows(self, *extra_columns: str) -> DataFrame:
        """Return the valid, typed records, preceded by ``file_name`` and any ``extra_columns``."""
        return self.lines.where("NOT malformed").selectExpr(
            "file_name", *extra_columns, *self.columns
        )

    def malformed(self) -> DataFrame:
        """Return the malformed records with their position in the file and their raw fields."""
        return self.lines.where("malformed").select("file_name", "record_no", "fields")

    def files(self, *aggregates: Column) -> DataFrame:
        """Return ``status``, ``good_rows``, ``bad_rows`` and any extra ``aggregates`` per file.

        The status is ``not_zip``, ``no_member``, ``bad_header``, ``missing_columns`` or ``ok``.
        """
        return self.lines.groupBy("file_name").agg(
            F.expr("coalesce(max(problem), 'ok') AS status"),
            F.expr("count_if(NOT malformed) AS good_rows"),
            F.expr("count_if(malformed) AS bad_rows"),
            *aggregates,
        )


def scan_exact(
    files_df: DataFrame,
    schema: StructType,
    member: str | None = None,
    strict: bool = False,
    checks: Mapping[str, tuple[str, DataType]] | None = None,
) -> CsvScan:
    """Read files, or a ``member`` of each archive, whose headers must match the schema exactly.

    A record is malformed if it has the wrong field count or a non-empty field that cannot be parsed
    as its type. ``checks`` defines named expressions over the text columns that must also parse. An
    unusable file yields no records or, if ``strict``, raises an error naming the file.
    """
    expected_headers = lit([header(name) for name in schema.names])
    headers_df, records_df = _tokenize_files(files_df, member, usual_width=len(schema))
    header_error = when(~col("headers").eqNullSafe(expected_headers), "bad_header")
    headers_df = headers_df.withColumn("problem", coalesce("problem", header_error))
    if strict and (invalid_file := headers_df.where("problem IS NOT NULL").first()):
        raise ValueError(
            f"Cannot read {invalid_file.file_name}: {invalid_file.problem}"
        )

    lines_df = _build_scan_lines(
        headers_df, records_df, col("fields"), read=col("problem").isNull()
    )
    lines_df, parser = _with_text_columns(lines_df, schema, checks or {})
    malformed = f"array_size(fields) != {len(schema)} OR {parser.any_unfit_sql()}"
    return _build_scan(lines_df, parser, schema, malformed)


def scan_by_name(
    files_df: DataFrame,
    schema: StructType,
    required_columns: Iterable[str] = (),
    usual_width: int | None = None,
) -> CsvScan:
    """Read files whose columns differ in order and number, resolving columns by header name.

    No record is marked malformed: missing or unparseable fields become null. A file missing any of
    the ``required_columns`` is still read and gets the status ``missing_columns``. Records may have
    any field count, but those with ``usual_width`` fields are parsed fastest.
    """
    headers_df, records_df = _tokenize_files(files_df, None, usual_width or len(schema))
    positions = array(
        *[array_position("headers", header(name)) for name in schema.names]
    )
    missing_headers = array_except(
        array(*[lit(header(name)) for name in required_columns]), "headers"
    )
    has_required = array_size(missing_headers).eqNullSafe(0)
    headers_df = headers_df.withColumns(
        {"problem": when(~has_required, "missing_columns"), "places": positions}
    )
    fields = F.expr("transform(places, place -> get(fields, int(place) - 1))")
    lines_df, parser = _with_text_columns(
        _build_scan_lines(headers_df, records_df, fields, read=lit(True)), schema, {}
    )
    return _build_scan(lines_df, parser, schema, malformed="false")


def _tokenize_files(
    files_df: DataFrame, member: str | None, usual_width: int
) -> tuple[DataFrame, DataFrame]:
    """Return each file's ``headers``, and each record's ``fields`` and scan position (``place``).

    Multiline CSV is not splittable, so each file is tokenized by a single task. The fields are then
    materialized so that the more expensive type conversion is distributed across all tasks.
    """
    spark = files_df.sparkSession
    resolved_files = resolve_readable_paths(files_df, member)
    field_names = [f"field{index}" for index in range(usual_width)]
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in [*field_names, "raw"])
    )
    with batched_listing(spark):
        paths = [
            escape_glob(path)
            for path in resolved_files["path"].drop_null().unique().to_pylist()
        ]
        raw_df = reader.load(paths, "csv", **_CSV_OPTIONS)

    def strip_trailing_cr(expr: str) -> str:
        return rf"if(endswith({expr}, '\r'), left({expr}, length({expr}) - 1), {expr})"

    # Spark returns records with a different field count as raw text in the corrupt record column.
    raw_fields_sql = (
        f"regexp_extract_all(',' || {strip_trailing_cr('raw')}, '{_FIELD_PATTERN}', 1)"
    )
    quoted_content_sql = f"""regexp_extract(x, '"({_QUOTED_CONTENT_PATTERN})')"""
    unquoted_sql = (
        f"""if(startswith(x, '"'), replace({quoted_content_sql}, '""', '"'), x)"""
    )
    parsed_fields_sql = (
        f"array({', '.join([*field_names[:-1], strip_trailing_cr(field_names[-1])])})"
    )
    records_df = (
        raw_df.withColumn("path", percent_decode(col("_metadata.file_path")))
        .withColumn("raw", F.expr(r"trim(LEADING '\n' FROM raw)"))
        .where(r"raw IS NULL OR raw NOT IN ('', '\r')")
        .selectExpr(
            "path",
            "monotonically_increasing_id() AS place",
            f"if(raw IS NULL, {parsed_fields_sql}, transform({raw_fields_sql}, x -> {unquoted_sql})) AS fields",
        )
    )
    with batched_reading(spark):
        records_df = materialize(records_df, _PARSE_SPLIT_BYTES)
    headers_df = records_df.groupBy("path").agg(
        F.min("place").alias("first"), min_by("fields", "place").alias("headers")
    )
    return (
        spark.createDataFrame(resolved_files).join(headers_df, "path", "left"),
        records_df,
    )


def _build_scan_lines(
    headers_df: DataFrame, records_df: DataFrame, fields: Column, read: Column
) -> DataFrame:
    """Return one row per file, plus one per data record in files matching the ``read`` filter."""
    numbered_df = skew_join(records_df, headers_df.where(read), ["path"]).select(
        "file_name", F.expr("place - first AS record_no"), fields.alias("fields")
    )
    file_status_df = headers_df.select("file_name", "problem")
    return file_status_df.unionByName(
        numbered_df.where("record_no > 0"), allowMissingColumns=True
    )


def _with_text_columns(
    lines_df: DataFrame, schema: StructType, checks: Mapping[str, tuple[str, DataType]]
) -> tuple[DataFrame, FieldParser]:
    """Add the text columns and build a parser for the remaining fields and ``checks``."""
    fields = {
        f.name: (f"get(fields, {index})", f.dataType) for index, f in enumerate(schema)
    }
    text_exprs = [
        f"{expr} AS {name}"
        for name, (expr, data_type) in fields.items()
        if data_type == TEXT
    ]
    non_text_fields = {
        name: field for name, field in fields.items() if field[1] != TEXT
    }
    normalized_df = lines_df.withColumn(
        "fields", F.expr("transform(fields, x -> if(x = '', NULL, x))")
    )
    return normalized_df.selectExpr("*", *text_exprs), FieldParser(
        {**non_text_fields, **checks}
    )


def _build_scan(
    lines_df: DataFrame, parser: FieldParser, schema: StructType, malformed: str
) -> CsvScan:
    value_exprs = [
        (
            field.name
            if field.dataType == TEXT
            else f"{parser.value_sql(field.name)} AS {field.name}"
        )
        for field in schema
    ]
    validation_columns = {
        "malformed": F.expr(f"if(record_no IS NULL, NULL, {malformed})")
    }
    typed_df = with_computed(
        lines_df.withColumns(parser.arrays()), validation_columns
    ).selectExpr(
        "file_name",
        "problem",
        "record_no",
        "malformed",
        "if(malformed, fields, NULL) AS fields",
        *value_exprs,
    )
    return CsvScan(typed_df, schema.names)
