"""Readers for externally delivered files: occurrence archives, plain extracts and label files."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tailback.schemas import LABELLED_RECORD, RECORD, select_fields
from tailback.sources.csv_scan import CsvScan, scan_by_name, scan_exact

ARCHIVE_SUFFIX = ".zip"
EXTRACT_SUFFIX = ".csv"
OCCURRENCE_MEMBER = "BottleneckOccurrences.csv"
REQUIRED_LABEL_COLUMNS = ("id", "label")

OnError = Literal["fail", "skip"]


def read_occurrences(files_df: DataFrame, on_error: OnError = "fail") -> CsvScan:
    """Read plain CSV extracts with the 15 occurrence headers, leaving timestamps as strings."""
    return scan_exact(files_df, RECORD, strict=_is_strict(on_error))


def read_zipped_occurrences(
    files_df: DataFrame, on_error: OnError = "fail", member: str = OCCURRENCE_MEMBER
) -> CsvScan:
    """Read the occurrence CSV from each ZIP archive.

    An archive that is corrupt, lacks the member or has a wrong header raises an error naming the
    file. With ``on_error="skip"``, it is only reported in the scan's file statuses.
    """
    return scan_exact(files_df, RECORD, member, _is_strict(on_error))


def read_labels(
    files_df: DataFrame, columns: Sequence[str] = LABELLED_RECORD.names
) -> CsvScan:
    """Read label files into one table, regardless of each file's columns and column order."""
    width_with_index = len(LABELLED_RECORD) + 1
    return scan_by_name(
        files_df,
        select_fields(LABELLED_RECORD, *columns),
        REQUIRED_LABEL_COLUMNS,
        width_with_index,
    )


def with_source_name(df: DataFrame) -> DataFrame:
    """Add ``source_name``: the archive's ``file_name`` without its suffix."""
    stem = expr(f"left(file_name, length(file_name) - {len(ARCHIVE_SUFFIX)})")
    return df.withColumn("source_name", stem)


def _is_strict(on_error: str) -> bool:
    if on_error not in ("fail", "skip"):
        raise ValueError(f"on_error must be 'fail' or 'skip', not {on_error!r}")
    return on_error == "fail"
