"""Strict conversion of text fields to typed values.

A plain cast would accept ``NaN``, ``1d``, padded digits or a partial timestamp, so the text must
match its type's regex first. The builders return SQL strings: they are applied to dozens of
columns at once, and one ``selectExpr`` is much faster to build than as many ``Column`` trees.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from tailback.functions.times import DAY_PATTERN, WALL_CLOCK_PATTERN
from tailback.schemas import DATE, DOUBLE, INT, LONG, TIME

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

_OFFSET_LENGTH = len("-05:00")
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_PATTERNS_BY_TYPE = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    DOUBLE: rf"^{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?\z",
    DATE: DAY_PATTERN,
    TIME: WALL_CLOCK_PATTERN,
}


def strict_cast_sql(text_sql: str, data_type: DataType) -> str:
    """Return SQL that casts ``text_sql`` to ``data_type``, yielding null for malformed input."""
    validated_sql = (
        f"if({text_sql} RLIKE r'{_PATTERNS_BY_TYPE[data_type]}', {text_sql}, NULL)"
    )
    return f"try_cast({validated_sql} AS {data_type.simpleString()})"


def strip_offset_sql(text_sql: str) -> str:
    """Return SQL that strips the trailing UTC offset from a local timestamp string."""
    return f"left({text_sql}, length({text_sql}) - {_OFFSET_LENGTH})"


class FieldParser:
    """Parses named fields, each given as a SQL expression and a type; doubles must be finite.

    Fields of the same type are cast in a loop over an array. One expression per field would make
    Spark generate a method too large for the JVM to JIT-compile, which runs several times slower.
    """

    def __init__(self, fields: Mapping[str, tuple[str, DataType]]) -> None:
        self._texts: dict[DataType, list[str]] = defaultdict(list)
        self._values = {}
        for name, (text_sql, data_type) in fields.items():
            self._values[name] = (
                f"get({_array_name(data_type)}, {len(self._texts[data_type])})"
            )
            self._texts[data_type].append(text_sql)

    def arrays(self) -> dict[str, Column]:
        """Return the per-type arrays of parsed values that the other methods' SQL references."""
        arrays = {}
        for data_type, text_exprs in self._texts.items():
            cast_sql = strict_cast_sql("x", data_type)
            if data_type == DOUBLE:
                # Fast path: a queue spans few of its 24 hourly columns, so most doubles are zero.
                cast_sql = f"if(x = '0.0', 0d, {cast_sql})"
            array_sql = f"transform(array({', '.join(text_exprs)}), x -> {cast_sql})"
            if data_type == DOUBLE:
                array_sql = (
                    f"transform({array_sql}, x -> if(abs(x) < double('inf'), x, NULL))"
                )
            arrays[_array_name(data_type)] = expr(array_sql)
        return arrays

    def value_sql(self, name: str) -> str:
        """Return SQL for a field's parsed value, which is null if parsing fails."""
        return self._values[name]

    def any_unfit_sql(self) -> str:
        """Return a SQL predicate that is true if any non-null field failed to parse."""
        failure_predicates = [
            f"""exists(zip_with(array({", ".join(text_exprs)}), {_array_name(data_type)},
                                (text, value) -> text IS NOT NULL AND value IS NULL), x -> x)"""
            for data_type, text_exprs in self._texts.items()
        ]
        return " OR ".join(failure_predicates) or "false"


def _array_name(data_type: DataType) -> str:
    return f"_{data_type.simpleString()}_values"
