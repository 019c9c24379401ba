"""Add expensive derived columns without evaluating them repeatedly."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, struct


def with_computed(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each once regardless of downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, and joins add their own null checks. This multiplies the cost of expressions such
    as parsing. A generator blocks predicate pushdown on the columns it produces, while filters on
    other columns are still pushed down to the scan.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    passthrough_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.withColumn("_computed", explode(array(values))).selectExpr(
        *passthrough_columns, "_computed.*"
    )
