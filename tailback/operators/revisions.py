"""Deduplication of occurrences that were delivered or loaded more than once.

The row to keep is the maximum of a struct of its values. Unlike a ranking window, this supports
map-side aggregation, so a hot id cannot skew a single task, and ties break deterministically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    expr,
    max_by,
    monotonically_increasing_id,
    struct,
)

from tailback.functions.times import epoch_micros
from tailback.operators.joins import prefilter_by_keys
from tailback.schemas import OCCURRENCES, WIDE
from tailback.storage.scratch import materialize, materialize_with_metrics


def latest_delivery_agg() -> Column:
    """Aggregate to the latest raw row by ``landed_at``; other columns break ties, nulls lowest."""
    return expr(f"max({_row_struct_sql(OCCURRENCES.names, 'landed_at')})")


def get_latest_occurrences(
    occurrences: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently delivered row for each id, dropping rows with a null id.

    If ``columns`` (raw or derived from raw columns) is given, the result is materialized and has
    only those columns, ``id`` and a unique ``serial``. The same row is selected, but its other
    columns are shuffled only when needed to break a tie.
    """
    df = occurrences.where("id IS NOT NULL")
    if not columns:
        return (
            df.groupBy("id")
            .agg(latest_delivery_agg().alias("row"))
            .select("id", "row.*")
        )

    payload = struct(*columns)
    latest_df, metrics = materialize_with_metrics(
        _latest_by_landing_order(df, payload), ties=count_if("tied")
    )
    untied_df = latest_df.where("NOT tied").drop("tied")
    if not metrics["ties"]:
        return untied_df
    tied_df = latest_df.where("tied").select("id", "serial")
    latest_payload = max_by(
        payload, expr(_row_struct_sql(OCCURRENCES.names, "landed_at"))
    )
    resolved_df = (
        prefilter_by_keys(df, tied_df, ["id"])
        .groupBy("id")
        .agg(latest_payload.alias("row"))
        .join(tied_df, "id")
    )
    return untied_df.unionByName(
        materialize(resolved_df.select("id", "serial", "row.*"))
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Keep the wide row with the latest end time per id, with the id's row count as ``copies``.

    Rows with a null id cannot be matched by key, so only exact duplicates are merged.
    """
    row_sql = _row_struct_sql(WIDE.names, "end_date_utc")
    return (
        facts.groupBy("id", expr(f"if(id IS NULL, {row_sql}, NULL)"))
        .agg(expr(f"max({row_sql}) AS row"), count("*").alias("copies"))
        .selectExpr(
            *[name if name == "id" else f"row.{name}" for name in WIDE.names], "copies"
        )
    )


def _latest_by_landing_order(df: DataFrame, payload: Column) -> DataFrame:
    """Return each id's latest ``payload`` by landing time and index; ``tied`` flags conflicts."""
    sort_keys = [epoch_micros(col("landed_at")), col("bottleneck_summary_index")]
    inverted_keys = [
        part for key in sort_keys for part in (key.isNull(), bitwise_not(key))
    ]
    max_payload = F.max(struct(*sort_keys, payload.alias("row")))["row"]
    min_payload = F.min(struct(*inverted_keys, payload.alias("row")))["row"]
    return (
        df.groupBy("id")
        .agg(max_payload.alias("row"), (max_payload != min_payload).alias("tied"))
        .select("id", monotonically_increasing_id().alias("serial"), "row.*", "tied")
    )


def _row_struct_sql(columns: list[str], order_col: str) -> str:
    tiebreak_cols = [name for name in columns if name not in ("id", order_col)]
    return f"struct({', '.join([order_col, *tiebreak_cols])})"
