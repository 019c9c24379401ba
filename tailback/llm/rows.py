"""Shared corpus helpers: key deduplication, size-checked broadcasts and Python row mapping."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailback.storage.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024

_UNPACK_BATCH_ROWS = 256
_BATCH_BYTES = 4 * 1024 * 1024
_BYTES_PER_VALUE = 48


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per ``key``, keeping the row with the maximum ``content``.

    Rows with a null key are dropped. Content is much larger than keys, so the size of the duplicate
    keys is estimated first: if they fit in a broadcast, only rows with those keys are shuffled.
    """
    valid = rows.where(col(key).isNotNull())
    duplicate_keys = valid.groupBy(key).count().where("count > 1").select(key)
    size = duplicate_keys.agg(F.sum(_estimate_key_bytes(key))).first()[0]
    if not size:
        return valid
    if size > BROADCAST_BYTES:
        return _max_row_per_key(valid, key, content)
    keys = broadcast(materialize(duplicate_keys))
    unique, duplicates = (
        valid.join(keys, valid[key] == keys[key], how) for how in ("anti", "semi")
    )
    return unique.union(_max_row_per_key(duplicates, key, content))


def to_text_bytes(documents: DataFrame) -> DataFrame:
    """Return a bigint ``doc_id`` and UTF-8 ``content`` per distinct id; null text becomes empty."""
    return deduplicate_by_key(documents.select("doc_id", "text")).selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS content"
    )


def with_join_hint(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Hint a broadcast join if a materialized DataFrame is small, otherwise a sort-merge join.

    The size is the sum of ``row_bytes``. Spark's own estimate uses the compressed file size, which
    can be either too high or too low.
    """
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return df.hint("broadcast" if size <= BROADCAST_BYTES else "merge")


def distinct_doc_ids(rows: DataFrame) -> DataFrame:
    """Materialize the distinct ``doc_id`` values and apply :func:`with_join_hint`."""
    return with_join_hint(
        materialize(rows.select("doc_id").distinct()), _estimate_key_bytes("doc_id")
    )


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows through a generator, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in chunk_by_size(
            transform(_unpack_batches(batches)), _size, _BATCH_BYTES
        ):
            columns = zip(zip(*results), arrow_schema.types)
            yield pa.record_batch(
                [pa.array(*column) for column in columns], schema=arrow_schema
            )

    return rows.mapInArrow(map_partition, schema)


def chunk_by_size(
    items: Iterable, size_of: Callable[..., int], size: int
) -> Iterator[list]:
    """Group consecutive items into lists, yielding each once its total size reaches ``size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_of(item)
        if chunk_size >= size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _max_row_per_key(rows: DataFrame, key: str, content: str) -> DataFrame:
    keyed = rows.select(col(key).alias("key"), struct("*").alias("row"))
    sort_key = struct(col("row")[content], col("row").cast("string"))
    return (
        keyed.groupBy("key").agg(max_by("row", sort_key).alias("row")).select("row.*")
    )


def _estimate_key_bytes(key: str) -> Column:
    return octet_length(col(key).cast("string")) + 16


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _UNPACK_BATCH_ROWS):
            batch_slice = batch.slice(start, _UNPACK_BATCH_ROWS)
            yield from zip(*[column.to_pylist() for column in batch_slice.columns])


def _size(value: object) -> int:
    """Estimate the size of a value or row in bytes."""
    if isinstance(value, (tuple, list)):
        return sum(map(_size, value))
    if isinstance(value, (str, bytes)):
        return _BYTES_PER_VALUE + len(value)
    return _BYTES_PER_VALUE + getattr(value, "nbytes", 0)
