"""Exact maximum inner product search using vector-approximation files (VA-files).

Based on Weber, Schek and Blott (1998). Each block of vectors has a file of exact values and a
compact approximation that stores each component's quantization cell in a few bits. A search scans
the cells to bound every score, then reads exact vectors by descending upper bound until the top k
are final. With the negated score as the distance, a score's upper bound is the distance's lower
bound.

Each task searches a tile: one group of queries against a stripe of many blocks. The running top k
carries over between blocks, so nearly every row of later blocks is pruned by its bounds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tailback.llm.rows import deduplicate_by_key
from tailback.session import get_parallelism
from tailback.storage.filesystem import Folder, escape_glob
from tailback.storage.task_files import TaskFiles

CELL_BITS = 6
VALUES_PER_BLOCK = 1 << 20

_MAX_ROWS_PER_BLOCK = 16_384
_MAX_BLOCKS_PER_STRIPE = 256
_TILES_PER_SLOT = 4
_QUERIES_PER_TILE = 512
_QUERIES_PER_SCAN = 32
_ROWS_PER_PAGE = 64
_ROUNDING_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)
_BLOCK_SCHEMA = "block bigint, rows bigint, dimensions bigint, bits bigint"
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_embedding(embedding: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    all_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def build_vector_index(
    vectors: DataFrame,
    folder: str,
    bits: int = CELL_BITS,
    values_per_block: int = VALUES_PER_BLOCK,
) -> None:
    """Index each ``vec_id`` and its integer ``vector`` in a new folder on shared storage.

    Vectors that are null or contain a null are dropped, and shorter ones are zero-padded. Null and
    duplicate ids are handled by :func:`~tailback.llm.rows.deduplicate_by_key`; other columns are
    ignored. Rows are hash-partitioned into blocks by id, so identical vectors do not cause skew.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number takes 1 to 8 bits")
    index_path = Folder(vectors.sparkSession, folder).path
    vectors = _clean_vectors(vectors)
    num_vectors, max_length = vectors.agg(count("*"), F.max(size("vector"))).first()
    dimensions = max_length or 1
    rows_per_block = min(max(values_per_block // dimensions, 1), _MAX_ROWS_PER_BLOCK)

    def write_block(key: tuple, block: pa.Table) -> pa.Table:
        block_id = key[0].as_py()
        block = block.sort_by("vec_id")
        files = TaskFiles()
        ids = block["vec_id"].to_numpy()
        matrix = _to_matrix(block["vector"], dimensions)
        files.write(f"{index_path}/vectors/{block_id}", matrix.astype("<i8").tobytes())
        files.write(
            f"{index_path}/approximations/{block_id}", _build_va_file(ids, matrix, bits)
        )
        metadata = {
            "block": block_id,
            "rows": len(ids),
            "dimensions": dimensions,
            "bits": bits,
        }
        return pa.Table.from_pylist([metadata])

    blocks = vectors.withColumn(
        "block", _hash_partition_id(math.ceil(num_vectors / rows_per_block))
    ).groupBy("block")
    blocks.applyInArrow(write_block, _BLOCK_SCHEMA).write.parquet(
        f"{index_path}/blocks"
    )


def search_vector_index(
    queries: DataFrame, folder: str, k: int, exclude_own_id: bool = False
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries have the same schema as indexed rows and are cleaned the same way. Ties go to the
    smaller ``vec_id``. With fewer than ``k`` candidates all are returned; a query with none
    produces no rows. Scores are clamped to the int64 range. Tasks read the index directly from
    storage, so nothing is broadcast, and only queries and their top ``k`` per stripe are shuffled.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    index_path = Folder(spark, folder).path
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(
        escape_glob(f"{index_path}/blocks")
    )
    queries = _clean_vectors(queries)
    num_groups = max(math.ceil(queries.count() / _QUERIES_PER_TILE), 1)
    num_blocks = max(blocks.count(), 1)
    stripes_for_parallelism = min(
        _TILES_PER_SLOT * get_parallelism(spark) / num_groups, num_blocks
    )
    num_stripes = math.ceil(
        max(stripes_for_parallelism, num_blocks / _MAX_BLOCKS_PER_STRIPE)
    )

    def search_tile(query_group: pa.Table, stripe: pa.Table) -> pa.Table:
        if not len(query_group) or not len(stripe):
            return _MATCH_SCHEMA.empty_table()
        stripe_blocks = stripe["blocks"][0].as_py()
        query_ids = query_group["vec_id"].to_pylist()
        searches = [
            _TopKSearch(query, k, query_id if exclude_own_id else None)
            for query_id, query in zip(
                query_ids,
                _to_matrix(query_group["vector"], stripe_blocks[0]["dimensions"]),
            )
        ]
        for block in stripe_blocks:
            _search_block(searches, index_path, **block)
        matches = [
            (np.full(len(s.ids), q), s.ids, s.scores)
            for q, s in zip(query_ids, searches)
        ]
        return pa.table(
            [np.concatenate(column) for column in zip(*matches)], schema=_MATCH_SCHEMA
        )

    def replicate_to_tiles(
        rows: DataFrame, replica_col: str, num_replicas: int
    ) -> GroupedData:
        replicated = rows.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.repartition(
            get_parallelism(spark), "group", "stripe"
        ).groupBy("group", "stripe")

    stripes = blocks.groupBy(expr(f"int(block % {num_stripes}) AS stripe")).agg(
        collect_list(struct(*blocks.columns)).alias("blocks")
    )
    rank_window = "PARTITION BY query_id ORDER BY score DESC, vec_id"
    return (
        replicate_to_tiles(
            queries.withColumn("group", _hash_partition_id(num_groups)),
            "stripe",
            num_stripes,
        )
        .cogroup(replicate_to_tiles(stripes, "group", num_groups))
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
        .selectExpr(
            "query_id", f"row_number() OVER ({rank_window}) AS rank", "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


@dataclass(frozen=True)
class _Cells:
    """A block's ids in ascending order, and the lower and upper bound of each component's cell."""

    ids: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def unpack(cls, data: bytes, rows: int, dimensions: int, bits: int) -> "_Cells":
        header = np.frombuffer(data, "<i8", rows + (2 << bits) * dimensions)
        ids = header[:rows]
        cell_bounds = header[rows:].reshape(2, -1, dimensions).astype(float)
        packed_planes = np.frombuffer(data, np.uint8, offset=header.nbytes).reshape(
            bits, -1
        )
        bit_planes = np.unpackbits(packed_planes, axis=1, count=rows * dimensions)
        cells = sum(plane << bit for bit, plane in enumerate(bit_planes)).reshape(
            -1, dimensions
        )
        return cls(
            ids, *(np.take_along_axis(bounds, cells, axis=0) for bounds in cell_bounds)
        )

    def scan(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each row's lower and upper score bounds per query, allowing for rounding error."""
        centre = (self.low + self.high) / 2
        radius = (self.high - centre) + _ROUNDING_TOLERANCE * np.maximum(
            -self.low, self.high
        )
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            batch = queries[start : start + _QUERIES_PER_SCAN].astype(float)
            approx_scores = batch @ centre.T
            max_errors = np.abs(batch) @ radius.T
            for score, error in zip(approx_scores, max_errors):
                lower_bounds = score - error
                upper_bounds = np.floor(score + error)
                yield np.minimum(lower_bounds, _INT64_INFO.max), np.maximum(
                    upper_bounds, _INT64_INFO.min
                )


class _VectorFile:
    """Reader for a block's exact vectors that loads and caches each page on first access."""

    def __init__(self, stream: pa.NativeFile, rows: int, dimensions: int) -> None:
        self._stream = stream
        self._values = np.empty((rows, dimensions), "<i8")
        self._fetched = np.zeros(math.ceil(rows / _ROWS_PER_PAGE), bool)

    def rows(self, rows: np.ndarray) -> np.ndarray:
        pages = rows // _ROWS_PER_PAGE
        for page in set(pages[~self._fetched[pages]].tolist()):
            first_row = page * _ROWS_PER_PAGE
            page_buffer = self._values[first_row : first_row + _ROWS_PER_PAGE]
            content = self._stream.read_at(
                page_buffer.nbytes, first_row * page_buffer[0].nbytes
            )
            page_buffer[:] = np.frombuffer(content, "<i8").reshape(page_buffer.shape)
            self._fetched[page] = True
        return self._values[rows]


class _TopKSearch:
    """Running top-k ``ids`` and ``scores`` for one query, in rank order."""

    def __init__(self, query: np.ndarray, k: int, excluded_id: int | None) -> None:
        self.query = query
        self._k = k
        self._excluded_id = excluded_id
        self.ids = self.scores = np.empty(0, np.int64)

    def refine(
        self,
        vector_file: _VectorFile,
        ids: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> None:
        """Score candidates in batches of ``k`` until none of the rest can enter the top k."""
        candidates = self._in_bound_order(ids, lower_bounds, upper_bounds)
        k = self._k
        for start in range(0, len(candidates), k):
            batch = candidates[start : start + k]
            if self._to_beat() > (float(upper_bounds[batch[0]]), -int(ids[batch[0]])):
                return
            merged_ids = np.concatenate([self.ids, ids[batch]])
            scores = np.concatenate(
                [self.scores, _inner_products(vector_file.rows(batch), self.query)]
            )
            top_k = np.lexsort([merged_ids, ~scores])[:k]
            self.ids, self.scores = merged_ids[top_k], scores[top_k]

    def _in_bound_order(
        self, ids: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the rows that could enter the top k, by descending upper bound and then by id."""
        rows = np.flatnonzero(upper_bounds >= float(self._to_beat()[0]))
        if self._excluded_id is not None:
            rows = rows[ids[rows] != self._excluded_id]
        if len(rows) > self._k:
            rows = rows[
                upper_bounds[rows]
                >= np.partition(lower_bounds[rows], -self._k)[-self._k]
            ]
        return rows[np.argsort(-upper_bounds[rows], kind="stable")]

    def _to_beat(self) -> tuple[float, int]:
        """Return the pruning threshold: the k-th result's score and negated id."""
        if len(self.ids) < self._k:
            return -math.inf, 0
        return int(self.scores[-1]), -int(self.ids[-1])


def _search_block(
    searches: list[_TopKSearch],
    folder: str,
    block: int,
    rows: int,
    dimensions: int,
    bits: int,
) -> None:
    files = TaskFiles()
    cells = _Cells.unpack(
        files.read(f"{folder}/approximations/{block}"), rows, dimensions, bits
    )
    with files.open(f"{folder}/vectors/{block}") as stream:
        vector_file = _VectorFile(stream, rows, dimensions)
        for search, bounds in zip(
            searches, cells.scan(np.stack([s.query for s in searches]))
        ):
            search.refine(vector_file, cells.ids, *bounds)


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        np.abs(vectors, dtype=float) @ np.abs(query, dtype=float)
    ).max() < _INT64_INFO.max / 2:
        return vectors @ query
    exact_scores = vectors.astype(object) @ query.astype(object)
    return exact_scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _build_va_file(ids: np.ndarray, vectors: np.ndarray, bits: int) -> bytes:
    """Serialize ids, equal-frequency cell bounds per dimension, and cell indices as bit planes."""
    sorted_values = np.sort(vectors, axis=0)
    edges = np.linspace(0, len(vectors), (1 << bits) + 1).astype(int)
    low = sorted_values[edges[:-1]]
    high = sorted_values[np.maximum(edges[1:] - 1, edges[:-1])]
    cells = np.stack(
        [bounds.searchsorted(values) for bounds, values in zip(high.T, vectors.T)],
        axis=1,
    )
    packed_planes = [np.packbits(cells >> bit & 1) for bit in range(bits)]
    header = np.concatenate([ids, low, high], axis=None)
    return header.astype("<i8").tobytes() + np.stack(packed_planes).tobytes()


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return deduplicate_by_key(typed, "vec_id", "vector").where(
        "forall(vector, x -> x IS NOT NULL)"
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(num_partitions, 1))).cast("int")
