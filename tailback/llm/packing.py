"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Implements best-fit decreasing bin packing with a segment tree over the remaining capacities
(Ding et al., 2024, "Fewer Truncations Improve Language Modeling").
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from tailback.llm.rows import map_rows, to_text_bytes
from tailback.llm.tokenizer import ByteTokenizer
from tailback.storage.scratch import materialize_with_metrics

CAPACITY = 2048
PIECES_PER_SHARD = 100_000

_PLACEMENT_SCHEMA = "doc_id bigint, piece int, shard bigint, bin bigint, offset bigint"


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: ByteTokenizer,
    end_id: int,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32 token ids). Only a document's first piece can be shorter than ``capacity``. A null or
    empty text yields one piece containing just ``end_id``. Null and duplicate ids are handled by
    :func:`~tailback.llm.rows.deduplicate_by_key`. Only ``doc_id`` and ``text`` are read.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    end_id_bytes = end_id.to_bytes(4, "little")

    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, content in rows:
            token_ids = tokenizer.encode(content.decode(errors="replace"))
            token_bytes = token_ids.astype("<u4", copy=False).tobytes() + end_id_bytes
            end_offsets = range(
                len(token_ids) % capacity + 1, len(token_ids) + 2, capacity
            )
            for piece, end in enumerate(end_offsets):
                start = max(end - capacity, 0)
                yield doc_id, piece, start, end - start, token_bytes[
                    4 * start : 4 * end
                ]

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_rows(to_text_bytes(documents), split_documents, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing those columns if present.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``, so shards have similar
    length distributions even if the corpus is skewed. One task packs each shard using only the
    lengths. Sharding wastes about one sequence per shard. Ties in length are broken by ``doc_id``
    and ``piece``, so task retries are deterministic. Empty input produces empty output.
    """
    pieces, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset"), n=count("*"), longest=F.max("length")
    )
    if (metrics["longest"] or 0) > capacity:
        raise ValueError(
            f"A piece of {metrics['longest']} tokens does not fit in {capacity}"
        )
    num_shards = max(1, math.ceil(metrics["n"] / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        bins, offsets = np.array(
            list(pack_best_fit(shard["length"].to_pylist(), capacity))
        ).T
        with_bins = shard.drop_columns("length").append_column("bin", pa.array(bins))
        return with_bins.append_column("offset", pa.array(offsets))

    placements = (
        pieces.select("doc_id", "piece", "length")
        .withColumn("shard", pmod(xxhash64("doc_id", "piece"), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
        .selectExpr(
            "doc_id", "piece", f"bin * {num_shards} + shard AS sequence_id", "offset"
        )
    )
    return pieces.join(placements, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    return (
        packed.groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length to the fullest bin that can hold it, yielding (bin id, offset)."""
    open_bins, num_bins = _OpenBins(capacity), 0
    for length in lengths:
        remaining = open_bins.tightest(length)
        if remaining:
            bin_id = open_bins.take(remaining)
        else:
            bin_id = num_bins
            remaining = capacity
            num_bins = num_bins + 1
        yield bin_id, capacity - remaining
        if remaining > length:
            open_bins.put(remaining - length, bin_id)


class _OpenBins:
    """Open bins indexed by remaining capacity, backed by a range-maximum segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``, or 0 if no bin fits."""
        if self._largest[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def put(self, remaining: int, bin_id: int) -> None:
        self._bins[remaining].append(bin_id)
        self._update(remaining)

    def take(self, remaining: int) -> int:
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return bin_id

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        largest = remaining if self._bins[remaining] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            node, largest = node // 2, max(largest, self._largest[node ^ 1])
