"""Exact substring deduplication across documents, using an incremental suffix array index.

The index uses the logarithmic method (Bentley and Saxe, 1980). Each new batch gets a suffix array,
which is scanned against every level and then becomes a level itself. Levels with the same number of
batches are merged, so both the level count and the rewrites per entry are logarithmic.
All levels are co-partitioned into shards by seed, so only the new batch is ever shuffled.
"""

import itertools
import json
import math
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, percentile_approx, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tailback.llm.rows import chunk_by_size, map_rows, to_text_bytes
from tailback.llm.suffix_array import CROWDED, OPEN, REPEATED, Spans, SuffixArrays
from tailback.operators.joins import skew_join
from tailback.session import eager_shuffle_cleanup
from tailback.storage.filesystem import Folder, NewFolder, escape_glob
from tailback.storage.scratch import frees_scratch, create_scratch_folder
from tailback.storage.task_files import TaskFiles

MATCH_BYTES = 50
NUM_BATCHES = 7
TEXT_BYTES_PER_SHARD = 8 * 1024 * 1024
LARGE_GROUP_THRESHOLD = 256

_SAMPLE_BATCH_SIZE = 128 * 1024
_SORT_BATCH_SIZE = 200_000
# Multiplier for the hot-seed threshold within a shard, which sees a seed's entries from all runs.
_LEEWAY = 64
# Shorter runs have too little redundancy to offset the compression frame header.
_MIN_COMPRESSED_RUN_LENGTH = 16
_SPANS_TYPE = "array<struct<start bigint, end bigint>>"
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "undecided": pa.binary(),
    }
)


def remove_repeated_strings(
    documents: DataFrame, match_bytes: int = MATCH_BYTES, batches: int = NUM_BATCHES
) -> DataFrame:
    """Remove every substring of ``match_bytes`` bytes that also occurs under a lower ``doc_id``.

    The corpus is added to a temporary :class:`SuffixIndex` in ``batches`` id ranges; the batch
    count does not affect the result. Substrings are compared bytewise on the input's UTF-8
    encoding, and repeats within a single document are ignored.

    The result has ``doc_id``, ``n_bytes``, ``removed`` (maximal half-open byte spans) and the
    ``kept`` bytes, which may be cut mid-character. Null texts are treated as empty, short texts are
    retained and long texts are indexed in full. Null and duplicate ids are handled by
    :func:`~tailback.llm.rows.deduplicate_by_key`. Other columns are not read, and empty input
    produces no rows.
    """
    texts = to_text_bytes(documents)
    return remove_spans(texts, _find_repeats(texts, match_bytes, batches))


def remove_spans(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the spans returned by :meth:`SuffixIndex.repeats` from the indexed texts."""

    def strip_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, content, starts, ends in rows:
            starts, ends = starts or [], ends or []
            kept_bytes = b"".join(
                content[a:b] for a, b in zip([0, *ends], [*starts, len(content)])
            )
            yield doc_id, len(content), list(zip(starts, ends)), kept_bytes

    texts_with_spans = texts.join(repeats, "doc_id", "left")
    return map_rows(
        texts_with_spans.select("doc_id", "content", "removed.start", "removed.end"),
        strip_spans,
        f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary",
    )


class SuffixIndex:
    """A persistent, single-writer index of document batches, stored in a shared folder.

    An existing index keeps its stored settings. For a new index, allocate one shard per
    :data:`TEXT_BYTES_PER_SHARD` of expected text. Each batch is committed by a small state file,
    written last, so a failed :meth:`add` is safe to retry. Merged levels are deleted if this
    instance wrote them; those written by earlier jobs are left in place, unreferenced.

    To avoid skew, no single task receives all occurrences of a hot string. Exact duplicates are
    resolved before the shuffle, and a seed with more than ``crowd`` distinct contexts in one sorted
    run is moved from the arrays to a table, where Spark compares its windows with a group-by.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shards: int,
        match_bytes: int = MATCH_BYTES,
        crowd: int = LARGE_GROUP_THRESHOLD,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._written: dict[str, NewFolder] = {}
        if latest := self._folder.last_name("states"):
            self._state = json.loads(self._folder.read_text(f"states/{latest}"))
        else:
            settings = dict(
                shards=shards, match_bytes=match_bytes, crowd=crowd, spaced_seeds=True
            )
            self._state = settings | {"last_id": None, "levels": [], "findings": []}
        spaced_seeds = self._state.get("spaced_seeds", False)
        self._arrays = SuffixArrays(self._state["match_bytes"], spaced_seeds)

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [size for _, size in self._state["levels"]]

    def add(self, texts: DataFrame) -> None:
        """Index :func:`~tailback.llm.rows.to_text_bytes` rows. Ids must exceed all indexed ids."""
        first_id, last_id = texts.agg(F.min("doc_id"), F.max("doc_id")).first()
        if first_id is None:
            return
        if self._state["last_id"] is not None and first_id <= self._state["last_id"]:
            raise ValueError(
                f"The index already holds ids up to {self._state['last_id']}"
            )

        levels = list(self._state["levels"])
        levels_to_merge = set()
        size = 1
        while levels and levels[-1][1] == size:
            levels_to_merge.add(levels.pop()[0])
            size *= 2
        level = self._new_level()
        matches_dir = f"findings-{uuid4().hex}"
        with eager_shuffle_cleanup(self._spark):
            matches = self._scan(
                self._sorted_runs(texts), first_id, levels_to_merge, level
            )
            matches.write.parquet(self._folder.child(matches_dir))
        self._commit(
            last_id=last_id,
            levels=[*levels, (level, size)],
            findings=[*self._state["findings"], matches_dir],
        )

    def repeats(self, from_batch: int = 0) -> DataFrame:
        """Return the ``removed`` spans of each ``doc_id`` with repeats, from ``from_batch`` on."""
        matches = self._findings(self._state["findings"][from_batch:]).where("own")
        shared_windows = (
            self._windows(self._findings(self._state["findings"]))
            .groupBy("window")
            .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
            .where("earliest < latest")
        )
        duplicates = skew_join(
            self._windows(matches), shared_windows, ["window"]
        ).where("doc_id > earliest")
        span_columns = ["doc_id", "start", "end"]
        return (
            matches.where("undecided IS NULL")
            .select(span_columns)
            .union(duplicates.select(span_columns))
            .groupBy(pmod(xxhash64("doc_id"), lit(self._state["shards"])))
            .applyInArrow(_merge_spans, f"doc_id bigint, removed {_SPANS_TYPE}")
        )

    def _sorted_runs(self, texts: DataFrame) -> DataFrame:
        """Build sorted runs of suffixes keyed by ``shard``, plus a null run for every shard."""
        arrays = self._arrays
        shards = self._state["shards"]
        max_group_size = self._state["crowd"]

        def sort_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
            chunk_batches = chunk_by_size(
                _split_with_overlap(rows, arrays.window),
                lambda chunk: len(chunk[2]),
                _SAMPLE_BATCH_SIZE,
            )
            for samples in chunk_by_size(
                map(arrays.sample, chunk_batches), len, _SORT_BATCH_SIZE
            ):
                for entries in arrays.settle(arrays.merge(samples), max_group_size):
                    yield from _compress_runs(arrays.deal(entries, shards))

        runs = map_rows(texts, sort_runs, "shard int, run binary, compressed boolean")
        all_shards = self._spark.range(shards, numPartitions=1)
        return runs.union(all_shards.selectExpr("int(id)", "NULL", "false"))

    def _scan(
        self, runs: DataFrame, first_id: int, levels_to_merge: set[str], level: str
    ) -> DataFrame:
        """Scan all levels for duplicate spans, also returning hot-seed spans with their bytes.

        The same tasks merge the batch with ``levels_to_merge`` and write the result as ``level``.
        """
        arrays = self._arrays
        folder = self._folder.path
        max_group_size = self._state["crowd"] * _LEEWAY
        existing_levels = [name for name, _ in self._state["levels"]]

        def scan_shard(
            key: tuple, record_batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            shard, files, batch = key[0].as_py(), TaskFiles(), arrays.merge([])
            shard_runs = (
                np.frombuffer(buffer, arrays.entry)
                for buffer in _decompress_runs(record_batches)
            )
            for chunk in chunk_by_size(shard_runs, len, _SORT_BATCH_SIZE):
                open_runs = [run for run in chunk if run["state"][0] == OPEN]
                closed_runs = [run for run in chunk if run["state"][0] != OPEN]
                batch, closed = arrays.settle(
                    arrays.merge([batch, *open_runs]), max_group_size
                )
                yield from _iter_match_batches(
                    arrays, arrays.merge([closed, *closed_runs])
                )

            packed_levels = {
                name: files.read(f"{folder}/{name}/{shard}") for name in existing_levels
            }
            candidates = [
                arrays.sharing_seeds(packed, batch) for packed in packed_levels.values()
            ]
            remaining, closed = arrays.settle(
                arrays.merge([*candidates, batch]), max_group_size
            )
            yield from _iter_match_batches(arrays, closed)
            yield from map(
                _build_resolved_match_batch, arrays.repeated_windows(remaining)
            )

            is_new = (arrays.spans(remaining)[0] >= first_id) | (
                remaining["windows"] == 0
            )
            existing_arrays = [
                arrays.unpack(packed_levels[name]) for name in levels_to_merge
            ]
            merged = arrays.merge([*existing_arrays, arrays.take(remaining, is_new)])
            files.write(f"{folder}/{level}/{shard}", arrays.pack(merged))

        return (
            runs.groupBy("shard")
            .applyInArrow(scan_shard, from_arrow_schema(_MATCH_SCHEMA))
            .withColumn("own", F.col("doc_id") >= first_id)
            .where("own OR undecided IS NOT NULL")
        )

    def _new_level(self) -> str:
        level = NewFolder(self._spark, self._folder.path, "level")
        self._written[level.name] = level
        return level.name

    def _commit(self, **changes) -> None:
        state = self._state | changes
        temp_file = f"{uuid4().hex}.draft"
        self._folder.write_text(temp_file, json.dumps(state))
        self._folder.publish(temp_file, f"states/{len(state['findings']):010d}.json")
        self._state = state
        for name in self._written.keys() - {name for name, _ in state["levels"]}:
            self._written.pop(name).remove()

    def _findings(self, names: list[str]) -> DataFrame:
        schema = from_arrow_schema(_MATCH_SCHEMA).add("own", "boolean")
        paths = [escape_glob(self._folder.child(name)) for name in names]
        return self._spark.read.schema(schema).parquet(*paths)

    def _windows(self, matches: DataFrame) -> DataFrame:
        size = self._arrays.window
        return (
            matches.where("undecided IS NOT NULL")
            .selectExpr(
                "*", f"explode(sequence(0, length(undecided) - {size})) AS step"
            )
            .selectExpr(
                "doc_id",
                "start + step AS start",
                f"start + step + {size} AS end",
                f"substring(undecided, step + 1, {size}) AS window",
            )
        )


@frees_scratch
def _find_repeats(texts: DataFrame, match_bytes: int, batches: int) -> DataFrame:
    spark = texts.sparkSession
    fractions = [i / batches for i in range(1, batches + 1)]
    quantiles = percentile_approx("doc_id", fractions)
    total_bytes, id_bounds = texts.agg(F.sum(length("content")), quantiles).first()
    shards = max(1, math.ceil((total_bytes or 0) / TEXT_BYTES_PER_SHARD))
    index = SuffixIndex(
        spark, create_scratch_folder(spark, "suffixes"), shards, match_bytes
    )
    for low, high in itertools.pairwise(
        [None, *sorted(set((id_bounds or [])[:-1])), None]
    ):
        batch = texts if low is None else texts.where(F.col("doc_id") > low)
        index.add(batch if high is None else batch.where(F.col("doc_id") <= high))
    return index.repeats()


def _split_with_overlap(
    rows: Iterator[tuple], window: int
) -> Iterator[tuple[int, int, bytes]]:
    """Split texts into bounded, overlapping chunks so that each window is in exactly one chunk."""
    for doc_id, content in rows:
        for start in range(0, len(content) - window + 1, _SAMPLE_BATCH_SIZE):
            yield doc_id, start, content[
                start : start + _SAMPLE_BATCH_SIZE + window - 1
            ]


def _compress_runs(
    runs: Iterator[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, bytes, bool]]:
    """Serialize runs as shuffle rows, compressing long runs with Zstandard.

    Runs are mostly short text fragments, which Spark's LZ4 compresses poorly.
    """
    codec = zstandard.ZstdCompressor(level=2)
    for shard, run in runs:
        is_long = len(run) >= _MIN_COMPRESSED_RUN_LENGTH
        yield shard, (
            codec.compress(run.tobytes()) if is_long else run.tobytes()
        ), is_long


def _decompress_runs(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[bytes | pa.Buffer]:
    """Yield shuffled runs one at a time, decompressing as needed and skipping nulls."""
    codec = zstandard.ZstdDecompressor()
    for batch in record_batches:
        for run, compressed in zip(batch["run"], batch["compressed"].to_pylist()):
            if run.is_valid:
                yield (
                    codec.decompress(run.as_buffer()) if compressed else run.as_buffer()
                )


def _iter_match_batches(
    arrays: SuffixArrays, entries: np.ndarray
) -> Iterator[pa.RecordBatch]:
    duplicates, hot_entries = (
        arrays.take(entries, entries["state"] == s) for s in (REPEATED, CROWDED)
    )
    yield _build_resolved_match_batch(arrays.spans(duplicates))
    passages = pa.array(arrays.passages(hot_entries), pa.binary())
    yield pa.record_batch([*arrays.spans(hot_entries), passages], schema=_MATCH_SCHEMA)


def _build_resolved_match_batch(spans: Spans) -> pa.RecordBatch:
    return pa.record_batch(
        [*spans, pa.nulls(len(spans[0]), pa.binary())], schema=_MATCH_SCHEMA
    )


def _merge_spans(spans: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans within each document.

    The document index is packed into the high 32 bits to process all documents in one pass.
    """
    doc_ids, doc_index = np.unique(spans["doc_id"].to_numpy(), return_inverse=True)
    starts, ends = (
        np.sort(doc_index << 32 | spans[col].to_numpy()) for col in ("start", "end")
    )
    is_start = np.concatenate([[True], starts[1:] > ends[:-1]])
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    merged = pa.StructArray.from_arrays(
        [starts % (1 << 32), ends % (1 << 32)], ["start", "end"]
    )
    offsets = starts.searchsorted(np.arange(len(doc_ids) + 1) << 32)
    return pa.table(
        {"doc_id": doc_ids, "removed": pa.ListArray.from_arrays(offsets, merged)}
    )
