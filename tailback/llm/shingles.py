"""Word shingling and global token orderings for prefix filtering in :mod:`tailback.llm.jaccard`."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import xxhash
import zstandard
from pandas.util import hash_array
from pyspark.sql import DataFrame

from tailback.llm.rows import map_rows

_CELL_BITS = 22
_STRIPES = 16
_CLASS_BITS = 4
_NOISE_WIDTHS = 4
_PARITY_BITS_PER_SHINGLE = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(content: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``words_per_shingle`` yields one shingle, and a text with no words yields none.
    """
    words = content.lower().split()
    hashes = hash_array(np.fromiter(words, object, len(words)), categorize=False)
    width = min(words_per_shingle, len(words))
    shingles = hashes[: len(words) - width + 1].copy()
    for offset in range(1, width):
        shingles *= _HASH_MULTIPLIER
        shingles += hashes[offset : offset + len(shingles)]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Build a parity bitmap in which each shingle toggles one bit.

    The width is a power of two, with a few bits per shingle. Once XOR-folded to the same width, two
    bitmaps have a Hamming distance of at most the size of the sets' symmetric difference (the
    bitmap filter of Sandes, Teodoro and Melo, 2020).
    """
    width = max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flip_counts = np.bincount(shingles.view(np.int64) & (width - 1), minlength=width)
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)


class ShingleOrderings:
    """Global shingle orderings: by ascending frequency class, then by a per-ordering seeded hash.

    The join is exact under any fixed ordering; sorting boilerplate last only keeps it out of the
    prefixes. Frequencies can therefore be approximated by hash bucket counts over all texts, which
    fixes the broadcast size at 4 MB.
    """

    def __init__(
        self, texts: DataFrame, words_per_shingle: int, similarity: Fraction
    ) -> None:
        counts = _count_cells(texts, words_per_shingle)
        median = np.median(counts)
        excess = np.maximum(counts - median, 0) / (
            _NOISE_WIDTHS * math.sqrt(median) + 2
        )
        freq_classes = np.minimum(np.log2(1 + excess), (1 << _CLASS_BITS) - 1).astype(
            np.uint8
        )
        self._classes = texts.sparkSession.sparkContext.broadcast(freq_classes)
        self._similarity = similarity.as_integer_ratio()

    def prefix(self, shingles: np.ndarray, ordering_id: int) -> np.ndarray:
        """Return a set's prefix under an ordering, sized so that similar sets must share a token."""
        numerator, denominator = self._similarity
        freq_classes = self._classes.value[shingles >> (64 - _CELL_BITS)].astype(
            np.uint64
        )
        permuted = shingles * np.uint64(
            xxhash.xxh3_64_intdigest(b"", seed=ordering_id) | 1
        )
        tokens = freq_classes << (64 - _CLASS_BITS) | permuted >> _CLASS_BITS
        tokens.sort()
        return tokens[
            : len(tokens) * (denominator - numerator) // denominator + 1
        ].astype(np.int64)


def _count_cells(texts: DataFrame, words_per_shingle: int) -> np.ndarray:
    """Compute the document frequency of each hash bucket, merging per-task counts by stripe."""

    def compress_counts(counts: np.ndarray) -> bytes:
        return zstandard.compress(counts.tobytes(), 1)

    def decompress_counts(counts: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(counts), np.float32)

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(1 << _CELL_BITS, np.float32)
        for (content,) in rows:
            buckets = shingle_set(content, words_per_shingle) >> (64 - _CELL_BITS)
            counts[buckets.view(np.int64)] += 1
        yield from enumerate(map(compress_counts, np.split(counts, _STRIPES)))

    def merge_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        sums: dict[int, np.ndarray] = {}
        for stripe, counts in rows:
            sums[stripe] = sums.get(stripe, 0) + decompress_counts(counts).astype(float)
        yield from (
            (stripe, compress_counts(total.astype(np.float32)))
            for stripe, total in sums.items()
        )

    schema = "stripe int, counts binary"
    partial = map_rows(
        texts.select("content"), count_partition, schema
    ).repartitionById(_STRIPES, "stripe")
    stripes = np.zeros((_STRIPES, (1 << _CELL_BITS) // _STRIPES), np.float32)
    for stripe, counts in map_rows(partial, merge_counts, schema).collect():
        stripes[stripe] = decompress_counts(counts)
    return stripes.reshape(-1)
