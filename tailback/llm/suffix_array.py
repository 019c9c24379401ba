"""Sparse suffix arrays sorted and scanned within a :mod:`tailback.llm.suffix_dedup` task.

A *window* is any substring of the match length. Its *seed* (minimizer) is the short substring with
the lowest hash, so equal windows have equal seeds. Only suffixes that start at a seed are indexed
(Grabowski and Raniszewski, 2017, "Sampled suffix array with minimizers"), which loses no matches.
Each entry stores the bytes of all windows that selected its seed, so arrays can be compared and
merged without the source texts.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

# Entry states: OPEN is unresolved; REPEATED duplicates bytes in an earlier document; CROWDED has a
# hot seed, shared by too many entries to compare in a single task.
OPEN, REPEATED, CROWDED = range(3)

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]

_COMPARE_BATCH_SIZE = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIGN_BIT = np.uint64(1 << 63)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


class SuffixArrays:
    """Suffix array operations for finding matches of ``window`` bytes.

    Entries sort as raw bytes: by suffix, then by preceding context, then by document. An entry
    with no windows is a marker that flags its seed as hot.

    With ``spaced_seeds``, a window prefers seeds whose lowest-hashing 4-gram is in the middle
    (open syncmers; Edgar, 2021). Such seeds cannot start close together, so a text needs fewer
    entries. Arrays are only comparable if they use the same seed selection scheme.
    """

    def __init__(self, window: int, spaced_seeds: bool = False) -> None:
        if not 10 <= window <= 255:
            raise ValueError("The match length must be between 10 and 255 bytes")
        self.window = window
        self.seed = max(8, window // 3)
        self.reach = window - self.seed
        self.spaced_seeds = spaced_seeds
        self.entry = np.dtype(
            [
                ("suffix", np.uint8, window),
                ("before", np.uint8, self.reach),
                ("lead", np.uint8),
                ("windows", np.uint8),
                ("document", ">u8"),
                ("position", ">u4"),
                ("state", np.uint8),
            ]
        )
        self._text_bytes = self.entry.fields["lead"][1]
        self._content_bytes = self.entry.fields["document"][1]
        self._from_column = np.triu(
            np.ones((self._text_bytes + 1, self._text_bytes), bool)
        )

    def sample(self, chunks: Sequence[tuple[int, int, bytes]]) -> np.ndarray:
        """Build unsorted entries from ``(doc_id, offset, bytes)`` chunks of at least one window."""
        doc_ids, offsets, contents = zip(*chunks)
        text = b"".join(contents)
        bounds = np.cumsum([0, *map(len, contents)])
        seeds = self._seed_of_each_window(text)
        for bound in bounds[1:-1].tolist():
            seeds[bound - self.window + 1 : bound] = -1
        starts = np.flatnonzero(_changes(seeds))
        window_counts = np.diff(starts, append=len(seeds))
        starts, window_counts = (
            starts[seeds[starts] >= 0],
            window_counts[seeds[starts] >= 0],
        )
        positions = seeds[starts]
        chunk_ids = bounds.searchsorted(starts, side="right") - 1

        entries = np.zeros(len(starts), self.entry)
        entries["lead"], entries["windows"] = positions - starts, window_counts
        entries["document"] = (np.array(doc_ids, np.int64).view(np.uint64) ^ _SIGN_BIT)[
            chunk_ids
        ]
        entries["position"] = (
            positions - bounds[chunk_ids] + np.array(offsets)[chunk_ids]
        )
        return self._with_text(entries, self._padded(text), positions)

    def merge(self, arrays: Iterable[np.ndarray]) -> np.ndarray:
        """Merge arrays into suffix order, in linear time if they are already sorted."""
        merged = np.concatenate(
            [self._flat(array) for array in (np.empty(0, self.entry), *arrays)]
        )
        return merged.take(merged.argsort(kind="stable")).view(self.entry)

    def take(self, array: np.ndarray, selector: np.ndarray) -> np.ndarray:
        """Return ``array[selector]``, copying whole entries instead of one field at a time."""
        indices = np.flatnonzero(selector) if selector.dtype == bool else selector
        return self._flat(array).take(indices).view(self.entry)

    def sharing_seeds(self, level: bytes, batch: np.ndarray) -> np.ndarray:
        """Unpack only the entries of a packed level that share a seed with ``batch``."""
        metadata, text, offsets = self._opened(level)
        level_seeds = _to_fixed_width_strings(
            sliding_window_view(text[self.reach :], self.seed)[offsets]
        )
        batch_seeds = self._seeds(batch)
        all_seeds = np.concatenate([batch_seeds, level_seeds])
        order = all_seeds.argsort(kind="stable")
        from_batch = order < len(batch_seeds)
        matched = from_batch[_group_starts(all_seeds.take(order))][~from_batch]
        return self._entries(metadata[matched], text, offsets[matched])

    def settle(
        self, array: np.ndarray, max_group_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split a sorted array into (open entries and markers, duplicate and hot-seed entries).

        A seed is hot if it has a marker or more than ``max_group_size`` non-duplicate entries.
        """
        content = _to_fixed_width_strings(self._bytes(array)[:, : self._content_bytes])
        is_marker = array["windows"] == 0
        is_duplicate = (
            array["document"] > array["document"][_group_starts(content)]
        ) & ~is_marker
        group_ids = _group_starts(self._seeds(array))
        weights = np.where(is_marker, max_group_size + 1, ~is_duplicate)
        is_hot = np.bincount(group_ids, weights)[group_ids] > max_group_size

        is_closed = (is_duplicate | is_hot) & ~is_marker
        closed = self.take(array, is_closed)
        closed["state"] = np.where(is_duplicate[is_closed], REPEATED, CROWDED)
        self._bytes(closed)[is_duplicate[is_closed], : self._text_bytes] = 0

        keep_mask = np.where(is_hot, group_ids == np.arange(len(array)), ~is_duplicate)
        remaining = self.take(array, keep_mask)
        self._bytes(remaining)[is_hot[keep_mask], self.seed :] = 0
        return remaining, closed

    def repeated_windows(self, array: np.ndarray) -> Iterator[Spans]:
        """Find spans of a sorted array that also occur under a lower id, in batches of seeds."""
        array = self._possible_matches(array)
        split_points = np.unique(
            _group_starts(self._seeds(array))[::_COMPARE_BATCH_SIZE]
        )
        return map(self._compare_windows, np.split(array, split_points[1:]))

    def spans(self, array: np.ndarray) -> Spans:
        """Return each entry's ``doc_id`` and the start and end byte offsets of its windows."""
        starts = array["position"].astype(np.int64) - array["lead"]
        doc_ids = (array["document"] ^ _SIGN_BIT).view(np.int64)
        return doc_ids, starts, starts + array["windows"] + (self.window - 1)

    def passages(self, array: np.ndarray) -> Iterator[bytes]:
        """Yield the bytes covered by each entry's windows."""
        extents = zip(array["lead"].tolist(), array["windows"].tolist())
        for context, (lead, window_count) in zip(self._around(array), extents):
            yield context[self.reach - lead :][
                : window_count + self.window - 1
            ].tobytes()

    def deal(
        self, array: np.ndarray, num_shards: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Hash-partition open entries by seed and the rest by location, preserving sort order."""
        seed_hash = np.zeros(len(array), np.uint64)
        for start in self._word_starts():
            word = self._bytes(array)[:, start : start + 8].copy().view("<u8")[:, 0]
            seed_hash = (seed_hash ^ word) * _HASH_MULTIPLIER
        location_hash = (
            array["document"] * _HASH_MULTIPLIER + array["position"] // 4096
        ) * _HASH_MULTIPLIER
        shard_ids = (
            np.where(array["state"] == OPEN, seed_hash, location_hash) >> 32
        ) % num_shards
        order = shard_ids.astype(np.min_scalar_type(num_shards)).argsort(kind="stable")
        starts = np.flatnonzero(_changes(shard_ids[order]))
        return zip(
            shard_ids[order[starts]].tolist(),
            np.split(self.take(array, order), starts[1:]),
        )

    def pack(self, array: np.ndarray) -> bytes:
        """Serialize and compress entries as metadata byte planes followed by concatenated text."""
        metadata = self._bytes(array)[:, self._text_bytes :].copy().T.copy().tobytes()
        text = self._around(array)[
            self._covered(array["lead"], array["windows"])
        ].tobytes()
        return len(array).to_bytes(4) + zstandard.compress(metadata + text, 2)

    def unpack(self, packed: bytes) -> np.ndarray:
        """Deserialize the output of :meth:`pack`."""
        return self._entries(*self._opened(packed))

    def _opened(self, packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decompress entries into metadata bytes, padded text and seed offsets into that text."""
        count = int.from_bytes(packed[:4])
        num_planes = self.entry.itemsize - self._text_bytes
        content = memoryview(zstandard.decompress(memoryview(packed)[4:]))
        metadata = np.frombuffer(content[: num_planes * count], np.uint8).reshape(
            num_planes, count
        )
        lead, window_counts = metadata[:2]
        suffix_lengths = self._from_seed_on(lead, window_counts)
        return (
            metadata.T,
            self._padded(content[metadata.size :]),
            np.cumsum(lead + suffix_lengths) - suffix_lengths,
        )

    def _entries(
        self, metadata: np.ndarray, padded: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        entries = np.empty(len(metadata), self.entry)
        self._bytes(entries)[:, self._text_bytes :] = metadata
        return self._with_text(entries, padded, offsets)

    def _with_text(
        self, entries: np.ndarray, padded: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        context = sliding_window_view(padded, self._text_bytes)[offsets]
        context *= self._covered(entries["lead"], entries["windows"]).view(np.uint8)
        entries["before"], entries["suffix"] = np.hsplit(context, [self.reach])
        return entries

    def _padded(self, text: bytes | memoryview) -> np.ndarray:
        return np.frombuffer(
            b"".join([bytes(self.reach), text, bytes(self.window)]), np.uint8
        )

    def _from_seed_on(self, lead: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
        """Return each entry's stored suffix length in bytes. Markers store only the seed."""
        return np.where(
            window_counts > 0,
            window_counts.astype(np.intp) - lead + self.window - 1,
            self.seed,
        )

    def _covered(self, lead: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the valid context bytes around each entry's seed."""
        starts = self.reach - lead
        ends = self.reach + self._from_seed_on(lead, window_counts)
        return self._from_column.take(starts, axis=0) ^ self._from_column.take(
            ends, axis=0
        )

    def _seed_of_each_window(self, text: bytes) -> np.ndarray:
        """Find seed offsets by a sliding minimum over hashes with the offset in the low 32 bits."""
        words = np.ndarray(len(text) - 7, "<u8", text, strides=1).copy()
        hashes = np.zeros(len(text) - self.seed + 1, np.uint64)
        for start in self._word_starts():
            hashes += words[start : start + len(hashes)]
            hashes *= _HASH_MULTIPLIER + np.uint64(2 << 40)
        if self.spaced_seeds:
            hashes |= _SIGN_BIT
            hashes[self._is_centred(text)] &= ~_SIGN_BIT
        hashes &= _HIGH_32_BITS_MASK
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        return _sliding_minimum(hashes, self.reach + 1).astype(np.int32)

    def _is_centred(self, text: bytes) -> np.ndarray:
        """Flag candidate seeds whose middle 4-gram hashes lower than those on either side."""
        hashes = np.ndarray(len(text) - 3, "<u4", text, strides=1) * np.uint32(
            _HASH_MULTIPLIER >> 32
        )
        count = len(text) - self.seed + 1
        half = (self.seed - 4) // 2
        middle = hashes[half:][:count]
        side_min = _sliding_minimum(hashes, half)
        return (middle < side_min[:count]) & (middle < side_min[half + 1 :][:count])

    def _possible_matches(self, array: np.ndarray) -> np.ndarray:
        """Prefilter to entries that share a seed and its left or right context with another entry.

        At least half of a window's context is on one side of the seed, so a match must agree there.
        """
        group_ids = _group_starts(self._seeds(array))
        array = self.take(array, np.bincount(group_ids)[group_ids] > 1)
        context = self._around(array)
        half = self.reach // 2
        covered = self._covered(array["lead"], array["windows"])
        is_candidate = np.zeros(len(array), bool)
        for start in (self.reach - half, self.reach):
            stop = start + self.seed + half
            has_context = covered[:, start] & covered[:, stop - 1]
            keys = _to_fixed_width_strings(context[has_context, start:stop])
            _, inverse, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            is_candidate[has_context] |= counts[inverse] > 1
        return self.take(array, is_candidate)

    def _compare_windows(self, array: np.ndarray) -> Spans:
        counts = array["windows"].astype(np.intp)
        entry_ids = np.repeat(np.arange(len(array)), counts)
        offsets = np.arange(len(entry_ids)) - (np.cumsum(counts) - counts)[entry_ids]
        columns = self.reach - array["lead"].astype(np.intp)[entry_ids] + offsets
        windows = sliding_window_view(self._around(array), self.window, axis=1)[
            entry_ids, columns
        ]
        distinct, inverse = np.unique(
            _to_fixed_width_strings(windows), return_inverse=True
        )

        doc_ids, starts, _ = (values[entry_ids] for values in self.spans(array))
        min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, inverse, doc_ids)
        duplicates = np.flatnonzero(doc_ids > min_doc_ids[inverse])
        doc_ids = doc_ids[duplicates]
        starts = (starts + offsets)[duplicates]
        is_start = _changes(doc_ids) | _changes(starts - np.arange(len(duplicates)))
        return (
            doc_ids[is_start],
            starts[is_start],
            starts[np.roll(is_start, -1)] + self.window,
        )

    def _word_starts(self) -> list[int]:
        return [*range(0, self.seed - 8, 8), self.seed - 8]

    def _seeds(self, array: np.ndarray) -> np.ndarray:
        return _to_fixed_width_strings(self._bytes(array)[:, : self.seed])

    def _around(self, array: np.ndarray) -> np.ndarray:
        return np.hstack([array["before"], array["suffix"]])

    def _flat(self, array: np.ndarray) -> np.ndarray:
        return array.view(f"S{self.entry.itemsize}")

    def _bytes(self, array: np.ndarray) -> np.ndarray:
        return array.view(np.uint8).reshape(len(array), self.entry.itemsize)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of every ``width`` consecutive values by repeated doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _to_fixed_width_strings(rows: np.ndarray) -> np.ndarray:
    """Convert byte rows to fixed-width strings that compare and sort lexicographically."""
    return np.ascontiguousarray(rows).reshape(-1).view(f"S{rows.shape[1]}")


def _changes(values: np.ndarray) -> np.ndarray:
    """Flag the first value and every value that differs from its predecessor."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def _group_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Return, for each key in a sorted array, the index of its first occurrence."""
    return np.maximum.accumulate(
        np.where(_changes(sorted_keys), np.arange(len(sorted_keys)), 0)
    )
