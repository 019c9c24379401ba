import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailback.llm import plans
from tailback.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    texts_by_id,
    frame,
    random_text,
    sample,
    with_edge_case_rows,
)


def reference_remaining_capacities(lengths, capacity):
    remaining_capacities = []
    for length in lengths:
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= length
        ]
        if candidates:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return sorted(remaining_capacities)


def count_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_best_fit_packing_matches_reference(case):
    capacity, lengths = case
    bin_loads = defaultdict(int)
    for length, (bin_id, offset) in zip(lengths, pack_best_fit(lengths, capacity)):
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length
    remaining_capacities = sorted(capacity - used for used in bin_loads.values())
    assert remaining_capacities == reference_remaining_capacities(lengths, capacity)


def test_documents_round_trip_through_sharded_packing(spark, tokenizer, encode):
    rng = random.Random(1)
    rows = [(n, random_text(rng, rng.randrange(12))) for n in range(300)]
    rows += [
        (400, " a" * 31),
        (401, " a" * 32),
        (402, " a" * 63),
        (403, random_text(rng, 5000)),
    ]
    rows = with_edge_case_rows(rows)
    pieces = tokenize_and_split(frame(spark, rows), tokenizer, end_id=7, capacity=32)
    packed_df = pack_pieces(pieces, capacity=32, pieces_per_shard=400)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    pieces, restored = packed_df.orderBy("doc_id", "piece").collect(), defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        assert piece.piece == 0 or piece.length == 32
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :]
        restored[piece.doc_id] += ids[: piece.length].tolist()
    assert restored == {
        doc_id: [*encode(text).ids, 7] for doc_id, text in texts_by_id(rows).items()
    }
    assert (
        count_sequences(pieces, 32) <= 1.03 * sum(piece.length for piece in pieces) / 32
    )


def test_sample_corpus_packing_matches_best_fit_decreasing(spark, sample_dir, encode):
    expected = []
    for doc_id, text in sample(sample_dir, "documents", "doc_id", "text"):
        ids = np.array([*encode(text).ids, 0], "<u4")
        n_pieces = math.ceil(len(ids) / 2048)
        for i, piece in enumerate(
            np.split(ids, len(ids) - 2048 * np.arange(n_pieces - 1, 0, -1))
        ):
            expected.append((doc_id, i, len(piece), zlib.crc32(piece)))
    pieces = plans.pack_documents(spark, sample_dir).collect()
    assert_same_rows(
        [(p.doc_id, p.piece, p.length, p.ids_crc32) for p in pieces], expected
    )
    lengths_desc = sorted((piece.length for piece in pieces), reverse=True)
    assert count_sequences(pieces, 2048) == len(
        reference_remaining_capacities(lengths_desc, 2048)
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark, tokenizer):
    assert pack_pieces(tokenize_and_split(frame(spark, []), tokenizer, 0)).isEmpty()
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(
            tokenize_and_split(frame(spark, [(1, "a b c")]), tokenizer, 0), capacity=2
        )
