"""Tests that sequence packing matches a sequential reference and round-trips losslessly."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    numbered,
    make_edge_case_documents_df,
    prose,
)
from tillbook.llm.packing import PackingPlan, pack, sequences
from tillbook.llm.tokens import ID_TYPE


def compute_expected_fills(lengths, capacity):
    large = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    fills = []
    while large:
        fills.append(large.pop(0))
        if paired_length := next(
            (length for length in large if fills[-1] + length <= capacity), 0
        ):
            large.remove(paired_length)
            fills[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (fill for fill in fills if fill + length <= capacity), default=0
        ):
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    plan = PackingPlan(Counter(lengths), 30)
    fills = [0] * plan.sequences
    for run in plan.runs:
        for piece_index in range(run.pieces):
            sequence, slot = divmod(piece_index, run.per_sequence)
            assert (
                fills[run.first_sequence + sequence]
                == run.first_offset + slot * run.length
            )
            fills[run.first_sequence + sequence] += run.length
    assert sorted(fills) == compute_expected_fills(lengths, 30)


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    counts = (
        np.random.default_rng(0).integers(1, 2 * 10**9, 1023)
        // np.arange(1, 1024) ** 0.2
    )
    histogram = {length: int(count) for length, count in enumerate(counts, 1)}
    plan = PackingPlan(histogram, 1024)
    assert len(plan.runs) < 10_000
    assert (
        plan.sequences
        < 1.01 * sum(length * n for length, n in histogram.items()) / 1024
    )


def test_packs_edge_case_documents_losslessly_without_gaps(vocabulary, plain_ids):
    pieces = pack(make_edge_case_documents_df(), vocabulary, 64).collect()
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_ids = plain_ids(text)
        for piece_index, end in enumerate(
            range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        ):
            start = max(end - 64, 0)
            expected.append(
                (doc_id, piece_index, start, end - start, *token_ids[start:end])
            )
    actual = [(*row[:4], *np.frombuffer(row.ids, ID_TYPE).tolist()) for row in pieces]
    assert Counter(actual) == Counter(expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 64


def test_sequences_preserve_piece_order_with_many_equal_lengths(vocabulary, plain_ids):
    texts = [prose(seed, seed % 23 + 1) for seed in range(60)] + [prose(0, 5)] * 40
    packed = sequences(pack(numbered(*texts), vocabulary, 64)).collect()
    for row in packed:
        expected = [
            token for doc_id in row.doc_ids for token in plain_ids(texts[doc_id])
        ]
        assert np.frombuffer(row.ids, ID_TYPE).tolist() == expected
    lengths = [len(plain_ids(text)) for text in texts]
    assert sorted(sum(row.lengths) for row in packed) == compute_expected_fills(
        lengths, 64
    )


def test_empty_input_returns_no_pieces(vocabulary):
    assert pack(make_documents_df(), vocabulary).collect() == []
