"""Tests for sum-of-squares bin packing: the placement rule and document round trips."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ringtally.llm import packing
from ringtally.llm.tokenizing import load_tokenizer, read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.tables import make_df, values

pytestmark = pytest.mark.usefixtures("spark")

small_lengths = st.lists(st.integers(1, 12), max_size=60)


def sum_of_squares(gaps: dict[int, int]) -> int:
    return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)


@given(small_lengths)
def test_each_placement_minimizes_sum_of_squares(lengths):
    packer, gaps = packing.SumOfSquaresPacker(12), {}
    for length in lengths:
        available_gaps = gaps | {len(gaps): 12}
        candidates = [
            gaps | {n: gap - length}
            for n, gap in available_gaps.items()
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        assert offset == 12 - available_gaps[sequence_id]
        gaps[sequence_id] = available_gaps[sequence_id] - length
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


@given(small_lengths)
def test_repacked_sequences_are_contiguous_and_within_capacity(lengths):
    sequence_ids, offsets = packing.pack_lengths(np.array(lengths, np.int64), 12)
    used_capacity = Counter()
    for sequence_id, offset, length in sorted(zip(sequence_ids, offsets, lengths)):
        assert offset == used_capacity[sequence_id]
        used_capacity[sequence_id] += length
    assert max(used_capacity.values(), default=0) <= 12


def test_packing_is_near_optimal_and_independent_of_partitioning():
    rng = Random(4)
    rows = [
        (n, 0, int(rng.lognormvariate(6.3, 1)) % 1024 + 1, "old") for n in range(12_000)
    ]
    pieces_df = make_df("doc_id long, piece int, length long, offset string", rows)
    packed_rows = values(packing.pack_pieces(pieces_df, 1024, pieces_per_shard=5000))
    assert (
        len({row[3] for row in packed_rows}) < 1.01 * sum(row[2] for row in rows) / 1024
    )
    assert (
        values(packing.pack_pieces(pieces_df.repartition(5), 1024, 5000)) == packed_rows
    )


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="1 to 12 tokens"):
        packing.pack_lengths(np.array([13]), 12)


def test_edge_case_documents_round_trip_with_remainder_piece_first():
    tokenizer_json = read_tokenizer("byte_bpe_50k.json")
    capacity = 64
    rows = [*EDGE_CASE_ROWS, (20, " a" * 63), (21, " a" * 64), (22, " a" * 127)]
    tokenizer = load_tokenizer(tokenizer_json)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        stops = list(range(len(ids), 0, -capacity))[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, piece, start, np.array(ids[start:stop], "<u4").tobytes())
            )

    packed_df = packing.pack_documents(documents(rows), tokenizer_json, 2, capacity)
    sequences = dict(
        values(packing.assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    actual = []
    for row in packed_df.collect():
        token_bytes = sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        actual.append((row.doc_id, row.piece, row.start, token_bytes))
    assert sort_rows(actual) == sort_rows(expected)
    assert max(map(len, sequences.values())) == 4 * capacity
    assert (
        values(packing.pack_documents(documents([]), tokenizer_json, 2, capacity)) == []
    )
