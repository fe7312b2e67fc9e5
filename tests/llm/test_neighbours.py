"""Tests for vantage-point tree search against a brute-force reference."""

import math

import numpy as np
import pytest

from ringtally.llm import neighbours
from ringtally.llm.neighbours import VantageTree, Vectors
from ringtally.sources.folders import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.tables import make_df, values

pytestmark = pytest.mark.usefixtures("spark")


def embeddings(rows: list[tuple]):
    return with_conflicting_columns(
        make_df("vec_id long, embedding array<double>", rows)
    )


def brute_force_neighbours(points: np.ndarray, query_id: int, k: int) -> list[tuple]:
    norms = np.sqrt((points * points).sum(axis=1))
    scores = (points * points[query_id]).sum(axis=1) / (norms * norms[query_id])
    nearest_ids = [
        n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
    ][:k]
    return [
        (query_id, rank, n, pytest.approx(scores[n]))
        for rank, n in enumerate(nearest_ids, start=1)
    ]


def test_unrelaxed_search_is_exact_across_shards_and_blocks_with_duplicate_vectors():
    points = np.random.default_rng(1).normal(size=(900, 6))
    points[::3] = points[0]
    vectors_df = embeddings(list(enumerate(points.tolist())))
    index_df = materialize(
        neighbours.build_index(vectors_df, shard_values=1200, leaf_size=8)
    )
    result_df = neighbours.search(
        index_df, vectors_df.filter("vec_id % 20 = 0"), k=5, block_values=100
    )
    assert index_df.count() == 5
    assert values(result_df) == [
        row for n in range(0, 900, 20) for row in brute_force_neighbours(points, n, 5)
    ]
    assert neighbours.recall(result_df.filter("rank > 1"), result_df) == 0.8


def test_relaxation_reduces_comparisons_and_stays_within_error_bound():
    points = np.random.default_rng(2).normal(size=(6000, 8))
    vectors = Vectors(np.arange(6000), points, np.linalg.norm(points, axis=1))
    tree = VantageTree.from_bytes(VantageTree.build(vectors, leaf_size=16).to_bytes())
    exact, relaxed = (
        tree.search(vectors[::30], 5, relaxation) for relaxation in (1, 2)
    )
    expected_ids = [
        [row[2] for row in brute_force_neighbours(points, n, 5)]
        for n in range(0, 6000, 30)
    ]
    assert exact.ids.tolist() == expected_ids
    assert relaxed.compared < 0.6 * exact.compared < 0.6 * 200 * 6000
    assert (
        np.mean(
            [
                len(set(a) & set(b)) / 5
                for a, b in zip(relaxed.ids.tolist(), expected_ids)
            ]
        )
        >= 0.9
    )
    assert np.all(np.sqrt(1 - relaxed.scores) <= 2 * np.sqrt(1 - exact.scores))


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k():
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e300, 0.0]), (3, [0.0, 1e-300])]
    rows += [
        (3, [5.0, 5.0]),
        (None, [1.0, 0.0]),
        (4, [1.0] * 50_000),
        *enumerate(invalid_vectors, 10),
    ]
    index_df = materialize(neighbours.build_index(embeddings(rows)))
    assert values(neighbours.search(index_df, embeddings(rows), k=5)) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        neighbours.search(index_df, embeddings(rows), k=5, relaxation=0.5)
