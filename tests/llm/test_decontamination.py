"""Tests comparing benchmark decontamination and the Hamming index with brute-force search."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ringtally.llm import decontamination, simhash
from ringtally.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    with_benchmark_matches,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import make_df, values

pytestmark = pytest.mark.usefixtures("spark")

BENCHMARK_ITEMS = [(n, generate_text(12 + 7 * n, seed=500 + n)) for n in range(12)]


def benchmark(rows: list[tuple]):
    return with_conflicting_columns(make_df("item_id long, text string", rows))


def term_weights(words: list[str]) -> Counter:
    weights = Counter()
    for start in range(len(words) - 4):
        weights[tuple(words[start : start + 5])] += len(
            "".join(words[start : start + 5]).encode()
        )
    return weights


def by_every_window(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    matches = []
    for item_id, item in BENCHMARK_ITEMS:
        size, item_weights = len(item.split()), term_weights(item.split())
        windows = [
            term_weights(words[n : n + size])
            for n in range(max(len(words) - size, 0) + 1)
        ]
        scores = [
            (bag & item_weights).total() / (bag | item_weights).total()
            for bag in windows
        ]
        if max(scores) >= 0.75:
            matches.append(
                (item_id, max(scores), scores.index(max(scores)), min(size, len(words)))
            )
    return matches


@pytest.mark.parametrize("radius", [0, 3, 8, 19, 26])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    group_ids = rng.integers(0, 2, 300)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 30]) for n in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    is_match = (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (
        group_ids == 1
    )
    actual = simhash.HammingIndex.build(fingerprints, group_ids, radius).within_radius(
        queries, shelf=1
    )
    assert is_match.any() and np.array_equal(actual, np.nonzero(is_match))


def test_sliding_fingerprints_match_per_window_computation(monkeypatch):
    monkeypatch.setattr(decontamination, "SHINGLES_AT_ONCE", 16)
    bags = decontamination.Bags.of(pa.array([generate_text(120, seed=1)]), 5)
    starts = np.array([0, 1, 2, 9, 40, 41, 70, 100])
    expected = [
        simhash.fingerprints(
            simhash.cumulative_votes(bags.hashes[n : n + 12], bags.weights[n : n + 12]),
            [0],
            [12],
        )[0]
        for n in starts
    ]
    assert (
        decontamination._window_fingerprints(bags, starts, starts + 12).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(),
        OverlapConfig(part_bytes=1500),
        OverlapConfig(part_bytes=1500, parts_per_pass=1),
    ],
    ids=["whole", "parts", "passes"],
)
def test_decontamination_matches_brute_force(overlap):
    texts = []
    for item_id, item in BENCHMARK_ITEMS:
        words = item.split()
        prefix = generate_text(30, item_id)
        suffix = generate_text(20, 100 + item_id)
        texts += [
            f"{prefix} {item} {suffix}",
            f"{prefix}\n“{', '.join(words).replace('k', 'K')}!” {BENCHMARK_ITEMS[0][1]}",
            f"{prefix} {' '.join([*words[:8], 'changed', *words[9:]])} {suffix}",
            " ".join(words[1:]),
            f"{prefix} {' '.join(words[: len(words) // 2])}",
            f"{' '.join(words[len(words) // 2 :])} {suffix}",
        ]
    docs = documents(list(enumerate(texts)))
    actual = values(
        with_benchmark_matches(docs, benchmark(BENCHMARK_ITEMS), overlap),
        "doc_id",
        "matches",
    )
    expected = list(enumerate(map(by_every_window, texts)))
    assert 40 < sum(bool(matches) for _, matches in expected) <= 48
    assert [
        (doc_id, list(map(tuple, matches))) for doc_id, matches in actual
    ] == expected
    clean_ids = values(
        drop_contaminated(docs, benchmark(BENCHMARK_ITEMS), overlap), "doc_id"
    )
    assert clean_ids == [doc_id for doc_id, matches in expected if not matches]


def test_keeps_edge_case_documents_and_detects_item_at_end_of_long_text():
    edge_case_items = [
        (None, BENCHMARK_ITEMS[3][1]),
        BENCHMARK_ITEMS[3],
        BENCHMARK_ITEMS[3],
        (20, None),
        (21, ""),
        (22, "One Two"),
    ]
    docs = documents([*EDGE_CASE_ROWS, (50, f"{LONG_TEXT} {BENCHMARK_ITEMS[3][1]}")])
    assert values(drop_contaminated(docs, benchmark(edge_case_items))) == values(
        documents(EDGE_CASE_ROWS)
    )
    actual = with_benchmark_matches(
        docs.filter("doc_id = 50"), benchmark(edge_case_items)
    )
    assert values(actual, "matches.item_id") == [[None, 3, 3]]


def test_empty_inputs_produce_no_matches():
    assert drop_contaminated(documents(EDGE_CASE_ROWS), benchmark([])).count() == len(
        EDGE_CASE_ROWS
    )
    assert values(drop_contaminated(documents([]), benchmark(BENCHMARK_ITEMS))) == []
