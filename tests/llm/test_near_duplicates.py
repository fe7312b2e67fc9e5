"""Tests for near-duplicate detection and its building blocks against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ringtally.llm import superminhash
from ringtally.llm.arrays import RaggedArray, splitmix64, lengths_to_offsets
from ringtally.llm.components import connected_components, union_find
from ringtally.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from ringtally.llm.words import shingle_sets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    edge_case_texts,
    tokenize_words,
)
from tests.tables import make_df, settings, values

pytestmark = pytest.mark.usefixtures("spark")


def shingles_of(text: str | None) -> set[tuple]:
    words = tokenize_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_component_roots(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    sets = {doc_id: shingles_of(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return sorted(
        (n, len(sets[n]), root, n == root)
        for n, root in find_component_roots(sets, edges).items()
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def sets_to_ragged(*sets: range) -> RaggedArray:
    return RaggedArray(
        np.concatenate(sets).astype(np.uint64),
        lengths_to_offsets([len(s) for s in sets]),
    )


@given(
    st.lists(
        st.lists(edge_case_texts, max_size=8).map(" ".join), min_size=2, max_size=4
    )
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    texts = [*texts, f"{texts[0]} {texts[1]}"]
    hashed = [
        set(members.tolist()) for members in shingle_sets(pa.array(texts), 5).lists()
    ]
    expected = list(map(shingles_of, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_early_stopping_matches_full_shuffle_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "ELEMENTS_AT_ONCE", 50)
    sets = (range(1), range(0), range(7), range(5, 200))
    num_slots = 16
    expected = np.full((len(sets), num_slots), superminhash.EMPTY)
    for signature, members in zip(expected, sets):
        for element in members:
            permutation = list(range(num_slots))
            for rank in range(num_slots):
                random_bits = int(
                    splitmix64(np.array([element], np.uint64), rank + 1)[0]
                )
                swap_index = rank + ((random_bits >> 32) * (num_slots - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                candidate = rank << 32 | random_bits & 0xFFFFFFFF
                signature[permutation[rank]] = min(
                    int(signature[permutation[rank]]), candidate
                )
    assert np.array_equal(
        superminhash.signatures(sets_to_ragged(*sets), num_slots), expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    sets = [
        range(n + shift, n + shift + 30)
        for n in range(0, 100_000, 100)
        for shift in (0, 10)
    ]
    signatures = superminhash.signatures(sets_to_ragged(*sets), 200)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 200


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), min_size=1))
def test_union_find_maps_non_root_nodes_to_component_minimum(edges):
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = dict(zip(*union_find(*np.array(edges).T)))
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_connected_components_handles_chain_and_star_graphs_across_partitions():
    chain = Random(1).sample(range(600), 600)
    edges = [*zip(chain, chain[1:]), *[(5000, leaf) for leaf in range(1000, 1900)]]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = values(connected_components(make_df("a long, b long", edges)))
    star_component = [(n, 1000) for n in [*range(1001, 1900), 5000]]
    assert actual == [(n, 0) for n in range(1, 600)] + star_component


@pytest.mark.parametrize(
    "matching",
    [MatchingConfig(), MatchingConfig(block_documents=4, crowded_blocks=5)],
    ids=["usual tiles", "tiny tiles and crowded buckets"],
)
def test_groups_match_brute_force(matching):
    base_text = generate_text(150, seed=1)
    passage = generate_text(60, seed=2)
    numbered_words = [f"w{n}" for n in range(300)]
    texts = [apply_random_edits(base_text, 2 + seed % 4, seed) for seed in range(120)]
    texts += [
        f"{passage} {generate_text(8 + seed % 30, 1000 + seed)}" for seed in range(120)
    ]
    texts += [generate_text(30, seed=3)] * 60 + [
        generate_text(30, seed=3).replace(" ", " \n").replace("k", "K")
    ]
    texts += [
        " ".join(numbered_words[start : start + 74]) for start in (0, 10, 20, 30, 41)
    ]
    texts += ["a b", "A  B", "a b c", "b a", "É", "é", None, None, "", " "]
    rows = list(zip(Random(5).sample(range(-50, 900), len(texts)), texts))
    expected = brute_force_deduplicate(rows)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 230
    assert values(near_duplicate_groups(documents(rows), matching)) == expected


def test_groups_and_deduplicates_edge_case_rows():
    docs_df = documents(
        [*EDGE_CASE_ROWS, (30, LONG_TEXT + " more"), (31, "one <|endoftext|> two")]
    )
    assert values(near_duplicate_groups(docs_df), "doc_id", "component_id", "kept") == [
        *[(None, None, True)] * 2,
        *[(doc_id, doc_id, True) for doc_id in (-3, 1, 5, 7, 7, 9, 9)],
        (30, 1, False),
        (31, 9, False),
        (2**40, 2**40, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [None, None, -3, 1, 5, 7, 9, 2**40]
