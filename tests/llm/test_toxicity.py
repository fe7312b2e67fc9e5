"""Tests for the toxicity classifier: features against brute force, and held-out accuracy."""

import math
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from ringtally.llm import toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import make_df, values

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic insults.
TOXIC_STEMS = ("grubwart", "snivelp", "dolthax")


def insult(seed: int, endings: tuple[str, ...] = ("", "s")) -> str:
    rng = Random(seed)
    return " ".join(rng.choice(TOXIC_STEMS) + rng.choice(endings) for _ in range(3))


def labels(rows: list[tuple]):
    return with_conflicting_columns(make_df("doc_id long, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    doc_rows = [
        (n, f"{generate_text(20 + n % 90, n)} {insult(n) * (n % 6 == 0)}")
        for n in range(100, 700)
    ]
    label_rows = [(n, int(n % 6 == 0)) for n, _ in doc_rows]
    edge_case_labels = [
        (7, 0),
        (7, 0),
        (5, 0),
        (None, 1),
        (9, None),
        (-3, 7),
        (12345, 1),
        (102, 0),
    ]
    return toxicity.train_toxicity(
        documents(doc_rows + EDGE_CASE_ROWS), labels(label_rows + edge_case_labels)
    )


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_ngrams_match_brute_force_on_padded_lowercase_text(monkeypatch, block):
    monkeypatch.setattr(toxicity, "CHARACTERS_AT_ONCE", block)
    texts = ["Abab\nÉ😀 abab", "", "b", "abab"]
    text_indices, hashes, counts = toxicity._extract_ngrams(pa.array(texts), (2, 3))
    all_ngrams = []
    for text_index, text in enumerate(texts):
        padded = f" {text.lower().replace('\n', ' ')} "
        ngram_counts = Counter(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts[text_indices == text_index]) == sorted(
            ngram_counts.values()
        )
        all_ngrams += ngram_counts
    assert len(set(hashes)) == len(set(all_ngrams))


@pytest.mark.parametrize("most", [1, 3, 7, 1000])
def test_passages_are_evenly_sized_and_preserve_boundary_ngrams(most):
    texts = pa.array(["Abab\nİ😀 abab", "", "b", generate_text(30, seed=3)])
    passages = toxicity._passage_sizes(texts, most)
    assert all(most >= sizes.max() <= sizes.min() + 1 for sizes in passages.lists())
    total_counts = Counter()
    for passage_index, ngram, count in zip(
        *toxicity._extract_ngrams(texts, (2, 5), None, passages.values)
    ):
        total_counts[passages.owners[passage_index], ngram] += count
    full_text_counts = zip(*toxicity._extract_ngrams(texts, (2, 5)))
    assert total_counts == {
        (text_index, ngram): count for text_index, ngram, count in full_text_counts
    }


def test_long_text_does_not_inflate_score_or_mask_toxic_passage(model):
    # Include substrings of the insults, since these occasionally occur in benign words.
    fragments = [stem[start : start + 4] for stem in TOXIC_STEMS for start in range(4)]
    benign_text = " ".join(
        f"{generate_text(400, n)} {fragments[n % 12]}" for n in range(240)
    )
    toxic_text = f"{benign_text} {' '.join(map(insult, range(12)))} {benign_text}"
    scores = model.probabilities(
        pa.array([benign_text, benign_text * 4, toxic_text])
    ).to_pylist()
    assert scores[0] == pytest.approx(scores[1], abs=0.02)
    assert scores[0] < toxicity.THRESHOLD <= scores[2]


def test_classifies_held_out_texts_with_unseen_insult_variants(model):
    endings = ("ish", "ery")
    rows = [
        (n, f"{generate_text(60, n)} {insult(n, endings).upper() * (n % 2)}")
        for n in range(900, 1100)
    ]
    scores = values(documents(rows), "doc_id", model.score())
    assert sum((score >= 0.5) == n % 2 for n, score in scores) >= 196


def test_scoring_uses_full_text_and_filtering_preserves_columns(model):
    docs_df = documents(
        [*EDGE_CASE_ROWS, (50, f"{LONG_TEXT} {insult(1) * 20}"), (51, insult(2))]
    )
    scores = dict(values(docs_df, "doc_id", model.score()))
    assert scores[5] == scores[-3] < 0.5 and scores[50] > scores[1]
    assert all(0 <= score <= 1 for score in scores.values())
    subset_df = docs_df.filter("doc_id IS DISTINCT FROM 50")
    assert values(toxicity.drop_toxic(subset_df, model)) == values(
        documents(EDGE_CASE_ROWS)
    )
    assert values(toxicity.drop_toxic(documents([]), model)) == []


@pytest.mark.parametrize(
    "rows, marks, share",
    [([], [], 1 / 3), ([(1, "a"), (2, None)], [(1, 0), (2, 0)], 1 / 5)],
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(rows, marks, share):
    constant_model = toxicity.train_toxicity(documents(rows), labels(marks))
    scores = values(documents([(1, None), (2, insult(1))]), constant_model.score())
    assert all(math.isclose(score, share) for score in scores)
