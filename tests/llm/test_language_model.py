"""Tests for the HMM language model, using brute-force path enumeration and held-out texts."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringtally.llm import hmm, language_model
from ringtally.llm.arrays import RaggedArray, lengths_to_offsets
from ringtally.llm.language_model import TrainingConfig
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    tokenize_words,
)
from tests.tables import values

pytestmark = pytest.mark.usefixtures("spark")

SEQUENCES = [[0, 2, 1], [3], [1, 1, 0, 3, 2], [2, 0, 0]]
SMALL_TRAINING_CONFIG = TrainingConfig(
    states=4,
    iterations=5,
    word_symbols=16,
    ending_classes=64,
    common_words=40,
    prior_tokens=10,
)


def to_ragged(sequences: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )


def random_model() -> hmm.Hmm:
    dirichlet = np.random.default_rng(3).dirichlet
    return hmm.Hmm(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3)
    )


def compute_path_probabilities(
    model: hmm.Hmm, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: model.initial[path[0]]
        * math.prod(model.transition[transition] for transition in pairwise(path))
        * math.prod(model.emission[emission] for emission in zip(path, symbols))
        for path in product(range(3), repeat=len(symbols))
    }


def test_likelihood_and_expected_counts_match_brute_force():
    model = random_model()
    expected = hmm.Hmm(*map(np.zeros_like, model))
    likelihoods = []
    for symbols in SEQUENCES:
        path_probs = compute_path_probabilities(model, symbols)
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            expected.initial[path[0]] += prob / likelihoods[-1]
            for transition in pairwise(path):
                expected.transition[transition] += prob / likelihoods[-1]
            for emission in zip(path, symbols):
                expected.emission[emission] += prob / likelihoods[-1]
    assert hmm.log10_likelihoods(model, to_ragged(SEQUENCES)) == pytest.approx(
        np.log10(likelihoods)
    )
    for actual_counts, expected_counts in zip(
        hmm.expected_counts(model, to_ragged(SEQUENCES)), expected
    ):
        assert actual_counts == pytest.approx(expected_counts)


def test_unigram_baseline_is_exact_and_hmm_outperforms_it_on_held_out_texts():
    languages = "ka lo mi nu re".split(), "sch ung ei ver keit".split()
    rows = [(n, generate_text(60, n, languages[n % 2])) for n in range(100, 400)]
    train_counts = Counter(
        token for n, text in rows if n % 5 for token in [*tokenize_words(text), None]
    )
    rows += EDGE_CASE_ROWS
    is_held_out = ~F.col("doc_id").between(100, 399) | (F.col("doc_id") % 5 == 0)
    scored = values(
        language_model.train_and_score(
            documents(rows).repartition(3), is_held_out, SMALL_TRAINING_CONFIG
        )
    )

    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    expected = []
    for doc_id, text in rows:
        counts = [train_counts[token] for token in [*tokenize_words(text), None]]
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in counts
        )
        expected.append(
            (
                doc_id,
                len(counts),
                sum(map(bool, counts)),
                train_counts.total(),
                unigram_score,
            )
        )
    for row, expected_row in zip(scored, sort_rows(expected), strict=True):
        assert (row[0], *row[2:6]) == (
            *expected_row[:4],
            pytest.approx(expected_row[4]),
        )
        assert -math.inf < row[6] < 0

    held_out_rows = [row for row in scored if row[0] in range(100, 400, 5)]
    assert (
        sum(row[6] - row[5] for row in held_out_rows)
        / sum(row[2] for row in held_out_rows)
        > 0.2
    )


def test_first_token_probabilities_sum_to_one():
    texts = [(n, generate_text(5, n, ["a", "b", "c"])) for n in range(60)]
    config = TrainingConfig(
        states=1, iterations=1, word_symbols=4, ending_classes=1, common_words=9
    )
    model = language_model.train_language_model(documents(texts), config)
    vocabulary = sorted({word for _, text in texts for word in text.split()})
    test_docs = documents(list(enumerate(["", "unknown", *vocabulary])))
    eos_score, *word_scores = [
        row[-1] for row in values(language_model.score_texts(test_docs, model))
    ]
    assert 10**eos_score + sum(
        10 ** (score - eos_score) for score in word_scores
    ) == pytest.approx(1)
