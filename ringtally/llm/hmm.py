"""The forward-backward algorithm for hidden Markov models, vectorized over many sequences.

Sequences are sorted by descending length, so those active at a step are the leading columns of
one matrix. The forward variables are rescaled to sum to 1 at each step, and the log scaling factors
sum to the exact log likelihood for any sequence length (Rabiner's tutorial, section V).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ringtally.llm.arrays import RaggedArray

SELF_TRANSITION_PROB = 0.95


class Hmm(NamedTuple):
    """Initial state, transition and emission probabilities, or their expected counts."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def starting_point(cls, num_states: int, frequencies: np.ndarray, seed: int) -> Hmm:
        """Create an initial model with sticky states and randomly perturbed symbol frequencies.

        Sticky states pool evidence across many tokens, so they differentiate in a few iterations.
        """
        noise = np.random.default_rng(seed).lognormal(
            0, 0.5, (num_states, len(frequencies))
        )
        transition = (
            SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transition,
            _normalise(frequencies * noise),
        )

    def maximised(self, frequencies: np.ndarray, prior_tokens: float) -> Hmm:
        """Run the Baum-Welch M-step on these counts, with smoothing to avoid zero probabilities."""
        emission = _normalise(self.emission + prior_tokens * frequencies)
        return Hmm(
            _normalise(self.initial + 1), _normalise(self.transition + 1), emission
        )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _forward(
    model: Hmm, sequences: RaggedArray, order: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's symbols, emission probabilities, forward variables and scaling factors."""
    starts = sequences.offsets[order]
    lengths = sequences.lengths[order]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0)), side="left"
    )
    predicted = model.initial[:, None]
    transition_t = np.ascontiguousarray(model.transition.T)
    for step, num_active in enumerate(active_counts.tolist()):
        symbols = sequences.values[starts[:num_active] + step]
        emission_probs = model.emission.take(symbols, axis=1)
        alpha = predicted[:, :num_active] * emission_probs
        scale = alpha.sum(axis=0)
        alpha /= scale
        yield symbols, emission_probs, alpha, scale
        predicted = transition_t @ alpha


def log10_likelihoods(model: Hmm, sequences: RaggedArray) -> np.ndarray:
    """Return the base-10 log likelihood of each sequence, marginalised over all state paths."""
    order = np.argsort(-sequences.lengths, kind="stable")
    log_likelihoods = np.zeros(len(order))
    for *_, scale in _forward(model, sequences, order):
        log_likelihoods[: len(scale)] += np.log10(scale)
    return log_likelihoods[np.argsort(order)]


def expected_counts(model: Hmm, sequences: RaggedArray) -> Hmm:
    """Run the Baum-Welch E-step. Requires at least one non-empty sequence."""
    steps = list(
        _forward(model, sequences, np.argsort(-sequences.lengths, kind="stable"))
    )
    num_states, vocab_size = model.emission.shape
    transition_sums = np.zeros((num_states, num_states))
    weighted_beta = np.empty((num_states, 0), model.emission.dtype)
    for _, emission_probs, alpha, scale in reversed(steps):
        active_next = slice(weighted_beta.shape[1])
        beta = model.transition @ weighted_beta
        transition_sums += alpha[:, active_next] @ weighted_beta.T
        alpha[:, active_next] *= beta
        emission_probs[:, active_next] *= beta
        weighted_beta = np.divide(emission_probs, scale, out=emission_probs)
    symbols = np.concatenate([step[0] for step in steps]).astype(np.intp)
    posteriors = np.concatenate([step[2] for step in steps], axis=1)
    emission_counts = np.array(
        [np.bincount(symbols, posterior, vocab_size) for posterior in posteriors]
    )
    return Hmm(
        steps[0][2].sum(axis=1, dtype=float),
        transition_sums * model.transition,
        emission_counts,
    )
