"""Detect benchmark items in documents to keep evaluation data out of the training set.

For each distinct item length, a window of that length slides over every document one word at a
time. Each window's SimHash is looked up in a Hamming index of the items of that length, and
candidates within the radius are verified by the exact weighted Jaccard similarity of the two bags
of shingles. Case and punctuation are ignored. Shingles are weighted by the byte length of their
words, so sequences of short function words contribute little.

A prefilter skips fingerprinting only for windows that cannot pass verification because too little
of their shingle weight occurs anywhere in the benchmark. Documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.llm import simhash
from ringtally.llm.arrays import lengths_to_offsets, concat_ranges
from ringtally.llm.tasks import MIB, ROW_BYTES, apply_text_udf, text_or_empty
from ringtally.llm.words import extract_alphanumeric_words, shingles
from ringtally.sources.folders import materialize

MATCHES_SCHEMA = (
    "array<struct<item_id: long, similarity: double, first_word: long, n_words: long>>"
)
WINDOW_FIELDS = {"first_word": pa.int64(), "n_words": pa.int64()}
MATCH_TYPE = pa.struct(
    {"item_id": pa.int64(), "similarity": pa.float64(), **WINDOW_FIELDS}
)

SHINGLES_AT_ONCE = 1 << 16
SLOTS_PER_SHINGLE = 16


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching document windows against benchmark items.

    A window with a similarity of exactly 0.75 differs from its item in about 11 of 64 bits, and
    falls within a Hamming radius of 19 with over 99% probability. The benchmark is indexed in
    partitions of about ``part_bytes`` of text, which bounds the size of each broadcast. Each pass
    over the documents searches ``parts_per_pass`` partitions, which bounds task memory. Neither
    setting affects the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 19
    part_bytes: int = 8 * MIB
    parts_per_pass: int = 4


@dataclass(frozen=True)
class Bags:
    """Flattened weighted shingles for a batch of texts. Texts shorter than a shingle have none."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build weighted shingles of ``shingle_size`` words for each text."""
        words = extract_alphanumeric_words(texts)
        all_shingles = shingles(words, shingle_size)
        counts = np.maximum(np.diff(words.offsets) - shingle_size + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        byte_offsets = lengths_to_offsets(words.sizes)
        hashes = all_shingles.values[np.repeat(counts > 0, all_shingles.lengths)]
        return cls(
            hashes,
            byte_offsets[starts + shingle_size] - byte_offsets[starts],
            lengths_to_offsets(counts),
        )

    def bag(self, start: int, stop: int) -> dict[int, int]:
        """Return the total weight of each distinct shingle in ``[start, stop)``."""
        totals: dict[int, int] = {}
        for key, weight in zip(
            self.hashes[start:stop].tolist(), self.weights[start:stop].tolist()
        ):
            totals[key] = totals.get(key, 0) + weight
        return totals


def weighted_jaccard(left: dict[int, int], right: dict[int, int]) -> float:
    """Return the sum of per-key minimum weights divided by the sum of per-key maximum weights."""
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


class BenchmarkIndex:
    """Index of one benchmark partition: item fingerprints grouped by length, and their shingles."""

    def __init__(
        self, item_ids: list[int | None], texts: pa.Array, overlap: OverlapConfig
    ) -> None:
        self._overlap = overlap
        self._bags = Bags.of(texts, overlap.shingle_words)
        nonempty_indices = np.flatnonzero(np.diff(self._bags.offsets))
        self._ids = [item_ids[item_idx] for item_idx in nonempty_indices]
        self._starts, self._stops = (
            self._bags.offsets[nonempty_indices],
            self._bags.offsets[nonempty_indices + 1],
        )
        self._sizes, length_groups = np.unique(
            self._stops - self._starts, return_inverse=True
        )
        fingerprints = _window_fingerprints(self._bags, self._starts, self._stops)
        self._index = simhash.HammingIndex.build(
            fingerprints, length_groups, overlap.radius
        )
        prefix_bits = (SLOTS_PER_SHINGLE * len(self._bags.hashes) + 1).bit_length()
        self._shift = np.uint64(64 - prefix_bits)
        self._seen = np.zeros(1 << prefix_bits, bool)
        self._seen[self._bags.hashes >> self._shift] = True

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's matching items with their most similar window, earliest on ties."""
        shingle_size = self._overlap.shingle_words
        bags = Bags.of(texts, shingle_size)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for length_group, doc_indices, starts, stops in self._windows(bags):
            candidates = self._index.within_radius(
                _window_fingerprints(bags, starts, stops), length_group
            )
            for window_idx, item_idx in zip(*candidates):
                doc_idx = doc_indices[window_idx]
                start = starts[window_idx]
                stop = stops[window_idx]
                item_bag = self._bags.bag(self._starts[item_idx], self._stops[item_idx])
                similarity = weighted_jaccard(bags.bag(start, stop), item_bag)
                best_similarity = best_matches[doc_idx].get(item_idx, (None, 0.0))[1]
                if (
                    similarity >= self._overlap.min_similarity
                    and similarity > best_similarity
                ):
                    word_span = (
                        start - bags.offsets[doc_idx],
                        stop - start + shingle_size - 1,
                    )
                    best_matches[doc_idx][item_idx] = (
                        self._ids[item_idx],
                        similarity,
                        *word_span,
                    )
        return pa.array(
            [list(doc_matches.values()) for doc_matches in best_matches],
            pa.list_(MATCH_TYPE),
        )

    def _windows(
        self, bags: Bags
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(length_group, doc_indices, starts, stops)`` for windows passing the prefilter."""
        seen_weights = np.where(self._seen[bags.hashes >> self._shift], bags.weights, 0)
        # Rounding the threshold down to thousandths may admit extra windows but never drops a match.
        threshold_per_mille = math.floor(1000 * self._overlap.min_similarity)
        cumulative_margin = lengths_to_offsets(
            1000 * seen_weights - threshold_per_mille * bags.weights
        )
        doc_starts = bags.offsets[:-1]
        doc_stops = bags.offsets[1:]
        doc_passes = (doc_stops > doc_starts) & (
            cumulative_margin[doc_stops] >= cumulative_margin[doc_starts]
        )
        for length_group, window_size in enumerate(self._sizes.tolist()):
            starts = np.flatnonzero(
                cumulative_margin[window_size:] >= cumulative_margin[:-window_size]
            )
            doc_indices = np.searchsorted(bags.offsets, starts, side="right") - 1
            in_bounds = starts + window_size <= doc_stops[doc_indices]
            if in_bounds.any():
                yield length_group, doc_indices[in_bounds], starts[in_bounds], starts[
                    in_bounds
                ] + window_size
            # Treat a document shorter than the items as a single window.
            short_docs = np.flatnonzero(
                doc_passes & (doc_stops - doc_starts < window_size)
            )
            if len(short_docs):
                yield length_group, short_docs, doc_starts[short_docs], doc_stops[
                    short_docs
                ]


def _window_fingerprints(
    bags: Bags, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window. ``starts`` and ``stops`` must be in ascending order.

    Votes for shingles shared by overlapping windows are computed only once per batch.
    """
    disjoint_starts = np.maximum(starts, np.concatenate([[0], stops])[:-1])
    cumulative_counts = lengths_to_offsets(stops - disjoint_starts)[1:]
    fingerprints = [np.empty(0, np.uint64)]
    batch_boundaries = (
        np.flatnonzero(np.diff(cumulative_counts // SHINGLES_AT_ONCE)) + 1
    )
    for batch in np.split(np.arange(len(cumulative_counts)), batch_boundaries):
        range_starts = np.concatenate([starts[batch[:1]], disjoint_starts[batch[1:]]])
        shingle_indices = concat_ranges(range_starts, stops[batch] - range_starts)
        votes = simhash.cumulative_votes(
            bags.hashes[shingle_indices], bags.weights[shingle_indices]
        )
        vote_stops = lengths_to_offsets(stops[batch] - range_starts)[1:]
        fingerprints.append(
            simhash.fingerprints(
                votes, vote_stops - (stops[batch] - starts[batch]), vote_stops
            )
        )
    return np.concatenate(fingerprints)


def _build_match_columns(benchmark: DataFrame, overlap: OverlapConfig) -> list[Column]:
    """Build one column per pass, matching ``text`` against that pass's benchmark partitions."""
    items_df = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    )
    num_partitions = math.ceil(total_bytes / overlap.part_bytes)

    def match_partition(partition_id: int) -> Column:
        table = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions)) == partition_id
        ).toArrow()
        index = BenchmarkIndex(
            table["item_id"].to_pylist(), table["text"].combine_chunks(), overlap
        )
        broadcast_index = benchmark.sparkSession.sparkContext.broadcast(index)

        def find_items(texts: pa.Array) -> pa.Array:
            return broadcast_index.value.matches(texts)

        return apply_text_udf(find_items, MATCHES_SCHEMA, "text")

    partition_batches = batched(range(num_partitions), overlap.parts_per_pass)
    return [
        reduce(F.concat, map(match_partition, batch)) for batch in partition_batches
    ]


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    column: str = "matches",
) -> DataFrame:
    """Add or replace ``column`` with the ``benchmark`` items in each text, sorted by ``item_id``.

    Each match includes its ``similarity`` and its window, as a zero-based ``first_word`` and
    ``n_words``. Texts and items that are null or shorter than one shingle never match. Duplicate
    items are reported separately, and items without an ID have a null ``item_id``. All rows of
    ``docs`` are preserved.
    """
    first_pass, *remaining_passes = _build_match_columns(benchmark, overlap)
    annotated_df = docs.withColumn(column, first_pass)
    for matches in remaining_passes:
        annotated_df = materialize(annotated_df).withColumn(
            column, F.concat(column, matches)
        )
    return annotated_df.withColumn(column, F.sort_array(column))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns."""
    first_pass, *remaining_passes = _build_match_columns(benchmark, overlap)
    clean_df = docs.filter(F.size(first_pass) == 0)
    for matches in remaining_passes:
        clean_df = materialize(clean_df).filter(F.size(matches) == 0)
    return clean_df
