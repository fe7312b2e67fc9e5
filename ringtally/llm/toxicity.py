"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Each logistic regression feature is an n-gram's log-scaled count multiplied by the log ratio of its
frequency in toxic and clean texts (Wang and Manning, "Baselines and bigrams"). Regularization then
penalizes discriminative n-grams lightly and all others heavily. Character features also let the
model generalize to inflected and misspelled forms of words seen in training.

Spurious matches accumulate with text length, so features are always measured per passage. A long
training example's counts are normalized to the length of one passage. At inference, a long text
gets the mean odds of its passages, which benign text cannot raise but one highly toxic passage can.

Counting and fitting both run in Spark over all labelled rows. Only the model is collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ringtally.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    unpack,
)
from ringtally.llm.tasks import (
    MIB,
    Batches,
    Columns,
    broadcast_if_small,
    map_batches,
    slice_batches,
    apply_text_udf,
    select_texts,
)
from ringtally.sources.folders import materialize

HASH_FACTOR = np.uint32(0x9E3779B1)
FILTER_SHIFT = 10
ALL_TEXTS_SENTINEL = -1
SPARSE_VECTOR = 0
THRESHOLD = 0.5

# Hashing uses well over 100 bytes of memory per character.
SLICE_BYTES = MIB // 4
CHARACTERS_AT_ONCE = 2 * SLICE_BYTES
SLICES_PER_MERGE = 2
MAX_PENDING_NGRAMS = 1_500_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    An n-gram is selected as a feature if its G statistic against the label is at least
    ``min_evidence``, by default the 0.1% significance level. Only the top ``max_features`` are
    kept, to bound the model size. Toxic examples are the minority class, so each is weighted by
    ``toxic_weight`` in the regression.
    """

    orders: tuple[int, ...] = (3, 4, 5, 6)
    passage_characters: int = 1000
    smoothing: float = 0.25
    min_evidence: float = 10.83
    max_features: int = 10_000
    toxic_weight: float = 3.0
    penalty: float = 20.0
    max_iterations: int = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted n-gram hashes and the log odds that one occurrence of each adds."""

    training: TrainingConfig
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        passages = _passage_sizes(texts, self.training.passage_characters)
        indices, counts = _extract_features(
            texts, self.training.orders, self.features, passages.values
        )
        terms = np.log2(1 + counts) * self.weights[indices.values]
        logits = (
            np.bincount(indices.owners, terms, len(passages.values)) + self.intercept
        )
        log_odds = np.logaddexp.reduceat(logits, passages.offsets[:-1]) - np.log(
            passages.lengths
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    def score(self, text: Column | str = "text") -> Column:
        """Return each full text's toxicity probability as a column. Nulls score as empty text."""
        return apply_text_udf(self.probabilities, "double", text, SLICE_BYTES)


def _passage_sizes(texts: pa.Array, max_chars: int) -> RaggedArray:
    """Return the sizes that split each text evenly into the fewest passages within ``max_chars``.

    The sizes include one padding space at each end of the text.
    """
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + 2
    counts = -(-lengths // max_chars)
    return RaggedArray(
        concat_ranges(lengths, counts) // np.repeat(counts, counts),
        lengths_to_offsets(counts),
    )


def _extract_ngrams(
    texts: pa.Array,
    orders: tuple[int, ...],
    wanted: np.ndarray | None = None,
    passage_sizes: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage indices, hashes and counts of n-grams that pass the ``wanted`` filter.

    An n-gram belongs to the passage it starts in. Without ``passage_sizes``, each text is one
    passage.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    code_points = np.frombuffer(
        unpack(padded).values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    code_points = np.maximum(code_points, ord(" "))
    text_ids = parent_indices(pc.utf8_length(padded).to_numpy())
    passage_ids = text_ids if passage_sizes is None else parent_indices(passage_sizes)
    partial_counts = []
    for start in range(0, len(code_points), CHARACTERS_AT_ONCE):
        block = slice(start, start + CHARACTERS_AT_ONCE + max(orders) - 1)
        keys = _ngram_keys(
            code_points[block], text_ids[block], passage_ids[block], orders, wanted
        )
        partial_counts.append(_count_unique_keys(keys))
    keys, counts = map(np.concatenate, zip(*partial_counts))
    if len(partial_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _ngram_keys(
    code_points: np.ndarray,
    text_ids: np.ndarray,
    passage_ids: np.ndarray,
    orders: tuple[int, ...],
    wanted: np.ndarray | None,
) -> np.ndarray:
    """Return ``passage_id << 32 | hash`` for each n-gram starting in the block, within one text."""
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for order in range(1, max(orders) + 1):
        hashes = (hashes[:-1] ^ code_points[order - 1 :]) * HASH_FACTOR
        hashes ^= hashes >> 15
        if order in orders:
            mask = text_ids[: len(hashes)] == text_ids[order - 1 :]
            mask[CHARACTERS_AT_ONCE:] = False
            if wanted is not None:
                mask &= wanted[hashes >> FILTER_SHIFT]
            keys.append(passage_ids[: len(hashes)][mask] << 32 | hashes[mask])
    return np.concatenate(keys)


def _count_unique_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and their counts. Sorts ``keys`` in place."""
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _extract_features(
    texts: pa.Array,
    orders: tuple[int, ...],
    features: np.ndarray,
    passage_sizes: np.ndarray | None = None,
) -> tuple[RaggedArray, np.ndarray]:
    """Return each passage's n-grams as sorted indices into ``features``, with their counts."""
    hash_filter = np.zeros(1 << (32 - FILTER_SHIFT), bool)
    hash_filter[features >> FILTER_SHIFT] = True
    passage_ids, hashes, counts = _extract_ngrams(
        texts, orders, hash_filter, passage_sizes
    )
    indices = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    is_feature = features[indices] == hashes
    n_passages = len(texts if passage_sizes is None else passage_sizes)
    offsets = lengths_to_offsets(
        np.bincount(passage_ids[is_feature], minlength=n_passages)
    )
    return RaggedArray(indices[is_feature], offsets), counts[is_feature]


class _NgramCounter:
    """Running counts keyed by n-gram hash, with the text's label appended as the lowest bit."""

    def __init__(self) -> None:
        self.keys = np.array([2 * ALL_TEXTS_SENTINEL])
        self.counts = np.array([0])

    def add(self, keys: np.ndarray) -> None:
        """Increment the count for each occurrence of a key."""
        keys, counts = _count_unique_keys(keys)
        indices = np.searchsorted(self.keys, keys, side="right")
        exists = self.keys[indices - 1] == keys
        self.counts[indices[exists] - 1] += counts[exists]
        self.keys = np.insert(self.keys, indices[~exists], keys[~exists])
        self.counts = np.insert(self.counts, indices[~exists], counts[~exists])

    def columns(self) -> Columns:
        """Return the n-gram hash, toxic count and clean count columns."""
        label = self.keys & 1
        return self.keys >> 1, self.counts * label, self.counts * (1 - label)


def _ngram_counts(examples_df: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """Compute n-gram document frequencies by class. ``ALL_TEXTS_SENTINEL`` holds the totals."""

    def extract_labelled_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        text_ids, hashes, _ = _extract_ngrams(batch["text"], orders)
        label = batch["label"].to_numpy().astype(np.int64)
        return np.concatenate(
            [2 * hashes + label[text_ids], 2 * ALL_TEXTS_SENTINEL + label]
        )

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        counter = _NgramCounter()
        for slices in batched(
            slice_batches(batches, max_bytes=SLICE_BYTES), SLICES_PER_MERGE
        ):
            counter.add(
                np.concatenate([extract_labelled_ngrams(batch) for batch in slices])
            )
            if len(counter.keys) >= MAX_PENDING_NGRAMS:
                yield counter.columns()
                counter = _NgramCounter()
        yield counter.columns()

    partial_df = map_batches(
        examples_df, count_ngrams, "ngram long, toxic long, clean long"
    )
    return partial_df.groupBy("ngram").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )


def _g_statistic(n_toxic: int, n_clean: int) -> Column:
    """Compute the G statistic of an n-gram's 2x2 contingency table of presence and label."""

    def entropy(*counts: Column) -> Column:
        total = sum(counts)
        return sum(F.when(n > 0, -n * F.log(n / total)).otherwise(0.0) for n in counts)

    toxic, clean = F.col("toxic"), F.col("clean")
    conditional_entropy = entropy(toxic, clean) + entropy(
        n_toxic - toxic, n_clean - clean
    )
    return 2 * (entropy(F.lit(n_toxic), F.lit(n_clean)) - conditional_entropy)


def _scaled_vectors(
    examples_df: DataFrame,
    config: TrainingConfig,
    features: np.ndarray,
    log_ratios: np.ndarray,
) -> DataFrame:
    def vectorize(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, max_bytes=SLICE_BYTES):
            indices, counts = _extract_features(batch["text"], config.orders, features)
            n_passages = (
                pc.utf8_length(batch["text"]).to_numpy() / config.passage_characters
            )
            log_counts = np.log2(1 + counts / np.maximum(n_passages, 1)[indices.owners])
            scaled = RaggedArray(
                log_counts * log_ratios[indices.values], indices.offsets
            )
            rows = zip(indices.lists(), scaled.lists())
            yield [
                batch["label"],
                [(SPARSE_VECTOR, len(features), *row) for row in rows],
            ]

    schema = StructType().add("label", DoubleType()).add("features", VectorUDT())
    weight = F.when(F.col("label") == 1, config.toxic_weight).otherwise(1.0)
    return map_batches(examples_df, vectorize, schema).withColumn("weight", weight)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other labels and null ids are ignored. An id with conflicting labels counts as toxic, and every
    document row with a labelled id is a training example. If no n-gram separates the classes, for
    instance because one class is missing, the model predicts the smoothed toxic class prior for
    every text. That prior is 1/3 if there are no examples.
    """
    labels_df = (
        labels.select(
            F.col("doc_id").cast("long"), F.col("toxic").cast("double").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    examples_df = select_texts(docs).join(
        broadcast_if_small(materialize(labels_df)), "doc_id"
    )

    counts_df = _ngram_counts(examples_df, config.orders)
    is_total = F.col("ngram") == ALL_TEXTS_SENTINEL
    # Drop n-grams that occur in only one text, since they do not generalize.
    counts_df = materialize(
        counts_df.filter((F.col("toxic") + F.col("clean") > 1) | is_total)
    )
    _, n_toxic, n_clean = counts_df.filter(is_total).first() or (
        ALL_TEXTS_SENTINEL,
        0,
        0,
    )
    top_ngrams = (
        counts_df.withColumn("evidence", _g_statistic(n_toxic, n_clean))
        .filter((F.col("evidence") >= config.min_evidence) & ~is_total)
        .orderBy(F.desc("evidence"), "ngram")
        .limit(config.max_features)
        .collect()
    )
    if not top_ngrams:
        empty = np.empty(0, np.int64)
        prior_log_odds = math.log((n_toxic + 1) / (n_clean + 2))
        return ToxicityModel(config, empty, empty.astype(float), prior_log_odds)

    features, toxic_counts, clean_counts = np.array(
        sorted(row[:3] for row in top_ngrams)
    ).T
    # Smoothing is proportional to class size, so it shrinks a rare n-gram's log ratio towards 0.
    alpha = config.smoothing / min(n_toxic, n_clean)
    log_ratios = np.log(
        (toxic_counts / n_toxic + alpha) / (clean_counts / n_clean + alpha)
    )
    lr_model = LogisticRegression(
        regParam=config.penalty / (n_toxic + n_clean),
        maxIter=config.max_iterations,
        standardization=False,
        weightCol="weight",
    ).fit(materialize(_scaled_vectors(examples_df, config, features, log_ratios)))
    weights = lr_model.coefficients.toArray() * log_ratios
    return ToxicityModel(config, features, weights, lr_model.intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.filter(model.score() < threshold)
