"""Score texts with a hidden Markov language model trained on the corpus itself.

Texts are ASCII-lowercased, split into words and terminated with an end token. Each state emits a
symbol: either a frequent word or a suffix class of the remaining words. A suffix class then emits
one of its words, in proportion to that word's smoothed count, or the unknown word. This assigns a
proper probability to every text and keeps the broadcast size fixed as the vocabulary grows.

The full word counts stay in a DataFrame. Tasks look up common words in a size-limited broadcast and
only the rest are joined to the counts, so frequent words never become hot keys in a shuffle.
"""

from __future__ import annotations

import logging
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.llm import hmm
from ringtally.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges, unpack
from ringtally.llm.tasks import (
    MIB,
    Batches,
    Columns,
    map_batches,
    slice_batches,
    select_texts,
)
from ringtally.sources.folders import materialize

logger = logging.getLogger(__name__)

# Cannot collide with a real word, since words are lowercased.
END = "END"
SMOOTHING_PSEUDOCOUNT = 0.1
SUFFIX_LENGTH = 3
MAX_COMMON_WORD_LENGTH = 64

TEXT_SLICE_BYTES = 6 * MIB
MAX_PENDING_WORDS = 1_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Baum-Welch reads every training token, in segments of ``segment_tokens`` to bound memory usage;
    scoring does not segment. ``common_words`` limits the broadcast size without affecting results.
    """

    states: int = 12
    iterations: int = 6
    word_symbols: int = 8192
    ending_classes: int = 4096
    common_words: int = 1 << 18
    segment_tokens: int = 256
    prior_tokens: float = 1000.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.word_symbols <= min(
            self.common_words, (1 << 16) - self.ending_classes
        ):
            raise ValueError(
                "word symbols must be common words, and all symbols fit 16 bits"
            )


@dataclass(frozen=True)
class Vocabulary:
    """Training word counts, the most frequent words, and the smoothed count of each symbol."""

    counts: DataFrame
    common: pa.Table
    masses: np.ndarray
    ending_classes: int
    tokens: int
    distinct: int


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and the hidden Markov model over its symbols."""

    vocabulary: Vocabulary
    states: hmm.Hmm


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return the flattened tokens with per-text offsets."""
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), END, " ")
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return token_lists.flatten(), lengths_to_offsets(
        token_lists.value_lengths().to_numpy()
    )


def _count_words(batches: Batches) -> Iterator[Columns]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.Array]:
        groups = pa.concat_tables(tables).group_by("values", use_threads=False)
        return [
            column.combine_chunks()
            for column in groups.aggregate([("counts", "sum")]).columns
        ]

    pending: list[pa.Table] = []
    for batch in slice_batches(batches, max_bytes=TEXT_SLICE_BYTES):
        pending.append(
            pa.Table.from_struct_array(_tokens(batch["text"])[0].value_counts())
        )
        if sum(map(len, pending)) >= MAX_PENDING_WORDS:
            yield merge_counts(pending)
            pending = []
    if pending:
        yield merge_counts(pending)


def count_vocabulary(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Vocabulary:
    """Build a vocabulary by counting every token in the documents."""
    partial_counts = map_batches(
        select_texts(docs).select("text"), _count_words, "word string, n long"
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))

    suffix_class = (
        F.crc32(F.right("word", F.lit(SUFFIX_LENGTH))) % config.ending_classes
    )
    class_stats = counts.groupBy(suffix_class).agg(F.sum("n"), F.count("*")).collect()
    token_counts, distinct_counts = np.zeros((2, config.ending_classes), np.int64)
    for class_id, *totals in class_stats:
        token_counts[class_id], distinct_counts[class_id] = totals
    total_tokens = int(token_counts.sum())
    total_distinct = int(distinct_counts.sum())

    common = _most_frequent_words(counts, config.common_words)
    top_words = common.slice(0, config.word_symbols)
    top_word_classes = _suffix_classes(
        top_words["word"].combine_chunks(), config.ending_classes
    )
    np.subtract.at(token_counts, top_word_classes, top_words["n"].to_numpy())
    np.subtract.at(distinct_counts, top_word_classes, 1)
    # Each suffix class also reserves a pseudocount for the unknown word.
    masses = (
        np.concatenate(
            [
                token_counts + SMOOTHING_PSEUDOCOUNT * distinct_counts,
                top_words["n"].to_numpy(),
            ]
        )
        + SMOOTHING_PSEUDOCOUNT
    )
    return Vocabulary(
        counts, common, masses, config.ending_classes, total_tokens, total_distinct
    )


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent short words, using a histogram pass to avoid sorting rare ones."""
    short_words = counts.filter(F.octet_length("word") <= MAX_COMMON_WORD_LENGTH)
    histogram = short_words.groupBy(F.floor(F.log2("n"))).count().collect()
    min_count, num_words = 1, 0
    for magnitude, bin_count in sorted(histogram, reverse=True):
        if num_words < limit:
            min_count = 1 << magnitude
            num_words = num_words + bin_count
    return (
        short_words.filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(limit)
        .toArrow()
    )


def _suffix_classes(words: pa.Array, num_classes: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH).dictionary_encode()
    class_ids = [
        zlib.crc32(suffix.encode()) % num_classes
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(class_ids, np.int64)[suffixes.indices.to_numpy()]


def _encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, held_out: Column
) -> DataFrame:
    """Encode each text as symbols, with its partial log-count sums and a list of its rare words."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.common, vocabulary.masses)
    )
    num_classes = vocabulary.ending_classes

    def encode_symbols(batches: Batches) -> Iterator[Columns]:
        common, masses = broadcast_vocab.value
        common_words = common["word"].combine_chunks()
        log_counts = np.append(
            np.log10(common["n"].to_numpy() + SMOOTHING_PSEUDOCOUNT), 0
        )
        for batch in slice_batches(batches, max_bytes=TEXT_SLICE_BYTES):
            words, offsets = _tokens(batch["text"])
            ranks = (
                pc.index_in(words, common_words).fill_null(len(common_words)).to_numpy()
            )
            symbols = ranks + num_classes
            is_rare = ranks == len(common_words)
            uses_suffix_class = symbols >= len(masses)
            symbols[uses_suffix_class] = _suffix_classes(
                words.filter(uses_suffix_class), num_classes
            )
            yield [
                batch["doc_id"],
                batch["held_out"],
                np.diff(offsets),
                np.add.reduceat(log_counts[ranks], offsets[:-1]),
                np.add.reduceat(np.log10(masses)[symbols], offsets[:-1]),
                RaggedArray(symbols.astype("<u2"), offsets).to_binary(),
                RaggedArray(
                    words.filter(is_rare), lengths_to_offsets(is_rare)[offsets]
                ).to_list_array(),
            ]

    schema = (
        "doc_id long, held_out boolean, n_tokens long, common_logs double, mass_logs double,"
        " symbols binary, rare_words array<string>"
    )
    encoded = map_batches(
        select_texts(docs, held_out.alias("held_out")), encode_symbols, schema
    )
    return materialize(encoded.withColumn("row", F.monotonically_increasing_id()))


def _expected_counts(
    encoded: DataFrame, model: hmm.Hmm, segment_tokens: int
) -> hmm.Hmm:
    """Run the E-step: sum expected counts within each task, then aggregate across tasks."""
    num_states, num_symbols = model.emission.shape
    float32_model = hmm.Hmm(*(param.astype(np.float32) for param in model))

    def accumulate_counts(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros((num_states, 1 + num_states + num_symbols))
        for batch in slice_batches(batches, "symbols"):
            texts = unpack(batch["symbols"], "<u2")
            num_segments = -(-texts.lengths // segment_tokens)
            starts = (
                np.repeat(texts.offsets[:-1], num_segments)
                + concat_ranges(0, num_segments) * segment_tokens
            )
            segments = RaggedArray(texts.values, np.append(starts, len(texts.values)))
            totals += np.column_stack(hmm.expected_counts(float32_model, segments))
        nonzero_events = np.flatnonzero(totals.any(axis=0))
        yield [nonzero_events, *totals[:, nonzero_events].astype(np.float32)]

    state_cols = [f"state_{state}" for state in range(num_states)]
    schema = ", ".join(["event int", *(f"{name} float" for name in state_cols)])
    event_counts = (
        map_batches(encoded.select("symbols"), accumulate_counts, schema)
        .groupBy("event")
        .sum(*state_cols)
    )
    events, *counts = (column.to_numpy() for column in event_counts.toArrow().columns)
    totals = np.zeros((num_states, 1 + num_states + num_symbols))
    totals[:, events] = counts
    return hmm.Hmm(
        totals[:, 0], totals[:, 1 : 1 + num_states], totals[:, 1 + num_states :]
    )


def _baum_welch(
    encoded: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> LanguageModel:
    frequencies = vocabulary.masses / vocabulary.masses.sum()
    model = hmm.Hmm.starting_point(config.states, frequencies, config.seed)
    for iteration in range(config.iterations):
        counts = _expected_counts(encoded, model, config.segment_tokens)
        model = counts.maximised(frequencies, config.prior_tokens)
        logger.info(
            "Baum-Welch iteration %d of %d done", iteration + 1, config.iterations
        )
    return LanguageModel(vocabulary, model)


def _score_encoded_texts(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    vocabulary = model.vocabulary
    hmm_params = model.states

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            log_likelihoods = hmm.log10_likelihoods(
                hmm_params, unpack(batch["symbols"], "<u2")
            )
            yield [*batch.drop_columns("symbols").columns, log_likelihoods]

    rare_word_stats = (
        encoded.select("row", F.explode("rare_words").alias("word"))
        .join(vocabulary.counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING_PSEUDOCOUNT)).alias(
                "rare_logs"
            ),
            F.count_if(F.col("n").isNull()).alias("unknown"),
        )
    )
    schema = (
        encoded.drop("symbols", "rare_words")
        .withColumn("symbol_logs", F.lit(0.0))
        .schema
    )
    log_count_sum = F.col("common_logs") + F.col("rare_logs")
    total_mass = vocabulary.tokens + SMOOTHING_PSEUDOCOUNT * (vocabulary.distinct + 1)
    return (
        map_batches(encoded.drop("rare_words"), score_batches, schema)
        .join(rare_word_stats, "row", "left")
        .fillna(0, ["rare_logs", "unknown"])
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_tokens") - F.col("unknown")).alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (log_count_sum - F.col("n_tokens") * math.log10(total_mass)).alias(
                "base_score"
            ),
            (log_count_sum - F.col("mass_logs") + F.col("symbol_logs")).alias("score"),
        )
    )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on all rows, including duplicates. With empty input, every word is unknown."""
    vocabulary = count_vocabulary(docs, config)
    return _baum_welch(
        _encode_texts(docs, vocabulary, F.lit(False)), vocabulary, config
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``score`` (the log10 probability of its full text) and token counts.

    ``base_score`` is the unigram baseline, with 0.1 added to every count, including that of the
    unknown word. ``n_known`` counts the tokens seen in training. A null or blank text is scored as
    just the end token. Rows with null or duplicate IDs are scored individually.
    """
    return _score_encoded_texts(
        _encode_texts(docs, model.vocabulary, F.lit(True)), model
    ).drop("held_out")


def train_and_score(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score all rows as in ``score_texts``.

    Texts are encoded once for both steps. Rows with a null ``held_out`` are excluded from training.
    """
    vocabulary = count_vocabulary(docs.filter(~held_out), config)
    encoded = _encode_texts(docs, vocabulary, held_out)
    return _score_encoded_texts(
        encoded, _baum_welch(encoded.filter(~F.col("held_out")), vocabulary, config)
    )
