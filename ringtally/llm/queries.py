"""Run the corpus operators with production settings on a directory of tables."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.llm import (
    decontamination,
    language_model,
    near_duplicates,
    neighbours,
    packing,
    pii,
    prefix_counts,
    token_store,
    toxicity,
)
from ringtally.llm.capture_index import WebArchive
from ringtally.llm.tasks import SMALL_BATCHES
from ringtally.llm.tokenizing import read_tokenizer
from ringtally.session import tuned
from ringtally.sources.folders import materialize, new_work_folder

logger = logging.getLogger(__name__)

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024

COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
RELAXATION = 2.0

SURROGATE_KEY_SETTING = "spark.ringtally.surrogates.secret"
DEMO_SURROGATE_KEY = "for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether a document's id hashes to the fold held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a classifier on ``docs`` and the labels table, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels")
    return toxicity.train_toxicity(docs, labels.filter(~held_out(TOXICITY_FOLDS)))


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate secret. Anyone with it can test guesses of original values."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set; surrogates use a public key", SURROGATE_KEY_SETTING
        )
    return (key or DEMO_SURROGATE_KEY).encode()


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's location, length and checksum."""
    store = token_store.TokenStore(spark, new_work_folder(spark, "tokens"))
    docs = read_table(spark, data_dir, "documents")
    store.write(docs, read_tokenizer(TRAINING_TOKENIZER), END_ID)
    with tuned(spark, SMALL_BATCHES):
        return materialize(token_store.checksums(store.read()))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes, tokens and characters that fit within the token limit."""
    docs = read_table(spark, data_dir, "documents")
    return prefix_counts.prefix_token_counts(
        docs, read_tokenizer(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        prefix_counts.token_count().alias("n_tokens"),
        (prefix_counts.token_count() > TOKEN_LIMIT).alias("over_limit"),
        prefix_counts.max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_model(spark, docs, data_dir).score().alias("score")
    scored = docs.select("doc_id", held_out(TOXICITY_FOLDS).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its checksum and position in a training sequence."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = read_tokenizer(TRAINING_TOKENIZER)
    pieces = packing.cut_documents(docs, tokenizer, END_ID, SEQUENCE_TOKENS)
    piece_metadata = packing.with_checksum(pieces).drop("token_ids")
    return packing.pack_pieces(piece_metadata, SEQUENCE_TOKENS)


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates and return each document with their spans in the new text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced = pii.replace_pii(docs, surrogate_key(spark), spans_column="spans")
    return replaced.withColumn("n_replaced", F.size("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new web archive and look up each page's record by URL."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, new_work_folder(spark, "archive"))
    archive.write(pages, datetime.now(UTC))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return archive.read(pages).select(*columns)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = materialize(neighbours.build_index(vectors))
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.search(index, queries, NUM_NEIGHBOURS, RELAXATION)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, listing the matched items and their positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = decontamination.with_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return annotated.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model and a unigram model."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.train_and_score(docs, held_out(LANGUAGE_MODEL_FOLDS))
