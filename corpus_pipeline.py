"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. Its
result is written to Parquet and read back, so no stage depends on the executors of an earlier one.
To bound executor memory, each stage also lowers the session's two batch size settings, unless
they are already configured. This module belongs to ``ringtally.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from ringtally.llm import (
    decontamination,
    near_duplicates,
    packing,
    pii,
    queries,
    toxicity,
)
from ringtally.llm.tasks import use_small_batches
from ringtally.llm.tokenizing import read_tokenizer
from ringtally.sources.folders import new_work_folder, write_new


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Null text scores as empty."""
    use_small_batches(spark)
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. Rows lacking words or id are not grouped."""
    use_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    use_small_batches(spark)
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars`` for changed texts. All rows are kept."""
    use_small_batches(spark)
    return pii.replace_pii(docs, queries.surrogate_key(spark), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and position. Null text yields only ``END_ID``."""
    use_small_batches(spark)
    tokenizer = read_tokenizer(queries.TRAINING_TOKENIZER)
    packed = packing.pack_documents(
        docs, tokenizer, queries.END_ID, queries.SEQUENCE_TOKENS
    )
    return packing.with_checksum(packed)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    work_dir = new_work_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_new(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
