"""Deterministic sampling based on the data and a seed, independent of Spark partitioning."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _exponential_draw(*inputs: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(*inputs), 12) + 0.5) / 2.0**52
    return -F.log(uniform)


def get_row_locator(df: DataFrame) -> Column | None:
    """Return a struct of file name and row index, or ``None`` without Parquet file metadata."""
    try:
        metadata = df.metadataColumn("_metadata")
        locator = F.struct(metadata["file_name"], metadata["row_index"])
        df.select(locator)
    except AnalysisException:
        return None
    return locator


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    size: int,
    seed: int,
    address: Column | None = None,
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, adding ``stratum_rows`` and ``weight``.

    Each row gets an exponentially distributed sort key, and the smallest are selected. Given an
    ``address`` (row locator) that distinguishes duplicates, Spark limits each task's rows to
    ``size`` per stratum before any shuffle.

    Without one, duplicates must be counted first, which shuffles all distinct rows. Only the
    smallest sort keys of each set of duplicates are then generated, as order statistics: with ``n``
    copies remaining, the next key is the previous one plus an exponential draw divided by ``n``.
    """
    copy_count = F.col("_copies")
    copy_index = F.col("_copy")
    sort_key = F.aggregate(
        F.sequence(F.lit(0), copy_index),
        F.lit(0.0),
        lambda acc, i: acc + _exponential_draw(F.col("_hash"), i) / (copy_count - i),
    )
    # xxhash64 skips nulls, so null flags distinguish rows with equal values in different columns.
    hash_inputs = F.lit(seed), *df.columns, *map(F.isnull, df.columns)
    if address is None:
        row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
        hashed = row_counts.withColumn("_hash", F.xxhash64(*hash_inputs))
    else:
        hashed = df.withColumns(
            {"_copies": F.lit(1), "_hash": F.xxhash64(*hash_inputs, address)}
        )
    copies_needed = F.least(copy_count, F.lit(size))
    sampled = (
        hashed.withColumn("_copy", F.explode(F.sequence(F.lit(0), copies_needed - 1)))
        .withColumn(
            "_turn", F.row_number().over(Window.partitionBy(*strata).orderBy(sort_key))
        )
        .filter(F.col("_turn") <= size)
        .withColumn("_stratum", F.struct(*strata))
    )
    stratum_sizes = (
        df.groupBy(*strata)
        .agg(F.count("*").alias("stratum_rows"))
        .select(F.struct(*strata).alias("_stratum"), "stratum_rows")
    )
    weight = (F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))).alias(
        "weight"
    )
    return sampled.join(stratum_sizes, "_stratum").select(
        *df.columns, "stratum_rows", weight
    )
