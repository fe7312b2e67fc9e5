"""Merge pending changes into the effective-dated (SCD Type 2) queue hierarchy history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringtally.sources.folders import write_new
from ringtally.sources.schemas import LEVELS, QUEUE_ATTRIBUTES_SCHEMA

# Sentinel expiration date for a version that is still current.
OPEN_END_DATE = date(2099, 12, 31)


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split changes into valid rows and rejected rows with a ``reason`` column."""
    reason = (
        F.when(F.isnull("vq_name"), "missing_queue")
        .when(F.isnull("change_date"), "missing_date")
        .when(F.col("change_type").isin("set", "retire"), None)
        .otherwise("unknown_type")
    )
    rejected = changes.withColumn("reason", reason).dropna(subset="reason")
    return changes.filter(reason.isNull()), rejected


def apply_changes(attributes: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Apply changes to the queue history and return the distinct versions. This is idempotent.

    A queue's history is overwritten from its earliest change date: versions starting on or after
    that date are dropped, and any version then in effect expires the day before. A ``set`` applies
    until the queue's next change, and a ``retire`` leaves a gap. Changes for the same queue and
    day are deduplicated by keeping the highest ``change_id``.
    """
    change_struct = F.struct(
        "change_id", "change_type", *LEVELS, "included_in_executive_reporting"
    )
    latest_changes = (
        valid_changes.groupBy("vq_name", "change_date")
        .agg(F.max(change_struct).alias("edit"))
        .select("vq_name", "change_date", "edit.*")
    )

    next_change_date = F.lead("change_date").over(
        Window.partitionBy("vq_name").orderBy("change_date")
    )
    new_versions = latest_changes.withColumns(
        {
            "row_effective_dt": F.col("change_date"),
            "row_expiration_dt": F.coalesce(
                F.date_sub(next_change_date, 1), F.lit(OPEN_END_DATE)
            ),
        }
    ).filter(F.col("change_type") == "set")

    cutoff_date = F.col("takeover")
    expiration = F.col("row_expiration_dt")
    queue_cutoffs = valid_changes.groupBy("vq_name").agg(
        F.min("change_date").alias("takeover")
    )
    retained_versions = (
        attributes.join(queue_cutoffs, "vq_name", "left")
        .filter(F.coalesce(F.col("row_effective_dt") < cutoff_date, F.lit(True)))
        .withColumn(
            "row_expiration_dt",
            F.when(expiration >= cutoff_date, F.date_sub(cutoff_date, 1)).otherwise(
                expiration
            ),
        )
    )
    columns = QUEUE_ATTRIBUTES_SCHEMA.names
    return (
        retained_versions.select(*columns)
        .union(new_versions.select(*columns))
        .distinct()
    )


def merge_queue_changes(
    attributes: DataFrame, changes: DataFrame, path: str
) -> DataFrame:
    """Write merged ``history`` and ``rejected`` changes to a new directory; return the history."""
    valid_changes, rejected = split_changes(changes)
    rejected.write.parquet(f"{path}/rejected")
    return write_new(apply_changes(attributes, valid_changes), f"{path}/history")
