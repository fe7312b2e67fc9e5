"""Export the fact table to a warehouse, with control totals for downstream reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField

from ringtally.functions.periods import month_start
from ringtally.sources.folders import write_new
from ringtally.sources.scans import conform_to_schema
from ringtally.sources.schemas import WAIT_COLUMN_RENAMES, DAILY_FACT_SCHEMA


def to_target_layout(df: DataFrame) -> DataFrame:
    """Rename only the wait columns to their warehouse names, such as ``10Sec``."""
    return df.withColumnsRenamed(
        {name: target for target, name in WAIT_COLUMN_RENAMES.items()}
    )


def _control_total_value(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if field.dataType == StringType():
        return F.length(value)
    return F.unix_date(value) if field.dataType == DateType() else value


def control_totals(df: DataFrame) -> DataFrame:
    """Compute non-null counts (``filled_rows``) and a ``total`` per month and column to detect loss.

    Numbers are summed by value, strings by length and dates by days since the Unix epoch. All
    columns are aggregated in one pass, then each monthly row is unpivoted to one row per column.
    """
    column_stats = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("fact_rows"),
            F.count(f"`{field.name}`").alias("filled_rows"),
            F.sum(_control_total_value(field)).alias("total"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    monthly_stats = df.groupBy(month_start()).agg(
        F.array(*column_stats).alias("figures")
    )
    return monthly_stats.select("month", F.inline("figures"))


def export_target_layout(fact: DataFrame, path: str) -> DataFrame:
    """Write the ``rows`` and ``control_totals`` datasets to a new directory and return the totals.

    The totals are computed from the written rows, so they verify the files and not just the source.
    """
    exported = write_new(
        to_target_layout(conform_to_schema(fact, DAILY_FACT_SCHEMA)), f"{path}/rows"
    )
    return write_new(control_totals(exported), f"{path}/control_totals")
