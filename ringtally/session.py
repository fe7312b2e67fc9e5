"""Spark session settings for these jobs. They affect performance only, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TUNING_SETTINGS = {
    # Whole-stage codegen over 60 columns yields methods that the JVM JIT-compiles late or never.
    # This limit gives wide operators their own small methods; narrow operators are still fused.
    "spark.sql.codegen.maxFields": "40",
    # If the hierarchy grows too large to broadcast, split skewed queue partitions even when that
    # adds a shuffle to the next join on queue name.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing years of daily partitions is faster with a few tasks than with one per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

STARTUP_SETTINGS = {
    # Recording a Python call site for every expression slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def apply_tuning_defaults(spark: SparkSession) -> None:
    """Apply any ``TUNING_SETTINGS`` that are not already set on the session."""
    for name, value in TUNING_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a tuned session. Master and sizing come from ``spark-submit`` or ``overrides``."""
    settings = {**STARTUP_SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName("ringtally").config(map=settings).getOrCreate()
    apply_tuning_defaults(spark)
    return spark
