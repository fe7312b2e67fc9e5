"""Restate stored fact rows for days whose source intervals are no longer available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.dates import DateWindow
from ringtally.functions.classification import lob_columns
from ringtally.functions.cleansing import scrubbed_clients
from ringtally.operators import hierarchy
from ringtally.operators.ranges import join_effective_dated
from ringtally.plans.refresh import Mart
from ringtally.rules import RULES, Rules
from ringtally.sources.folders import materialize


def with_restated_lob(
    fact: DataFrame,
    attributes: DataFrame,
    rules: Rules = RULES,
    like_refresh: bool = False,
) -> DataFrame:
    """Recompute ``lob`` from the hierarchy bucket in effect for each row's queue and date.

    The row count is preserved: if several buckets match, the first alphabetically is used, and if
    none match, ``lob`` is null. By default ``lob`` is set to the bucket itself, using only versions
    whose top three levels are populated and that are not under the agent help line. With
    ``like_refresh``, all eligible versions are used, customer service is split by sector and
    ``callcenter_segment`` is also recomputed, so no stale line of business remains.
    """
    dimension = hierarchy.build_lob_dimension(attributes, rules)
    restated_columns = lob_columns()
    if not like_refresh:
        is_eligible = (F.lower("level_2") != rules.agent_help_word) & F.isnotnull(
            "level_3"
        )
        dimension = dimension.filter(is_eligible)
        restated_columns = {"lob": F.col("lobbucket")}
    # Materialize the timeline so Spark knows its size; otherwise the join shuffles the fact table.
    timeline = materialize(hierarchy.build_single_bucket_timeline(dimension))
    return (
        join_effective_dated(fact, timeline)
        .withColumns(restated_columns)
        .drop("lobbucket")
    )


def restate_lob(
    attributes: DataFrame,
    mart: Mart,
    window: DateWindow,
    rules: Rules = RULES,
    like_refresh: bool = False,
) -> None:
    """Apply :func:`with_restated_lob` to a stored window. Refreshes never do this automatically."""
    restated = with_restated_lob(
        mart.fact.read([window]), attributes, rules, like_refresh
    )
    mart.publish(restated, [window], "restate lob")


def scrub_stored_clients(mart: Mart, window: DateWindow) -> None:
    """Remove unwanted characters from client names in a stored date window."""
    mart.fact.update_date_range(window, scrubbed_clients())
    mart.summarise([window], "scrub clients")
