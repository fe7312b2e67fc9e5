"""Classify queues for reporting by name and organisation hierarchy.

All matching is case-insensitive but whitespace-sensitive, and nulls never match.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringtally.functions.cleansing import UNKNOWN
from ringtally.rules import ANY_VALUE, CUSTOMER_SERVICE, RULES, LobRule, Rules
from ringtally.sources.schemas import LEVELS

CUSTOMER_SERVICE_SEGMENT = "custsrvc"

# Queue names end in a suffix such as "_ENG", which is excluded from function keyword matching.
NAME_SUFFIX_LENGTH = 4


def contains_any(text: Column, *keywords: str) -> Column:
    """Check whether the text contains any keyword, ignoring case. Keywords must be lowercase."""
    lowercase_text = F.lower(text)
    return reduce(
        operator.or_, [lowercase_text.contains(word) for word in keywords], F.lit(False)
    )


def matches_rule_organisation(lob_rules: Sequence[LobRule]) -> Column:
    """Check whether the version's ``level_1`` is listed in any rule."""
    return F.lower("level_1").isin(
        sorted({name for rule in lob_rules for name in rule.level_1})
    )


def _matches_rule(rule: LobRule) -> Column:
    conditions = [
        F.isnotnull(level) if values == ANY_VALUE else F.lower(level).isin(*values)
        for level in LEVELS
        if (values := getattr(rule, level))
    ]
    return reduce(operator.and_, conditions)


def classify_lob(lob_rules: Sequence[LobRule]) -> Column:
    """Return the bucket of the first rule matching ``level_1`` to ``level_4``, or null."""
    return F.coalesce(*[F.when(_matches_rule(rule), rule.bucket) for rule in lob_rules])


def resolve_lob(bucket: Column, sector: Column) -> Column:
    """Return the reported line of business, splitting customer service by client sector."""
    sector_or_unknown = F.when(sector != "-", sector).otherwise(UNKNOWN)
    return F.when(bucket == CUSTOMER_SERVICE, sector_or_unknown).otherwise(bucket)


def callcenter_segment(bucket: Column) -> Column:
    """Tag customer service rows so they can still be aggregated after the split by sector."""
    return F.when(bucket == CUSTOMER_SERVICE, CUSTOMER_SERVICE_SEGMENT)


def lob_columns() -> dict[str, Column]:
    """Derive ``lob`` and ``callcenter_segment`` from ``lobbucket`` and ``ent_sector``."""
    bucket = F.col("lobbucket")
    return {
        "lob": resolve_lob(bucket, F.col("ent_sector")),
        "callcenter_segment": callcenter_segment(bucket),
    }


def classify_queue_function(
    queue_name: Column, fallback: Column, rules: Rules = RULES
) -> Column:
    """Return the highest-priority function keyword in the queue name, or ``fallback``."""
    stem = F.lower(F.left(queue_name, F.length(queue_name) - NAME_SUFFIX_LENGTH))
    matches = [F.when(stem.contains(word), word) for word in rules.function_words]
    return F.coalesce(*matches, fallback)
