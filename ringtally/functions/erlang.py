"""Estimate staffing requirements with the Erlang C queueing model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The recurrence starts this many multiples of sqrt(traffic) below the traffic. Earlier terms are
# negligible at double precision.
WARM_UP_FACTOR = 10


def agents_needed(
    traffic: Column, handle_seconds: Column, target_level: float, target_seconds: float
) -> Column:
    """Return a struct with the minimum ``agents`` that meet the target and their ``service_level``.

    ``traffic`` is in erlangs and must be positive. The search uses the inverse Erlang B recurrence,
    which avoids factorials and so works for any number of agents. The effect of the initial value
    decays, so only O(sqrt(traffic)) iterations are needed.
    """
    if not 0 < target_level < 1:
        raise ValueError("the target service level must lie strictly between 0 and 1")

    def build_state(agents: Column, inverse_b: Column, level: Column) -> Column:
        return F.struct(
            agents.alias("agents"),
            inverse_b.alias("inverse_b"),
            level.alias("service_level"),
        )

    def next_inverse_b(inverse_b: Column, agents: Column) -> Column:
        return 1 + inverse_b * agents / traffic

    def add_agent(state: Column, agents: Column) -> Column:
        inverse_b = next_inverse_b(state["inverse_b"], agents)
        spare_capacity = agents - traffic
        wait_probability = agents / (spare_capacity * inverse_b + traffic)
        level = 1 - wait_probability * F.exp(
            -spare_capacity * target_seconds / handle_seconds
        )
        target_met = state["service_level"] >= target_level
        return F.when(target_met, state).otherwise(
            build_state(agents, inverse_b, level)
        )

    lower_bound = F.floor(traffic)
    warm_up = F.sequence(
        F.greatest(F.floor(traffic - WARM_UP_FACTOR * F.sqrt(traffic)), F.lit(0)),
        lower_bound,
    )
    initial_state = build_state(
        lower_bound, F.aggregate(warm_up, F.lit(1.0), next_inverse_b), F.lit(0.0)
    )

    # By the Chernoff bound, the wait probability at the upper bound is low enough to meet the target.
    tail_exponent = -math.log(1 - target_level)
    upper_bound = (
        F.ceil(traffic + F.sqrt(2 * tail_exponent * traffic) + tail_exponent) + 1
    )
    return F.aggregate(
        F.sequence(lower_bound + 1, upper_bound), initial_state, add_agent
    )
