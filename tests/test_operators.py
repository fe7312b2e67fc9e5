"""Tests comparing the generic operators with brute-force results on adversarial inputs."""

from collections import Counter
from datetime import datetime
from itertools import accumulate, combinations, groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from ringtally.audits.source import resent_intervals
from ringtally.dates import ONE_DAY
from ringtally.operators.deliveries import latest_intervals
from ringtally.operators.matching import (
    BLOCK_SIZE,
    connected_components,
    find_single_edit_pairs,
)
from ringtally.operators.ranges import (
    compute_coverage_runs,
    merge_ranges,
    resolve_overlaps,
)
from ringtally.operators.ranking import rank_with_cumulative_share
from ringtally.operators.sampling import get_row_locator, stratified_sample
from ringtally.sources.folders import materialize
from tests.tables import DAY, make_df, intervals, settings, values

pytestmark = pytest.mark.usefixtures("spark")

VERSIONS_SCHEMA = "vq_name string, startdate date, enddate date, value int"


def days(start, end):
    return [start + n * ONE_DAY for n in range((end - start).days + 1)]


@pytest.fixture
def versions():
    rng = Random(3)
    start_dates = [DAY + rng.randrange(90) * ONE_DAY for _ in range(60)]
    return [
        (rng.choice("abc"), start, start + rng.randrange(-2, 9) * ONE_DAY, index)
        for index, start in enumerate(start_dates)
    ]


def test_merged_ranges_cover_same_days_and_are_not_adjacent(versions):
    valid_df = make_df(VERSIONS_SCHEMA, versions).filter("startdate <= enddate")
    merged = values(
        merge_ranges(valid_df, ["vq_name"], "startdate", "enddate", F.lit(2))
    )
    covered = {
        (name, day) for name, start, end, _ in versions for day in days(start, end)
    }
    assert [(name, day) for name, *bounds in merged for day in days(*bounds)] == sorted(
        covered
    )
    assert not any((name, end + ONE_DAY) in covered for name, _, end in merged)


def test_resolve_overlaps_selects_one_value_per_day(versions):
    null_rows = [("a", None, DAY, -1), ("a", DAY, None, -1), (None, DAY, DAY, -1)]
    timeline = values(
        resolve_overlaps(make_df(VERSIONS_SCHEMA, versions + null_rows), F.min("value"))
    )
    expected = {
        (name, d): value
        for name, *bounds, value in reversed(versions)
        for d in days(*bounds)
    }
    actual = [
        ((name, day), value)
        for name, *bounds, value in timeline
        for day in days(*bounds)
    ]
    assert actual == sorted(expected.items())


def test_coverage_runs_match_daily_counts(versions):
    daily_counts = Counter(
        day for name, *bounds, _ in versions if name == "a" for day in days(*bounds)
    )
    runs = [
        (list(run), count)
        for count, run in groupby(
            days(min(daily_counts), max(daily_counts)), daily_counts.get
        )
    ]
    actual_df = compute_coverage_runs(
        make_df(VERSIONS_SCHEMA, versions), "vq_name", "startdate", "enddate"
    )
    assert values(actual_df.filter("vq_name = 'a'")) == [
        ("a", run[0], run[-1], count or 0) for run, count in runs
    ]


def test_deduplication_keeps_latest_delivery_reversals_and_null_timestamp_rows():
    later_load = {"loaded_at": datetime(2021, 3, 9)}
    deliveries = [
        {"entered": 9},
        {"entered": 9},
        {"entered": 3, **later_load},
        {"entered": 4, **later_load},
    ]
    other_rows = [
        {"entered": -2, **later_load},
        {"media_name": "chat"},
        *[{"interval_start": None}] * 2,
    ]
    latest_df = latest_intervals(intervals(*deliveries, *other_rows))
    assert values(latest_df, "entered", "deliveries") == [
        (-2, 1),
        (1, 1),
        (1, 1),
        (1, 1),
        (4, 4),
    ]


ZERO_CALL_COUNTS = {"entered": 0, "accepted": 0}


@pytest.mark.parametrize(
    "counter, deliveries, net, resent",
    [
        (
            "entered",
            [(1, {"entered": 5}), (2, {"entered": -5}), (3, {"entered": 6})],
            6,
            1,
        ),
        (
            "consult_entered",
            [(1, {"consult_entered": 3}), (2, {"consult_entered": -3})],
            0,
            0,
        ),
        (
            "accepted",
            [(1, {"accepted": 4}), (2, {"accepted": -4, "entered": None})],
            0,
            0,
        ),
        (
            "entered",
            [(1, {"entered": 5}), (2, {"entered": -5}), (2, {"entered": 6})],
            6,
            1,
        ),
        (
            "entered",
            [(1, {"entered": 5}), (1, {"entered": -5}), (2, {"entered": -5})],
            0,
            1,
        ),
    ],
    ids=[
        "corrected later",
        "consultations",
        "null entered",
        "corrected at once",
        "reversed twice",
    ],
)
def test_reversal_offsets_only_its_original_delivery(counter, deliveries, net, resent):
    rows = [
        ZERO_CALL_COUNTS | row | {"loaded_at": datetime(2021, 3, day)}
        for day, row in deliveries
    ]
    assert sum(values(latest_intervals(intervals(*rows)), counter)) == net
    audit_df = resent_intervals(intervals(*rows))
    assert values(audit_df, "resent_rows", "entered_once") == [(resent, net)]


def test_ranking_stays_distributed_with_many_ties():
    rng = Random(5)
    rows = [(f"g{n}", 7 if n % 3 == 0 else rng.randrange(1, 50)) for n in range(3000)]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        groups_df = make_df("name string, work long", rows)
        ranked_df = rank_with_cumulative_share(
            groups_df, [F.desc("work"), "name"], "work"
        )
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in values(ranked_df, F.spark_partition_id(), "position")
        )
        assert max(partition_sizes.values()) < 2000
        actual = values(ranked_df, "position", "name", "cumulative_share")
    rows.sort(key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(work for _, work in rows))
    assert actual == [
        (n + 1, name, running_totals[n] / running_totals[-1])
        for n, (name, _) in enumerate(rows)
    ]


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def test_single_edit_pairs_match_brute_force():
    long_name = "ab" * 1500
    names = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("aé𝔸", repeat=size)
    ]
    names += [
        long_name,
        "x" + long_name,
        long_name + "x",
        long_name[:1500] + "x" + long_name[1501:],
        "ba" + long_name[2:],
        "ｚ",
    ]
    pairs_df = find_single_edit_pairs(
        make_df("name string", [(name,) for name in [*names, None]])
    )
    expected = [
        pair for pair in combinations(sorted(names), 2) if is_one_edit_apart(*pair)
    ]
    assert values(pairs_df) == expected


def test_edits_are_found_on_both_sides_of_a_block_boundary():
    text = "".join(Random(2).choices("abé", k=2 * BLOCK_SIZE + 1))
    names = set()
    for size, edit_position in product(
        (
            BLOCK_SIZE - 1,
            BLOCK_SIZE,
            BLOCK_SIZE + 1,
            2 * BLOCK_SIZE,
            2 * BLOCK_SIZE + 1,
        ),
        repeat=2,
    ):
        prefix = text[:size][: edit_position - 1]
        suffix = text[edit_position:size]
        names |= {text[:size], prefix + suffix, prefix + "x" + suffix}
    pairs_df = find_single_edit_pairs(
        make_df("name string", [(name,) for name in names])
    )
    expected = [
        pair for pair in combinations(sorted(names), 2) if is_one_edit_apart(*pair)
    ]
    assert values(pairs_df) == expected


def test_connected_components_handles_long_chain_star_cycle_and_isolated_nodes():
    chain = [f"c{n:04}" for n in range(1500)]
    spokes = [f"s{n}" for n in range(800)]
    edges = [*zip(chain, chain[1:]), *[(spoke, "hub") for spoke in spokes] * 2]
    edges += [
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("self", "self"),
        (None, "lone"),
        (None, None),
    ]
    labeled_nodes = values(
        connected_components(make_df("a string, b string", edges)), "component", "node"
    )
    components = [
        [node for _, node in members]
        for _, members in groupby(labeled_nodes, lambda row: row[0])
    ]
    expected = [chain, sorted([*spokes, "hub"]), ["lone"], ["self"], ["x", "y", "z"]]
    assert sorted(components) == expected


@pytest.mark.parametrize("stored", [False, True])
def test_duplicate_and_unique_rows_have_equal_sampling_probability(stored):
    population = ["copy"] * 20 + [None] * 2 + [f"single {n}" for n in range(8)]
    df = make_df("stratum int, item string", list(product(range(1000), population)))
    df = materialize(df) if stored else df
    assert (get_row_locator(df) is not None) == stored
    sampled_rows = values(
        stratified_sample(df, ["stratum"], 3, seed=0, address=get_row_locator(df))
    )
    assert Counter(
        (stratum, size, weight) for stratum, _, size, weight in sampled_rows
    ) == {(stratum, 30, 10.0): 3 for stratum in range(1000)}
    assert all(
        count <= population.count(row[1])
        for row, count in Counter(sampled_rows).items()
    )
    for item, count in Counter(row[1] for row in sampled_rows).items():
        share = population.count(item) / 30
        assert abs(count - 3000 * share) < 4 * (3000 * share * (1 - share)) ** 0.5


def test_sample_depends_on_seed_not_partitioning_and_keeps_all_rows_of_small_strata():
    df = make_df(
        "stratum string, item int", [*product("ab", range(200)), (None, 1), (None, 1)]
    )
    sampled_rows = values(stratified_sample(df, ["stratum"], size=5, seed=1))
    assert sampled_rows[:3] == [
        (None, 1, 2, 1.0),
        (None, 1, 2, 1.0),
        ("a", sampled_rows[2][1], 200, 40.0),
    ]
    assert (
        values(stratified_sample(df.repartition(7), ["stratum"], size=5, seed=1))
        == sampled_rows
    )
    assert values(stratified_sample(df, ["stratum"], size=5, seed=2)) != sampled_rows
