"""Tests that the skew-resistant operators match their naive, single-machine equivalents."""

from collections import Counter
from random import Random

import pyarrow as pa
import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsignal.functions.events import SECOND
from shopsignal.operators.absorption import compute_absorption_probabilities
from shopsignal.operators.blocks import number_rows
from shopsignal.operators.components import find_component_roots
from shopsignal.operators.isotonic import fit_isotonic_rates
from shopsignal.operators.lookup import BROADCAST_LIMIT_SETTING, lookup_join
from shopsignal.operators.ranks import (
    quantile,
    rank_values,
    compute_roc_auc,
    score_counts,
)
from shopsignal.operators.scan import Scan, Span, scan_as_of, scan_timeline
from shopsignal.session import overridden
from tests.helpers import assert_same_rows, isotonic_fit, pairwise_auc, get_query_plan

SPAN_PREDICATES = {
    Span.BEFORE: lambda ts, current_ts: ts < current_ts,
    Span.THROUGH: lambda ts, current_ts: ts <= current_ts,
    Span.HERE: lambda ts, current_ts: ts == current_ts,
    Span.ONWARD: lambda ts, current_ts: ts >= current_ts,
    Span.AFTER: lambda ts, current_ts: ts > current_ts,
    Span.WHOLE: lambda ts, current_ts: True,
}


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing, which would merge small shuffles into one partition and hide partition boundary bugs."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


@pytest.mark.parametrize("one_pass", [False, True])
def test_scan_timeline_aggregates_each_span_across_days(spark, one_pass):
    rng = Random(1)
    events = [
        (
            rng.choice("aaab"),
            86_400 * rng.randrange(-2, 3) - rng.randrange(3),
            rng.choice([None, -4, 1, 9]),
        )
        for _ in range(60)
    ] + [("lone", 5, None)]
    cases = [
        (*agg_funcs, span)
        for agg_funcs in ((F.sum, sum), (F.min, min), (F.max, max))
        for span in Span
    ]
    scans = {
        f"scan_{i}": Scan(spark_agg, "value", span)
        for i, (spark_agg, _, span) in enumerate(cases)
    }

    def aggregate_brute_force(key, second, python_agg, span):
        values = [
            value
            for k, ts, value in events
            if k == key and value is not None and SPAN_PREDICATES[span](ts, second)
        ]
        return python_agg(values) if values else None

    expected = [
        (
            key,
            second,
            *(
                aggregate_brute_force(key, second, python_agg, span)
                for _, python_agg, span in cases
            ),
        )
        for key, second in {event[:2] for event in events}
    ]
    assert_same_rows(
        scan_timeline(
            table(spark, events, "key", SECOND, "value"), "key", one_pass, **scans
        ),
        expected,
    )


@pytest.mark.parametrize("one_pass", [False, True])
def test_scan_as_of_includes_earlier_days_and_keeps_unmatched_probes(spark, one_pass):
    events = table(
        spark, [("a", 0, 1), ("a", 10, 2), ("a", 900_000, 4)], "key", SECOND, "value"
    )
    probes = table(
        spark,
        [("a", -1), ("a", 10), ("a", 10), ("a", 500_000), ("b", 10)],
        "key",
        SECOND,
    )
    expected = [("a", -1, None), ("a", 10, 3), ("a", 500_000, 3), ("b", 10, None)]
    assert_same_rows(
        scan_as_of(probes, events, "key", one_pass, total=Scan(F.sum, "value")),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_matches_plain_join(spark, how):
    skewed_df = table(
        spark,
        [("hot", 0)] * 300 + [(None, 1), *((f"k{n % 70}", n) for n in range(200))],
        "key",
        "value",
    )
    lookup_df = table(
        spark, [("hot", -1), *((f"k{n}", n) for n in range(30, 90))], "key", "name"
    )
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "100"}):
        joined = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_query_plan(joined)
    assert_same_rows(joined, skewed_df.join(lookup_df, "key", how).collect())


def test_salted_lookup_balances_hot_key_across_partitions(spark):
    skewed_df = spark.range(9_000, numPartitions=3).withColumn(
        "key", F.greatest("id", F.lit(3_000))
    )
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        joined = lookup_join(skewed_df, spark.range(9_000).toDF("key"), ["key"])
    partition_sizes = Counter(
        joined.select(F.spark_partition_id()).toArrow().column(0).to_pylist()
    )
    assert (
        sum(partition_sizes.values()) == 9_000
        and max(partition_sizes.values()) < 1.25 * 9_000 / 8
    )


def test_row_numbers_quantiles_and_roc_auc_are_exact(spark):
    rng = Random(2)
    rows = [
        (rng.choice("aaaab"), row_id, rng.randrange(150), rng.randrange(2))
        for row_id in range(900)
    ]
    df = table(spark, rows, "key", "id", "score", "label")
    groups = {
        key: sorted((row for row in rows if row[0] == key), key=lambda row: row[2])
        for key in "ab"
    }

    numbered = number_rows(df, ["key"], "score", "id").select(
        "id", "row_no", "group_rows"
    )
    assert_same_rows(
        numbered,
        [
            (row[1], i, len(group))
            for group in groups.values()
            for i, row in enumerate(group, 1)
        ],
    )

    quantiles = (
        rank_values(df, ["key"], "score").groupBy("key").agg(quantile("score", 1, 3))
    )
    assert_same_rows(
        quantiles,
        [(key, group[(len(group) + 2) // 3 - 1][2]) for key, group in groups.items()],
    )

    auc_by_key = compute_roc_auc(score_counts(df, ["key"]), ["key"]).select(
        "key", "roc_auc"
    )
    assert_same_rows(
        auc_by_key,
        [(key, pairwise_auc(*list(zip(*group))[2:])) for key, group in groups.items()],
    )


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    chain = Random(3).sample(range(-20, 100), 120)
    star = [(5_000, leaf) for leaf in range(1_000, 1_300)]
    edges = (
        [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
        + star
        + [(201, 200), (201, 200)]
    )
    expected = [(node, -20) for node in range(-19, 100)] + [
        (node, 1_000) for node in (*range(1_001, 1_300), 5_000)
    ]
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert_same_rows(
            find_component_roots(table(spark, edges, "high", "low")),
            [*expected, (201, 200)],
        )


def test_isotonic_regression_merges_pools_across_blocks(spark):
    rng = Random(4)
    noisy = [
        (1, score / 90, rng.randrange(1 + score // 15), rng.randrange(1, 4))
        for score in range(90)
    ]
    decreasing = [(2, score / 30, 30 - score, score) for score in range(30)]
    counts = table(spark, noisy + decreasing, "run", "score", "positives", "negatives")
    expected = [
        (*row, rate)
        for run in (noisy, decreasing)
        for row, rate in zip(run, isotonic_fit(*list(zip(*run))[2:]))
    ]
    fitted = fit_isotonic_rates(counts, "run", block_rows=7, fan_in=4)
    assert_same_rows(fitted.select(*counts.columns, "fitted_rate"), expected)


@pytest.mark.parametrize("block_states", [100, 1])
def test_absorption_probabilities_are_independent_of_block_size(spark, block_states):
    transitions = [
        *(("a", "a", 50, 0), ("a", "b", 1, 0), ("a", None, 1, 0)),
        *(("b", None, 3, 2), ("b", "lost", 1, 0)),
        *(("lost", "lost", 4, 0), ("lost", None, 1, 0)),
    ]
    probs = compute_absorption_probabilities(
        table(spark, transitions, "state", "next_state", "moves", "successes"),
        block_states,
    )
    assert_same_rows(probs, [("a", 52, 0.25), ("b", 4, 0.5), ("lost", 5, 0.0)])


def test_absorption_probabilities_for_large_chain_with_nearly_closed_cycles(spark):
    rng, num_states = Random(5), 2_100
    counts = np.zeros((num_states, num_states + 1), int)
    successes = np.zeros(num_states, int)
    for state in range(8, num_states):
        (
            counts[state, rng.sample(range(num_states), 2)],
            counts[state, -1],
            successes[state],
        ) = (1, 98, rng.randrange(9))
    # Simulate bot traffic: four two-state cycles with a thousand transitions for every exit.
    for state in range(8):
        counts[state, state ^ 1], counts[state, -1], successes[state] = (
            1_000,
            1,
            state % 2,
        )

    transitions = [
        (
            (f"s{src}", f"s{dst}", count, 0)
            if dst < num_states
            else (f"s{src}", None, count, int(successes[src]))
        )
        for src, dst, count in zip(*np.nonzero(counts), counts[counts > 0].tolist())
    ]
    expected = np.linalg.solve(np.diag(counts.sum(axis=1)) - counts[:, :-1], successes)
    probs = compute_absorption_probabilities(
        table(spark, transitions, "state", "next_state", "moves", "successes")
    )
    assert_same_rows(
        probs.drop("visits"),
        [(f"s{state}", prob) for state, prob in enumerate(expected.tolist())],
    )
