"""Tests for reports whose results cannot be fully expressed in SQL."""

import numpy as np

from shopsignal.reports.queries import approx_rolling_reach, purchase_reach_probability
from shopsignal.reports.traffic import find_heavy_hitters, estimate_rolling_reach
from tests.helpers import (
    assert_same_rows,
    get_dataset_path,
    event,
    frame,
    run_sql_query,
)


def test_reach_probability_equals_mean_over_outgoing_transitions(spark, rough_dir):
    states = {
        row[:2]: row for row in purchase_reach_probability(spark, rough_dir).collect()
    }
    successor_probs = {}
    for transition in run_sql_query("state_steps", rough_dir).to_pylist():
        category, event_type, next_category, next_type = transition.values()
        terminal_probs = {"purchase": 1.0, None: 0.0}
        prob = (
            terminal_probs[next_type]
            if next_type in terminal_probs
            else states[next_category, next_type].reach_probability
        )
        successor_probs.setdefault((category, event_type), []).append(prob)
    assert_same_rows(
        states.values(),
        [
            (*state, len(probs), np.mean(probs))
            for state, probs in successor_probs.items()
        ],
    )


def test_reach_estimates_are_within_five_percent(spark, rough_dir):
    for data_dir in (rough_dir, get_dataset_path("sf0.1")):
        estimates = {
            row.event_date: row
            for row in approx_rolling_reach(spark, data_dir).collect()
        }
        expected_rows = run_sql_query("exact_rolling_reach", data_dir).to_pylist()
        assert len(estimates) == len(expected_rows)
        for expected in expected_rows:
            estimate = estimates[expected["event_date"]]
            assert estimate.event_count == expected["event_count"]
            for metric in ("day_users", "day_sessions", "week_users"):
                assert (
                    abs(estimate[metric] - expected[metric]) <= 0.05 * expected[metric]
                )


def test_reach_is_zero_for_day_without_user_or_session_ids(spark):
    events = frame(
        spark, "events_raw", [event(), event(7 * 86_400, user_id=None, user_session="")]
    )
    assert_same_rows(
        estimate_rolling_reach(events).drop("event_date"), [(1, 1, 1, 1), (1, 0, 0, 0)]
    )


def test_finds_heavy_hitter_among_rare_and_missing_values(spark):
    missing_ids = {"user_session": "", "product_id": None}
    user_events = [
        event(user_id=-1 if i % 100 == 0 else i, **missing_ids) for i in range(5_000)
    ]
    events = frame(
        spark, "events_raw", user_events + [event(user_id=None, **missing_ids)] * 20_000
    ).repartition(5)
    assert_same_rows(find_heavy_hitters(events), [("user_id", "-1", 5_000, 50)])
