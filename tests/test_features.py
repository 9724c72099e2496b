"""Tests for session features, the persisted feature table and feature profiling."""

import logging
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopsignal.errors import EmptyTableError, JobError
from shopsignal.features.point_in_time import user_history
from shopsignal.features.profiles import correlations
from shopsignal.features.queries import approx_feature_quantiles
from shopsignal.features.sessions import (
    build_features_by_session,
    build_features_by_visit,
)
from shopsignal.features.table import (
    build_feature_table,
    merge_events,
    read_merged_features,
    validate_features,
)
from shopsignal.functions.times import WEEK
from shopsignal.schemas import FEATURE_COLUMNS
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.tables import Table
from tests.helpers import assert_same_rows, get_dataset_path, event, frame, stored_table


def events(spark, *rows):
    return frame(spark, "events_raw", list(rows))


def test_missing_values_default_to_zero_and_strings_match_exactly(spark):
    events_df = events(
        spark,
        event(user_session="bare", event_time=None, price=None),
        event(1, "purchase", user_session="buyer", price=2.5),
        event(9, None, user_session="buyer", price=None),
        event(0, "VIEW", user_session=" "),
        event(0, "cart", user_session="nan", price=math.nan),
        event(0, "cart", user_session="nan", price=3.0),
        event(user_session="clock change", event_time="2019-11-03 00:30:00 UTC"),
        event(user_session="clock change", event_time="2019-11-03 03:30:00 UTC"),
        event(user_session=""),
        event(user_session=None),
    )
    expected = [
        ("bare", 1, 0, 0.0, 0, 0),
        ("buyer", 0, 0, 2.5, 8, 1),
        (" ", 0, 0, 1.0, 0, 0),
        ("nan", 0, 2, 0.0, 0, 0),
        ("clock change", 2, 0, 2.0, 10_800, 0),
    ]
    assert_same_rows(build_features_by_session(events_df), expected)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("abc"),
            st.integers(0, 10**6),
            st.sampled_from(["view", "cart", "purchase", "x"]),
        ),
        max_size=40,
    ),
    st.integers(1, 5),
)
def test_features_are_independent_of_row_order_and_partitioning(
    spark, clicks, num_partitions
):
    def compute_expected_features(session):
        _, seconds, types = zip(*(click for click in clicks if click[0] == session))
        counts = types.count("view"), types.count("cart")
        return (
            session,
            *counts,
            float(len(types)),
            max(seconds) - min(seconds),
            int("purchase" in types),
        )

    events_df = events(
        spark,
        *(
            event(seconds, kind, user_session=session)
            for session, seconds, kind in clicks
        ),
    )
    features = build_features_by_session(events_df.repartition(num_partitions))
    assert_same_rows(
        features, map(compute_expected_features, {click[0] for click in clicks})
    )


def test_rebuild_overwrites_feature_table_and_logs_report(spark, tmp_path, caplog):
    source = Table(spark, f"{tmp_path}/events")
    features = Table(spark, f"{tmp_path}/features")
    caplog.set_level(logging.INFO, "shopsignal")
    for session in ("old", "new"):
        source.overwrite(events(spark, event(user_session=session)))
        build_feature_table(source, features)
    assert_same_rows(features.read(), [("new", 1, 0, 1.0, 0, 0)])
    assert (
        "total_session_value: double" in caplog.text
        and "user_session='new'" in caplog.text
    )

    assert_same_rows(validate_features(features), [(0, 1, 1)])
    assert "Validation passed" in caplog.text
    with pytest.raises(JobError, match="overlap"):
        build_feature_table(source, source)


def test_empty_feature_table_fails_validation(spark, tmp_path):
    features = Table(spark, f"{tmp_path}/features")
    features.overwrite(frame(spark, "labeled_sessions", []))
    with pytest.raises(EmptyTableError):
        validate_features(features)


def test_batch_merge_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ["user_session"])
    merge_events(
        table, events(spark, event(user_session="kept"), event(50, price=math.nan)), 0
    )
    batch_df = events(spark, event(10, "purchase"), event(user_session="new"))
    for _ in range(2):
        merge_events(table, batch_df, 2)
    expected = [("kept", 1, 0, 1.0, 0, 0, "kept"), ("s", 1, 0, 0.0, 40, 1, "updated")]
    assert_same_rows(
        read_merged_features(table), [*expected, ("new", 1, 0, 1.0, 0, 0, "inserted")]
    )
    with pytest.raises(JobError, match="too late"):
        merge_events(table, batch_df, 1)


def test_inactivity_gap_of_exactly_30_minutes_does_not_split_visit(spark):
    visits = build_features_by_visit(
        events(spark, event(1_799), event(3_599), event(5_400, user_session=None))
    )
    assert_same_rows(
        visits.select("visit_no", "event_count", "session_duration_seconds"),
        [(1, 2, 1_800), (2, 1, 0)],
    )


def test_user_history_lookback_covers_full_week_and_excludes_session_start(spark):
    other_events = [
        event(-604_801),
        event(-604_800),
        event(-5, "purchase", price=7.0),
        event(0, "purchase"),
        event(9),
    ]
    history = user_history(events(spark, *other_events, event(0, user_session="now")))
    session_history = history.filter("user_session = 'now'").drop(
        "user_id", "user_session", "session_start"
    )
    assert_same_rows(session_history, [(1, 1, 7.0, 1, 5)])


def test_user_history_lookback_handles_tied_starts_and_whole_week_gaps(spark):
    session_starts = {
        "first": 0,
        "twin": 0,
        "next": WEEK,
        "after a gap": 3 * WEEK,
        "before 1970": -3_000 * WEEK,
    }
    views = [
        event(seconds, user_session=name) for name, seconds in session_starts.items()
    ]
    invalid_events = [
        {},
        event(-1, user_id=None),
        event(-1, user_session=None),
        event(-1, user_session=""),
    ]
    history = user_history(
        events(spark, *views, *views, *invalid_events, event(event_time="soon"))
    )
    expected = [
        ("before 1970", 0, 0, 0.0, 0, None),
        ("first", 1, 0, 0.0, 0, 3_000 * WEEK),
        ("twin", 1, 0, 0.0, 0, 3_000 * WEEK),
        ("next", 3, 0, 0.0, 4, WEEK),
        ("after a gap", 4, 0, 0.0, 0, 2 * WEEK),
    ]
    assert_same_rows(history.drop("user_id", "session_start"), expected)


def test_user_history_is_empty_for_empty_input(spark):
    assert_same_rows(user_history(events(spark)), [])


def test_correlation_is_null_for_constant_column(spark):
    rows = [
        dict(zip((*FEATURE_COLUMNS, "label"), (n, 7, 0.1, n**3, n % 2)))
        for n in range(6)
    ]
    corr_by_pair = {
        row[:2]: row[3:]
        for row in correlations(frame(spark, "labeled_sessions", rows)).collect()
    }
    assert (
        corr_by_pair["view_count", "cart_count"]
        == corr_by_pair["total_session_value", "label"]
        == (None, None)
    )
    pearson, spearman = corr_by_pair["view_count", "session_duration_seconds"]
    assert pearson < spearman == pytest.approx(1)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark):
    data_dir = get_dataset_path("sf0.1")
    sessions = stored_table(data_dir, "labeled_sessions")
    cuts = approx_feature_quantiles(spark, data_dir).collect()
    assert sorted(cut[:2] for cut in cuts) == [
        (name, i) for name in sorted(FEATURE_COLUMNS) for i in range(1, 32)
    ]
    for cut in cuts:
        values = sessions[cut.feature].to_numpy()
        rank = cut.cut_no * len(values) / 32
        tolerance = len(values) / 1_000
        assert cut.value_count == len(values) and cut.cut_value in values
        assert (
            (values < cut.cut_value).sum() - tolerance
            <= rank
            <= (values <= cut.cut_value).sum() + tolerance
        )
