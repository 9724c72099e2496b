"""Tests for the query plan properties that most affect performance on large tables."""

from types import SimpleNamespace
from unittest.mock import patch

import pytest

from shopsignal.features.point_in_time import build_running_features, user_history
from shopsignal.features.profiles import correlations
from shopsignal.features.sessions import build_features_by_session
from shopsignal.features.table import validate_features
from shopsignal.ingest.messages import decode_messages
from shopsignal.model.registry import Registry
from shopsignal.model.scoring import Scorer
from shopsignal.model.splits import hash_split, random_split
from shopsignal.model.training import train_forest
from shopsignal.operators import lookup
from shopsignal.operators.events import timed_session_events
from shopsignal.operators.lookup import BROADCAST_LIMIT_SETTING
from shopsignal.reports.products import best_sellers, find_co_viewed_products
from shopsignal.session import overridden
from shopsignal.sources.tables import DataFolder
from tests.helpers import event, get_query_plan, collect_task_metrics, write_tables


@pytest.fixture
def data(spark, shop_dir) -> DataFolder:
    return DataFolder(spark, shop_dir)


def test_feature_job_reads_four_columns_and_shuffles_once(data):
    features = build_features_by_session(data.events.read())
    plan = get_query_plan(features, "formatted")
    assert (
        "ReadSchema: struct<event_time:string,event_type:string,user_session:string,price:double>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(user_session), Not(EqualTo(user_session,))]" in plan
    )
    assert "partial_sum(price" in plan
    assert get_query_plan(features).count("Exchange") == 1


def test_event_time_filter_does_not_reparse_timestamp(data):
    assert (
        get_query_plan(timed_session_events(data.events.read())).count("try_cast") == 1
    )


def test_filter_on_decoded_fields_does_not_reparse_json(data):
    decoded = decode_messages(data.messages.read())
    assert get_query_plan(build_features_by_session(decoded)).count(
        "from_json"
    ) == get_query_plan(decoded).count("from_json")


def test_running_features_shuffle_events_only_by_session_and_day(data):
    shuffles = [
        line
        for line in get_query_plan(
            build_running_features(data.events.read())
        ).splitlines()
        if "hashpart" in line
    ]
    assert len(shuffles) == 3
    assert "_scan_block" in shuffles[0] and not any(
        "event_time_sec" in line for line in shuffles
    )


def test_splitting_and_scoring_avoid_shuffles_sorts_and_python_udfs(
    spark, data, shop_dir
):
    sessions = data.labeled_sessions.read()
    scorer = Scorer.latest(Registry(spark, shop_dir))
    for df in (random_split(sessions), hash_split(sessions), scorer.score(sessions)):
        assert not any(
            operator in get_query_plan(df)
            for operator in ("Exchange", "Sort", "Python")
        )


def test_best_sellers_applies_partial_top_n_before_shuffle(data):
    assert "row_number(), 10, Partial" in get_query_plan(
        best_sellers(data.events.read())
    )


def count_scans(job, df) -> float:
    """Return how many times `df` is scanned while running `job` and evaluating its result."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(df.mapInArrow(count_rows, df.schema)).write.format("noop").mode(
        "overwrite"
    ).save()
    return rows_read.value / df.count()


def test_user_history_validation_and_training_scan_input_once(spark, data):
    def run_validation(df):
        return validate_features(SimpleNamespace(spark=spark, path="", read=lambda: df))

    sessions = data.labeled_sessions.read()
    assert count_scans(user_history, data.events.read()) == 1
    assert count_scans(run_validation, sessions) == 1
    assert (
        count_scans(lambda df: spark.range(train_forest(df).test_rows), sessions) == 1
    )


def test_correlations_detect_hot_keys_without_recomputing_upstream_joins(spark, data):
    sessions = data.labeled_sessions.read()
    assert count_scans(correlations, sessions) == 3
    with (
        overridden(spark, {BROADCAST_LIMIT_SETTING: "-1"}),
        patch.object(
            lookup, "_salts_by_hash", side_effect=lookup._salts_by_hash
        ) as mock_salts,
    ):
        assert count_scans(correlations, sessions) == 3 + mock_salts.call_count == 7
    assert not any(
        "Join" in get_query_plan(call.args[0]) for call in mock_salts.call_args_list
    )


def test_co_viewed_products_avoid_extra_scan_for_session_sizes(spark, tmp_path):
    views = [event(i, product_id=i % 4, user_session=str(i // 2)) for i in range(2_000)]
    events = DataFolder(spark, write_tables(tmp_path, events_raw=views)).events.read()
    # Four scans of the events and four of the deduplicated views. Other reads are only a few rows per product.
    assert (
        collect_task_metrics(spark, lambda: find_co_viewed_products(events).collect())[
            "rows_read"
        ]
        <= 8 * len(views) + 100
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_user_history_builds_timeline_once(spark, tmp_path, broadcast_limit):
    rows = [
        event(1_000 * i, user_id=i // 100, user_session=str(i // 10))
        for i in range(2_000)
    ]
    events = DataFolder(spark, write_tables(tmp_path, events_raw=rows)).events.read()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        metrics = collect_task_metrics(spark, lambda: user_history(events).collect())
    # One scan of the events, two of the per-second aggregates, and four of the 200 sessions.
    assert metrics["rows_read"] <= 3 * len(rows) + 4 * 200
