"""Edge-case tests for queries, using small inputs and manually computed expected results."""

import json
import math
from datetime import date

import pytest

from shopsignal.catalog import all_queries
from shopsignal.model.registry import PURCHASE_MODEL
from shopsignal.schemas import EVENT_COLUMNS, FEATURE_COLUMNS
from tests.helpers import (
    NOVEMBER_START_EPOCH,
    assert_same_rows,
    event,
    format_timestamp,
    to_utc_datetime,
    write_tables,
)

FRIDAY = date(2019, 11, 1)
SATURDAY = date(2019, 11, 2)
MONDAY_BEFORE = date(2019, 10, 28)
DAY = 86_400
NAN, INF = math.nan, math.inf


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: all_queries()[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def at(offset_seconds: float):
    return to_utc_datetime(NOVEMBER_START_EPOCH + offset_seconds)


def session(session_id: str, *event_args: tuple, **overrides) -> list[dict]:
    return [event(*args, user_session=session_id, **overrides) for args in event_args]


def make_request(request_id: int, offset_seconds: float, **overrides) -> dict:
    features = dict.fromkeys(FEATURE_COLUMNS, 0)
    return {
        "request_id": request_id,
        "received_at": at(offset_seconds),
        "user_session": "s",
        **features,
    } | overrides


def make_labeled_sessions(*rows: tuple) -> list[dict]:
    return [
        dict(zip((*FEATURE_COLUMNS, "label"), row), user_session=str(i))
        for i, row in enumerate(rows)
    ]


def make_scored_sessions(*rows: tuple, run_id: int = 1) -> list[dict]:
    base_row = {"run_id": run_id, "scored_at": at(0)}
    return [
        base_row | {"user_session": str(i), "score": score, "label": label}
        for i, (score, label) in enumerate(rows)
    ]


def registry(*versions: tuple[int, float, float]) -> dict[str, list[dict]]:
    """Build registry tables from (registration offset, score without cart, score with cart), starting at version 1."""
    runs, nodes = [], []
    for run_id, (seconds, score_without_cart, score_with_cart) in enumerate(
        versions, 1
    ):
        runs.append(
            dict(
                run_id=run_id,
                model_name=PURCHASE_MODEL,
                model_version=run_id,
                registered_at=at(seconds),
            )
        )
        for node_no, probability in enumerate(
            (0.5, score_without_cart, score_with_cart)
        ):
            split = dict(
                zip(
                    ("feature_index", "left_no", "right_no"),
                    (-1, -1, -1) if node_no else (1, 1, 2),
                )
            )
            base_node = {
                "run_id": run_id,
                "tree_no": 0,
                "node_no": node_no,
                "threshold": 0.0,
            }
            nodes.append(
                base_node
                | split
                | {"weight_0": 1 - probability, "weight_1": probability}
            )
    return {"model_runs": runs, "forest_nodes": nodes}


def test_linked_users_are_assigned_to_same_split(run):
    # MD5 hashes "1" to bucket 0, "16" to bucket 8, "17" to bucket 0 and "d" to bucket 3.
    users = [("a", 17), ("a", 16), ("b", 17), ("c", 1), ("d", None)]
    split = run(
        "shopper_train_test_split",
        events_raw=[event(user_session=name, user_id=user) for name, user in users],
    )
    expected = [
        ("a", 16, 8, "test"),
        ("b", 16, 8, "test"),
        ("c", 1, 0, "train"),
        ("d", None, 3, "train"),
    ]
    assert_same_rows(
        split.select("user_session", "group_id", "split_bucket", "split_name"), expected
    )


def test_request_is_pending_until_outcome_window_closes(run):
    requests = [
        make_request(1, -1),
        make_request(2, 0, cart_count=1),
        make_request(2, 0, cart_count=1),
        make_request(3, 3_600),
    ]
    requests += [
        make_request(4, 3_601),
        make_request(5, 7_200),
        make_request(6, 5, view_count=NAN),
    ]
    models = registry((0, 0.25, 0.75), (7_000, 0.5, 0.5))
    events = [event(3_600, "purchase")]
    result = run(
        "served_accuracy_by_version",
        scoring_requests=requests,
        events_raw=events,
        **models,
    )
    assert_same_rows(
        result, [(1, 2, 1, 1, 0, 0.0625, 1.0, 1), (2, 0, 0, 0, 0, None, None, 1)]
    )


def test_warning_in_same_second_as_purchase_is_late(run):
    events = session("early", (0, "view"), (10, "cart"), (70, "purchase")) + session(
        "idle", (DAY, "view")
    )
    events += session("late", (5, "cart"), (5, "purchase")) + session(
        "false", (0, "cart")
    )
    events += session("missed", (0, "purchase"))
    result = run(
        "purchase_warning_times", events_raw=events, **registry((0, 0.5, 0.75))
    )
    assert_same_rows(
        result, [(FRIDAY, 4, 3, 1, 1, 1, 60.0), (SATURDAY, 1, 0, 0, 0, 0, None)]
    )


def test_prediction_changes_are_counted_in_both_directions(run):
    requests = [
        make_request(1, 0),
        make_request(1, 0),
        make_request(2, 0, cart_count=1),
        make_request(3, 0, cart_count=INF),
    ]
    result = run(
        "answer_changes_by_version",
        scoring_requests=requests,
        **registry((0, 0.5, 1), (1, 0.75, 0.5)),
    )
    assert_same_rows(result, [(2, 1, 2, 1, 1, -0.125, 0.375)])


def test_request_can_fail_multiple_quality_checks(run):
    requests = [
        make_request(1, 0, view_count=None, cart_count=-INF, user_session=""),
        *[make_request(2, 0, view_count=1.5)] * 2,
    ]
    requests += [
        make_request(3, DAY - 0.5, total_session_value=-0.5),
        make_request(4, DAY, session_duration_seconds=-1),
    ]
    expected = [(FRIDAY, 3, 1, 1, 1, 1, 1), (SATURDAY, 1, 0, 0, 0, 1, 0)]
    assert_same_rows(run("request_quality_by_day", scoring_requests=requests), expected)


def test_funnel_requires_steps_in_order(run):
    events = session("at once", (9, "view"), (9, "cart"), (9, "purchase"))
    events += session(
        "overnight",
        (0, "cart"),
        (10, "view"),
        (15, "purchase"),
        (20, "cart"),
        (DAY + 10, "purchase"),
    )
    events += session("backwards", (0, "purchase"), (1, "cart"), (2, "view")) + session(
        "other", (DAY, "VIEW")
    )
    expected = [(FRIDAY, 3, 3, 2, 2, 3, DAY / 2), (SATURDAY, 1, 0, 0, 0, 0, None)]
    assert_same_rows(run("daily_conversion_funnel", events_raw=events), expected)


def test_cart_is_abandoned_unless_purchased_at_or_after_last_cart_event(run):
    events = session("again", (0, "cart"), (1, "purchase"), (2, "cart")) + session(
        "again", (2, "cart"), price=INF
    )
    events += session("bought", (5, "cart"), (5, "purchase")) + session(
        "bought", (9, "cart"), product_id=2, price=NAN
    )
    expected = [("again", 1, at(2), 3, 1.0, False), ("bought", 2, at(9), 1, None, True)]
    assert_same_rows(run("abandoned_carts", events_raw=events), expected)


def test_suspect_session_threshold_boundaries(run):
    events = session("burst", *[(3_570,)] * 29, (3_629,)) + session(
        "busy", *[(3_570,)] * 29, (3_630,)
    )
    events += session("a day", (0,), (DAY,)) + session("longer", (0,), (DAY + 1,))
    events += [
        event(user_session="shared", user_id=user, event_time="")
        for user in (1, 2, None)
    ]
    expected = [
        ("burst", 30, 1, 59, 30),
        ("longer", 2, 1, DAY + 1, 1),
        ("shared", 3, 2, 0, 0),
    ]
    assert_same_rows(run("suspect_sessions", events_raw=events), expected)


def test_feature_drift_with_two_bins(run):
    # The only cut point is 0. Training bin proportions are 7/8 and 1/8; a single request gives its bin 3/4.
    requests = [
        make_request(
            1, 0, view_count=5, total_session_value=NAN, session_duration_seconds=None
        )
    ] * 2
    result = run(
        "request_feature_drift",
        scoring_requests=requests,
        labeled_sessions=make_labeled_sessions(*[(0, 0, 0, 0, 0)] * 3),
    )
    drifted_psi = 0.625 * math.log(21)
    stable_psi = 0.125 * math.log(7 / 3)
    assert_same_rows(
        result,
        [
            (MONDAY_BEFORE, "view_count", 1, drifted_psi),
            (MONDAY_BEFORE, "cart_count", 1, stable_psi),
        ],
    )


def test_feature_skew_uses_events_up_to_request_time(run):
    request = make_request(
        1, 10.9, view_count=3, total_session_value=2.004, session_duration_seconds=9
    )
    requests = [
        request,
        request,
        make_request(2, 0, user_session="unknown", cart_count=0.01),
        make_request(3, 0, view_count=None),
    ]
    result = run(
        "serving_feature_skew",
        scoring_requests=requests,
        events_raw=session("s", (0,), (10,), (11,)),
    )
    mismatch_counts = zip(FEATURE_COLUMNS, [(1, 0), (1, 0), (0, 0), (0, 1)])
    assert_same_rows(
        result,
        [(FRIDAY, feature, 2, 1, *counts) for feature, counts in mismatch_counts],
    )


SAMPLE_SCORED_SESSIONS = make_scored_sessions(
    (1.0, 1), (0.35, 0), (0.35, 1), (0.0, 0), (0.9, None), (1.5, 1)
)


def test_tied_scores_can_span_deciles(run):
    deciles = [
        (1, 1, 1.0, 2.0, 0.5),
        (3, 0, 0.35, 0.0, 0.5),
        (6, 1, 0.35, 2.0, 1.0),
        (8, 0, 0.0, 0.0, 1.0),
    ]
    expected = [(1, decile, 1, *metrics) for decile, *metrics in deciles]
    assert_same_rows(
        run("lift_by_decile", scored_sessions=SAMPLE_SCORED_SESSIONS), expected
    )


def test_score_equal_to_threshold_is_predicted_negative(run):
    result = run("threshold_metrics", scored_sessions=SAMPLE_SCORED_SESSIONS).filter(
        "threshold_pct IN (30, 35)"
    )
    assert_same_rows(
        result,
        [(1, 30, 2, 1, 0, 1, 2 / 3, 1.0, 0.8), (1, 35, 1, 0, 1, 2, 1.0, 0.5, 2 / 3)],
    )


def test_score_of_one_falls_in_top_calibration_bin(run):
    bins = [(0, 1, 0, 0.0, 0.0), (3, 2, 1, 0.35, 0.5), (9, 1, 1, 1.0, 1.0)]
    assert_same_rows(
        run("score_calibration", scored_sessions=SAMPLE_SCORED_SESSIONS),
        [(1, *row, 0.075) for row in bins],
    )


def test_tied_scores_produce_single_roc_pr_point(run):
    points = [
        (1.0, 1, 0, 0.5, 0.0, 1.0),
        (0.35, 2, 1, 1.0, 0.5, 2 / 3),
        (0.0, 2, 2, 1.0, 1.0, 0.5),
    ]
    assert_same_rows(
        run("roc_pr_curve_points", scored_sessions=SAMPLE_SCORED_SESSIONS),
        [(1, *row, 5 / 6) for row in points],
    )


def test_model_monitor_clips_scores_and_keeps_unknown_runs(run):
    rows = make_scored_sessions((0.0, 1), (0.5, 0), (1.0, None)) + make_scored_sessions(
        (0.25, None), run_id=7
    )
    known = (1, FRIDAY, PURCHASE_MODEL, 1, 3, 0.5, 2, 0.5, math.log(2e6) / 2, 0.0)
    unknown = (7, FRIDAY, None, None, 1, 0.25, 0, None, None, None)
    assert_same_rows(
        run("daily_model_monitor", scored_sessions=rows, **registry((0, 0, 1))),
        [known, unknown],
    )


def test_run_comparison_uses_only_sessions_with_matching_labels(run):
    rows = make_scored_sessions((0.9, 1), (0.5, 0), (0.1, 0)) + make_scored_sessions(
        (0.5, 1), (0.5, 0), (0.9, 1), run_id=2
    )
    assert_same_rows(
        run("compare_model_runs", scored_sessions=rows), [(1, 2, 2, 1, 0, 1.0, 0.5)]
    )


def test_reverting_to_previous_price_starts_new_period(run):
    prices = [
        (0, "view", 5.0),
        (0, "cart", 4.0),
        (9, "view", 0.0),
        (DAY, "view", 5.0),
        (2 * DAY, "purchase", 3.0),
    ]
    events = [
        event(seconds, kind, price=price)
        for seconds, kind, price in [*prices, (2 * DAY + 1, "other", 5.0)]
    ]
    expected = [
        (1, at(0), at(2 * DAY), 5.0, None, 2, 1, 0),
        (1, at(2 * DAY), at(2 * DAY + 1), 3.0, 5.0, 0, 0, 1),
        (1, at(2 * DAY + 1), None, 5.0, 3.0, 0, 0, 0),
    ]
    assert_same_rows(run("product_price_history", events_raw=events), expected)


def test_product_pairs_count_once_per_session_and_exclude_suspect_sessions(run):
    views = [
        ("a", 1, 1),
        ("a", 1, 1),
        ("a", 2, 1),
        ("a", 3, 1),
        ("b", 2, 1),
        ("shared", 1, 1),
        ("shared", 2, 2),
    ]
    events = [
        event(user_session=name, product_id=product, user_id=user)
        for name, product, user in views
    ]
    result = run("products_viewed_together", events_raw=events).filter("product_id = 1")
    assert_same_rows(
        result, [(1, 1, 3, 1, 1, 1, 1.0), (1, 2, 2, 1, 1, 2, math.sqrt(0.5))]
    )


def test_product_session_count_includes_single_views_and_excludes_missing_keys(run):
    views = [
        ("a", 1),
        ("a", 2),
        ("a", None),
        ("lone", 1),
        (None, 1),
        (None, 2),
        ("", 1),
        ("", 2),
    ]
    events = [
        event(user_session=name, product_id=product, event_time=None, user_id=None)
        for name, product in views
    ]
    expected = [(1, 1, 2, 1, 2, 1, math.sqrt(0.5)), (2, 1, 1, 1, 1, 2, math.sqrt(0.5))]
    assert_same_rows(
        run("products_viewed_together", events_raw=[*events, *events, {}]), expected
    )


@pytest.mark.parametrize("events", [[], [{}], [event()]])
def test_product_pairs_require_two_products_in_session(run, events):
    assert_same_rows(run("products_viewed_together", events_raw=events), [])


def test_rollup_total_counts_multi_category_session_once(run):
    events = [
        event(0, "purchase", price=2.5),
        event(1, "purchase", price=NAN),
        event(2, category_id=None),
    ]
    purchased = (0, 0, 2, 2.5, 1, 1, 1.0)
    viewed = (1, 0, 0, 0.0, 1, 0, 0.0)
    totals = (1, 0, 2, 2.5, 1, 1, 1.0)
    expected = [("day", None, FRIDAY, *totals), ("total", None, None, *totals)]
    for grain, day in (("category_day", FRIDAY), ("category", None)):
        expected += [(grain, "c", day, *purchased), (grain, "", day, *viewed)]
    assert_same_rows(run("category_conversion_rollup", events_raw=events), expected)


def test_top_products_break_ties_by_views_then_id(run):
    events = [event(0, "purchase", product_id=product) for product in range(12)]
    events += [
        event(product_id=11),
        event(product_id=99),
        event(0, "purchase", category_id=""),
    ]
    result = run("top_products_per_category", events_raw=events).select(
        "product_rank", "product_id"
    )
    assert_same_rows(result, list(enumerate([11, *range(9)], 1)))


def test_user_summary_counts_events_without_session_or_valid_timestamp(run):
    events = [
        event(5),
        event(9, "cart", user_session="t"),
        event(0, "purchase", event_time="soon", price=4.0),
    ]
    events += [event(7, "purchase", user_session="", price=INF)]
    assert_same_rows(
        run("user_purchase_summary", events_raw=events),
        [(1, 2, 1, 1, 1, 2, 4.0, at(5), at(9), at(7))],
    )


def test_cohort_week_ends_on_sunday(run):
    events = [event(0), event(3 * DAY, "purchase"), event(3 * DAY - 1, user_id=2)]
    expected = [(MONDAY_BEFORE, 0, 2, 2, 0, 1.0), (MONDAY_BEFORE, 1, 2, 1, 1, 0.5)]
    assert_same_rows(run("weekly_cohort_retention", events_raw=events), expected)


def test_whitespace_session_id_links_users_but_empty_id_does_not(run):
    users = [("a", 3), ("a", 2), (" ", 2), (" ", 1), ("", 1), ("", 4), ("b", 4)]
    result = run(
        "linked_user_groups",
        events_raw=[event(user_session=name, user_id=user) for name, user in users],
    )
    assert_same_rows(result, [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 1)])


def test_event_can_fail_multiple_quality_checks(run):
    events = [{}, event(0, "View", price=0.0), event(0, user_session="", price=-INF)]
    expected = [(None, 1, 1, 1, 1, 1, 1, 1, 0, 0), (FRIDAY, 2, 0, 1, 1, 0, 0, 0, 1, 1)]
    assert_same_rows(run("event_quality_by_day", events_raw=events), expected)


def test_export_reconciliation_matches_duplicates_one_to_one(run):
    csv_lines = [
        ",".join(EVENT_COLUMNS),
        *[f"{format_timestamp(NOVEMBER_START_EPOCH)},view,,c,1,s,NaN"] * 2,
    ]
    export_rows = [
        {"file_name": "a", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines, 1)
    ]
    events = [event(product_id=None, price=NAN), event(1), event(DAY)]
    result = run(
        "reconcile_export_with_events", export_lines=export_rows, events_raw=events
    )
    assert_same_rows(result, [(FRIDAY, 2, 2, 1, 1, 1)])


def test_offset_gaps_are_detected_per_partition(run):
    partition_offsets = [(0, 5), (0, 6), (0, 2**40), (1, 8)]
    messages = [
        {
            "msg_partition": partition,
            "msg_offset": offset,
            "broker_time": at(offset % 10),
        }
        for partition, offset in partition_offsets
    ]
    result = run("topic_offset_gaps", topic_messages=messages)
    assert_same_rows(result, [(0, 7, 2**40 - 1, 2**40 - 7, at(6), at(6))])


def test_ingest_delay_of_exactly_two_hours_is_not_late(run):
    payloads = [
        None,
        *(json.dumps(event(-delay)).encode() for delay in (-1, 0, 7_200, 7_201)),
    ]
    result = run(
        "ingest_delay_by_hour",
        topic_messages=[
            {"broker_time": at(0.9), "payload": payload} for payload in payloads
        ],
    )
    assert_same_rows(result, [(at(0), 5, 4, 1, 1, 0, 7_201, 7_201)])


def test_feature_summary_skips_non_finite_values(run):
    sessions = make_labeled_sessions(
        (0, 0, 0.0, 0, 0), (0, 0, 4.0, 0, 0), (0, 0, INF, 0, 0), (0, 0, NAN, 0, 1)
    )
    result = run("feature_summary_by_label", labeled_sessions=sessions).filter(
        "feature = 'total_session_value'"
    )
    assert_same_rows(
        result.drop("feature"), [(0, 2, 1, 0.0, 4.0, 2.0, math.sqrt(8), 0.0, 4.0)]
    )


def test_single_feature_auc_can_be_worse_than_chance(run):
    result = run(
        "single_feature_auc",
        labeled_sessions=make_labeled_sessions(
            (2, 0, 1, 1, 1), (1, 0, 2, 1, 0), (1, 0, 3, 0, 0)
        ),
    )
    feature_metrics = zip(FEATURE_COLUMNS, [(2, 1.0), (1, 0.5), (3, 0.0), (2, 0.75)])
    assert_same_rows(
        result, [(feature, 1, 2, *metrics) for feature, metrics in feature_metrics]
    )
