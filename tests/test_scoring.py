"""Tests that a registered forest produces the same predictions as the original MLlib model."""

import math
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopsignal.errors import NoModelError
from shopsignal.evaluation.outcomes import evaluate_served_predictions
from shopsignal.model.forest import feature_contributions
from shopsignal.model.past_versions import (
    score_requests_as_of_arrival,
    backtest,
    compare_version_predictions,
)
from shopsignal.model.registry import PURCHASE_MODEL, FittedModel, Registry
from shopsignal.model.scoring import Scorer, score_with_latest_version
from shopsignal.model.training import ForestSettings, fit_pipeline, with_probability
from shopsignal.schemas import FEATURE_COLUMNS
from shopsignal.sources.tables import DataFolder
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    assert_same_table,
    frame,
    run_sql_query,
    to_utc_datetime,
    write_tables,
)


@pytest.fixture
def sessions(spark, shop_dir):
    return DataFolder(spark, shop_dir).labeled_sessions.read()


@pytest.mark.parametrize(
    "settings",
    [
        ForestSettings(),
        ForestSettings(num_trees=25, max_depth=11, keep_all_leaves=True),
    ],
    ids=["compiled", "too large to compile"],
)
def test_registered_forest_scores_match_fitted_model(
    spark, sessions, tmp_path, settings
):
    registry = Registry(spark, str(tmp_path))
    pipeline = fit_pipeline(settings.estimator(), sessions)
    assert registry.register(FittedModel(pipeline, 0.5, to_utc_datetime(0))) == 1
    forest = registry.forest(registry.latest())

    scored = Scorer.latest(registry).score(
        with_probability(pipeline, sessions, "fitted")
    )
    pdf = scored.withColumn("parts", feature_contributions(forest)).toPandas()
    contributions = np.stack(pdf["parts"])
    for probs in (
        pdf["probability"],
        contributions[:, -1],
        forest.base_rate() + contributions[:, :-1].sum(axis=1),
    ):
        np.testing.assert_allclose(probs, pdf["fitted"], atol=1e-12)


def test_fifty_deep_forests_are_loaded_in_bounded_batches(spark, tmp_path):
    # Twenty full trees of depth 10 per version. Version v predicts v / 100 at every leaf.
    nodes = pd.MultiIndex.from_product(
        [range(1, 51), range(20), range(2_047)], names=["run_id", "tree_no", "node_no"]
    )
    nodes = nodes.to_frame(index=False)
    is_split = nodes["node_no"] < 1_023
    nodes = nodes.assign(
        feature_index=np.where(is_split, 0, -1),
        threshold=0.0,
        left_no=np.where(is_split, 2 * nodes["node_no"] + 1, -1),
        right_no=np.where(is_split, 2 * nodes["node_no"] + 2, -1),
        weight_0=100.0 - nodes["run_id"],
        weight_1=nodes["run_id"],
    )
    pq.write_table(
        pa.table(nodes).cast(make_arrow_table("forest_nodes", []).schema),
        tmp_path / "forest_nodes.parquet",
    )
    versions = range(1, 51)
    features = {"user_session": "s", **dict.fromkeys(FEATURE_COLUMNS, 1)}
    runs = [
        {
            "run_id": v,
            "model_name": PURCHASE_MODEL,
            "model_version": v,
            "registered_at": to_utc_datetime(v),
        }
        for v in versions
    ]
    registry = Registry(spark, write_tables(tmp_path, model_runs=runs))
    requests = frame(
        spark,
        "scoring_requests",
        [
            features | {"request_id": v, "received_at": to_utc_datetime(v)}
            for v in versions
        ],
    )
    expected_brier_scores = [(v, (v / 100) ** 2) for v in versions]

    with patch.object(
        Registry, "forests", autospec=True, side_effect=Registry.forests
    ) as mock_forests:
        backtest_metrics = backtest(
            frame(spark, "labeled_sessions", [features | {"label": 0}]), registry
        )
        assert_same_rows(
            backtest_metrics.select("model_version", "brier_score"),
            expected_brier_scores,
        )
        serving_metrics = evaluate_served_predictions(
            requests,
            frame(spark, "events_raw", []),
            registry,
            as_of=to_utc_datetime(10_000),
        )
        assert_same_rows(
            serving_metrics.select("model_version", "brier_score"),
            expected_brier_scores,
        )
        assert_same_rows(
            score_requests_as_of_arrival(requests, registry),
            [(v, v, v / 100, 0) for v in versions],
        )
        assert_same_rows(
            compare_version_predictions(requests, registry),
            [(v, v - 1, 50, 0, 0, 0.01, 0.01) for v in versions[1:]],
        )
    assert max(len(call.args[1]) for call in mock_forests.call_args_list) == 13


def test_loading_versions_in_small_batches_preserves_results(spark, rough_dir):
    data = DataFolder(spark, rough_dir)
    registry = Registry(spark, rough_dir)
    predictions = score_requests_as_of_arrival(
        data.requests.read(), registry, pass_nodes=4_000
    )
    assert_same_table(
        predictions, run_sql_query("score_requests_as_of_version", rough_dir)
    )
    backtest_metrics = backtest(
        data.labeled_sessions.read(), registry, pass_nodes=4_000
    )
    assert_same_table(
        backtest_metrics, run_sql_query("backtest_registered_versions", rough_dir)
    )
    prediction_changes = compare_version_predictions(
        data.requests.read(), registry, pass_nodes=4_000
    )
    assert_same_table(
        prediction_changes, run_sql_query("answer_changes_by_version", rough_dir)
    )


def test_empty_registry_fails_latest_scoring_but_not_historical_queries(
    spark, sessions, tmp_path
):
    registry = Registry(spark, str(tmp_path))
    requests = frame(
        spark,
        "scoring_requests",
        [{"request_id": 1, "received_at": to_utc_datetime(0), "view_count": math.nan}],
    )
    with pytest.raises(NoModelError, match="PurchasePredictionModel"):
        score_with_latest_version(requests, registry)
    assert_same_rows(
        score_requests_as_of_arrival(requests, registry), [(1, None, None, None)]
    )
    assert (
        backtest(sessions, registry).isEmpty()
        and compare_version_predictions(requests, registry).isEmpty()
    )
