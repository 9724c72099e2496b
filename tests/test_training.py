"""Tests for train/test splitting and model training, evaluated on held-out sessions."""

import hashlib
import math
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from shopsignal.errors import JobError, MissingLabelError, NoModelError
from shopsignal.model import queries, selection
from shopsignal.model.baselines import fit_logistic_regression, segment_sessions
from shopsignal.model.diagnostics import (
    EARLY_INTENT_MODEL,
    score_out_of_time,
    train_early_intent_model,
    with_permuted_features,
)
from shopsignal.model.promotion import promote_if_better
from shopsignal.model.registry import DEFAULT_EXPERIMENT, Registry
from shopsignal.model.selection import compare_with_boosted_trees, cross_validate
from shopsignal.model.splits import random_split, get_train_and_test
from shopsignal.model.training import fit_pipeline, train_and_register, train_forest
from shopsignal.schemas import FEATURE_COLUMNS
from shopsignal.sources.tables import DataFolder
from tests.helpers import (
    NOVEMBER_START_EPOCH,
    assert_same_rows,
    assert_same_table,
    event,
    frame,
    pairwise_auc,
    run_sql_query,
    stored_table,
    to_utc_datetime,
    write_tables,
)

FEATURES = list(FEATURE_COLUMNS)


@pytest.fixture
def registry(spark, tmp_path) -> Registry:
    return Registry(spark, f"{tmp_path}/registry")


def read_labeled_sessions(spark, data_dir):
    return DataFolder(spark, data_dir).labeled_sessions.read()


def load_training_rows(data_dir) -> pd.DataFrame:
    return run_sql_query("training_rows", data_dir).to_pandas()


def md5_bucket(session_id: str, num_buckets: int) -> int:
    return int(hashlib.md5(session_id.encode()).hexdigest()[:8], 16) % num_buckets


def best_single_feature_auc(sessions: pd.DataFrame) -> float:
    return max(
        pairwise_auc(sessions[feature], sessions["label"]) for feature in FEATURES
    )


def assert_valid_scores(test_df: pd.DataFrame) -> None:
    """Assert that scores are in [0, 1], depend only on features, and nearly match or beat the best single-feature AUC."""
    assert test_df["probability"].between(0, 1).all()
    assert test_df.groupby(FEATURES)["probability"].nunique().max() == 1
    assert (
        pairwise_auc(test_df["probability"], test_df["label"])
        >= best_single_feature_auc(test_df) - 0.03
    )


def test_random_split_is_proportional_and_depends_only_on_seed(spark, shop_dir):
    split = queries.random_train_test_split(spark, shop_dir).toArrow()
    assert_same_table(
        split.drop_columns("split_name"), stored_table(shop_dir, "labeled_sessions")
    )
    for _, split_names in split.to_pandas().groupby("label")["split_name"]:
        assert abs(
            (split_names == "test").sum() - 0.2 * len(split_names)
        ) <= 2 * math.sqrt(len(split_names))

    assert_same_table(
        random_split(read_labeled_sessions(spark, shop_dir).repartition(3)), split
    )
    assert (
        random_split(read_labeled_sessions(spark, shop_dir), seed=1).toArrow() != split
    )


def test_training_logs_held_out_auc(spark, shop_dir, registry):
    training = train_and_register(read_labeled_sessions(spark, shop_dir), registry)
    scored_df = (
        training.scored_sessions()
        .toPandas()
        .merge(load_training_rows(shop_dir), validate="1:1")
    )
    test_df = scored_df[scored_df["split_name"] == "test"]
    assert (len(scored_df), len(test_df)) == (
        training.train_rows + training.test_rows,
        training.test_rows,
    )
    assert (scored_df["predicted_purchase"] == (scored_df["probability"] > 0.5)).all()
    assert_valid_scores(test_df)

    run = registry.latest()
    assert (run.model_version, run.num_trees, run.max_depth) == (1, 20, 5)
    assert set(scored_df["roc_auc"]) == {run.logged_auc}
    assert run.logged_auc == pytest.approx(
        pairwise_auc(test_df["probability"], test_df["label"])
    )
    rescored_df = registry.pipeline(run).transform(
        get_train_and_test(training.split)[1]
    )
    assert run.logged_auc == pytest.approx(
        BinaryClassificationEvaluator(numBins=0).evaluate(rescored_df)
    )


def test_training_skips_invalid_rows_and_is_deterministic(spark, rough_dir):
    first, second = (
        train_forest(read_labeled_sessions(spark, rough_dir))
        .scored_sessions()
        .toArrow()
        for _ in range(2)
    )
    assert (
        first.num_rows
        == len(load_training_rows(rough_dir))
        < stored_table(rough_dir, "labeled_sessions").num_rows
    )
    assert_same_table(first, second)


def test_training_without_positive_labels_logs_failure_and_registers_no_model(
    spark, rough_dir, registry
):
    negatives_df = read_labeled_sessions(spark, rough_dir).where("label = 0")
    for fit in (
        train_and_register,
        cross_validate,
        lambda df, _: fit_logistic_regression(df),
    ):
        with pytest.raises(MissingLabelError):
            fit(negatives_df, registry)
    with pytest.raises(NoModelError):
        registry.latest()
    assert_same_rows(
        registry.runs().select("model_version", "num_trees", "logged_auc"),
        [(None, 20, None)],
    )


def test_cross_validation_registers_best_hyperparameters(spark, shop_dir, registry):
    with patch.object(selection, "fit_pipeline", side_effect=fit_pipeline) as fit_spy:
        trials = cross_validate(
            read_labeled_sessions(spark, shop_dir), registry
        ).toPandas()
    fitted_params = [
        (call.args[0].getNumTrees(), call.args[0].getMaxDepth())
        for call in fit_spy.call_args_list[:-1]
    ]
    assert sorted(fitted_params) == [
        (trees, depth) for trees in (10, 20) for depth in (3, 5, 7) for _ in range(3)
    ]
    sessions = load_training_rows(shop_dir)
    for fold_no, fold in sessions.groupby(
        sessions["user_session"].map(lambda session_id: md5_bucket(session_id, 3))
    ):
        fold_trials = trials[trials["fold_no"] == fold_no]
        assert (
            fold_trials[["train_rows", "test_rows"]].values.tolist()
            == [[len(sessions) - len(fold), len(fold)]] * 6
        )
        assert fold_trials["roc_auc"].min() >= best_single_feature_auc(fold) - 0.05

    trials_by_params = trials.groupby(["num_trees", "max_depth"])
    assert np.allclose(
        trials["mean_auc"], trials_by_params["roc_auc"].transform("mean")
    )
    best_params = trials_by_params["mean_auc"].first().idxmax()
    run = registry.latest()
    assert trials[trials["is_best"]].index.equals(
        trials_by_params.get_group(best_params).index
    )
    assert (run.num_trees, run.max_depth) == best_params
    assert registry.trials().count() == 6


def test_forest_and_boosted_trees_score_same_test_sessions(spark, shop_dir, registry):
    sessions = load_training_rows(shop_dir)
    scored_df = (
        compare_with_boosted_trees(read_labeled_sessions(spark, shop_dir), registry)
        .toPandas()
        .merge(sessions)
    )
    logged_aucs = dict(registry.trials().select("model_kind", "roc_auc").collect())
    assert set(logged_aucs) == set(scored_df["model_kind"]) == {"forest", "boosted"}
    for model_kind, test_df in scored_df.groupby("model_kind"):
        assert sorted(test_df["user_session"]) == sorted(
            s for s in sessions["user_session"] if md5_bucket(s, 10) >= 8
        )
        assert set(test_df["roc_auc"]) == {logged_aucs[model_kind]}
        assert logged_aucs[model_kind] == pytest.approx(
            pairwise_auc(test_df["probability"], test_df["label"])
        )
        assert_valid_scores(test_df)


def test_permuting_only_predictive_feature_drops_auc_to_chance(spark, tmp_path):
    rng = np.random.default_rng(4)
    sessions = pd.DataFrame(rng.integers(3, size=(8_000, 4)), columns=FEATURES)
    sessions["label"] = rng.binomial(1, 0.05 + 0.4 * sessions["cart_count"])
    rows = sessions.assign(user_session=sessions.index.astype(str)).to_dict("records")
    importance_df = queries.forest_feature_importance(
        spark, write_tables(tmp_path, labeled_sessions=rows)
    )

    metrics = importance_df.toPandas().set_index("feature")
    cart_metrics = metrics.loc["cart_count"]
    assert metrics["split_importance"].min() >= 0 and metrics[
        "split_importance"
    ].sum() == pytest.approx(1)
    assert cart_metrics.split_importance > 0.9 and cart_metrics.base_auc > 0.8
    assert cart_metrics.base_auc - cart_metrics.auc_drop == pytest.approx(0.5, abs=0.05)
    assert metrics["auc_drop"].drop("cart_count").abs().max() < 0.02
    assert cart_metrics.test_rows == sum(
        md5_bucket(row["user_session"], 10) >= 8 for row in rows
    )


def test_permuted_features_are_uncorrelated_permutation_of_originals(spark):
    sessions = frame(
        spark,
        "labeled_sessions",
        [{"user_session": str(n), "view_count": n} for n in range(500)],
    )
    original, permuted = np.array(
        with_permuted_features(sessions, rings=7, seed=1)
        .select("view_count", "donor.view_count")
        .collect()
    ).T
    assert sorted(permuted) == list(range(500))
    assert abs(np.corrcoef(original, permuted)[0, 1]) < 0.15


def test_out_of_time_evaluation_produces_valid_scores(spark, shop_dir):
    scored_df = queries.out_of_time_evaluation(spark, shop_dir)
    expected = run_sql_query("november_sessions", shop_dir)
    assert_same_table(scored_df.select(expected.column_names), expected)
    assert_valid_scores(scored_df.toPandas())


def test_purchases_at_or_after_cutoff_do_not_leak_into_training(spark):
    spanning_cutoff = [event(-1, "cart"), event(0, "purchase")]
    after_cutoff = [
        event(0, "cart", user_session="later"),
        event(1, "purchase", user_session="later"),
    ]
    infinite_price = [event(5, user_session="endless", price=math.inf)]
    scored_df = score_out_of_time(
        frame(spark, "events_raw", spanning_cutoff + after_cutoff + infinite_price),
        to_utc_datetime(NOVEMBER_START_EPOCH),
    )
    assert_same_rows(scored_df, [("later", 0, 1, 2.0, 1, 1, 0.0, 0)])


def test_early_intent_model_uses_only_initial_events_and_is_registered(
    spark, shop_dir, rough_dir, registry
):
    for data_dir in (rough_dir, shop_dir):
        scored_df = train_early_intent_model(
            DataFolder(spark, data_dir).events.read(), registry
        )
        assert_same_table(
            scored_df.drop("probability"), run_sql_query("held_out_openings", data_dir)
        )
    assert_valid_scores(scored_df.toPandas())
    assert registry.latest(EARLY_INTENT_MODEL).model_version == 2


def test_logistic_regression_minimizes_regularized_loss(spark, rough_dir):
    terms = queries.logistic_baseline(spark, rough_dir).toPandas()
    sessions = load_training_rows(rough_dir)
    assert list(terms["term"]) == ["intercept", *FEATURES]
    design_matrix = np.column_stack(
        [np.ones(len(sessions)), np.log1p(sessions[FEATURES].clip(lower=0))]
    )
    weights = terms["coefficient"].to_numpy()
    labels = sessions["label"].to_numpy()
    probabilities = 1 / (1 + np.exp(-design_matrix @ weights))

    gradient = (
        design_matrix.T @ (probabilities - labels) / len(labels)
        + 0.01 * np.r_[0, weights[1:]]
    )
    assert np.abs(gradient).max() < 1e-10
    assert np.allclose(
        terms["mean_log_loss"],
        -np.log(np.where(labels, probabilities, 1 - probabilities)).mean(),
    )
    assert set(terms["row_count"]) == {len(sessions)}


def test_logistic_regression_raises_if_not_converged(spark, rough_dir):
    with pytest.raises(JobError, match="not settled"):
        fit_logistic_regression(read_labeled_sessions(spark, rough_dir), max_steps=1)


def test_promotes_only_strictly_better_candidate_but_logs_every_run(
    spark, shop_dir, rough_dir, tmp_path
):
    # The models in rough_dir are randomly generated, so the first candidate beats them. The second ties with the first.
    registry = Registry(spark, rough_dir).fork(f"{tmp_path}/registry")
    first, second = (
        promote_if_better(read_labeled_sessions(spark, shop_dir), registry).toPandas()
        for _ in range(2)
    )
    held_out_ids = sorted(
        s
        for s in load_training_rows(shop_dir)["user_session"]
        if md5_bucket(s, 10) >= 8
    )
    for df, promoted in ((first, True), (second, False)):
        assert sorted(df["user_session"]) == held_out_ids
        assert set(zip(df["promoted"], df["serving_version"])) == {(promoted, 11)}
        for model in ("current", "candidate"):
            assert np.allclose(
                df[f"{model}_auc"],
                pairwise_auc(df[f"{model}_probability"].round(9), df["label"]),
            )
    logged_runs = (
        registry.runs()
        .where(f"experiment_name = '{DEFAULT_EXPERIMENT}'")
        .select("model_version", "logged_auc")
    )
    assert_same_rows(
        logged_runs,
        [(version, float(first["candidate_auc"][0])) for version in (11, None)],
    )


def test_segments_have_low_inertia_and_consistent_statistics(spark, shop_dir):
    df = (
        queries.session_segments(spark, shop_dir)
        .toPandas()
        .merge(load_training_rows(shop_dir), validate="1:1")
    )
    log_features = np.log1p(df[FEATURES].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std()
    segments = df.groupby("segment_no")
    centroids = points.groupby(df["segment_no"]).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == list(range(6))
    assert np.allclose(df["squared_distance"], distances[df.index, df["segment_no"]])
    assert (distances.argmin(axis=1) == df["segment_no"]).mean() > 0.95
    assert df["squared_distance"].sum() < 1.1 * best_kmeans_inertia(
        points.to_numpy(), 6
    )
    assert (df["segment_size"] == segments["label"].transform("size")).all()
    assert np.allclose(df["segment_purchase_rate"], segments["label"].transform("mean"))


def best_kmeans_inertia(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest inertia (sum of squared distances) across random restarts of Lloyd's algorithm."""
    rng, inertias = np.random.default_rng(3), []
    for _ in range(20):
        centroids = rng.choice(np.unique(points, axis=0), num_clusters, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def test_identical_sessions_form_one_segment(spark):
    rows = [
        {"user_session": str(i), **dict.fromkeys(FEATURES, 3), "label": i % 2}
        for i in range(4)
    ]
    segments = segment_sessions(frame(spark, "labeled_sessions", rows)).drop(
        "user_session"
    )
    assert_same_rows(segments, [(0, 0.0, 4, 0.5)] * 4)
