"""Model jobs that run on a data folder. New models are written to a new registry, never to the input folder."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shopsignal.features.sessions import build_features_by_session
from shopsignal.model.baselines import fit_logistic_regression, segment_sessions
from shopsignal.model.diagnostics import (
    feature_importance,
    score_out_of_time,
    train_early_intent_model,
)
from shopsignal.model.past_versions import (
    score_requests_as_of_arrival,
    backtest,
    compare_version_predictions,
)
from shopsignal.model.promotion import promote_if_better
from shopsignal.model.registry import Registry, get_latest_versions
from shopsignal.model.scoring import Scorer, score_with_latest_version, explain_requests
from shopsignal.model.selection import compare_with_boosted_trees, cross_validate
from shopsignal.model.splits import hash_split, random_split, split_by_shopper
from shopsignal.model.training import train_and_register
from shopsignal.sources.tables import DataFolder
from shopsignal.sources.workspace import new_folder, new_table

_OUT_OF_TIME_CUTOFF = datetime(2019, 11, 1, tzinfo=timezone.utc)


def _read_labeled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).labeled_sessions.read()


def _new_registry(spark: SparkSession) -> Registry:
    return Registry(spark, new_folder(spark, "registry"))


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each session to the training (80%) or test (20%) set, using a fixed seed."""
    return random_split(_read_labeled_sessions(spark, data_dir))


def hash_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions 80/20 by the MD5 hash of their ID, so any tool can reproduce the split."""
    return hash_split(_read_labeled_sessions(spark, data_dir))


def shopper_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored sessions 80/20 by shopper, so models are evaluated on unseen shoppers."""
    return split_by_shopper(DataFolder(spark, data_dir).events.read())


def train_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and register the purchase model, and return its prediction for every session."""
    return train_and_register(
        _read_labeled_sessions(spark, data_dir), _new_registry(spark)
    ).scored_sessions()


def promote_model_if_better(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a candidate and register it in a copy of the registry only if it outperforms the latest version."""
    registry = Registry(spark, data_dir).fork(new_folder(spark, "registry"))
    return promote_if_better(_read_labeled_sessions(spark, data_dir), registry)


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each model, with its hyperparameters and logged AUC."""
    return get_latest_versions(Registry(spark, data_dir).runs())


def score_requests_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all logged requests with the latest purchase model and write the predictions."""
    predictions = score_with_latest_version(
        DataFolder(spark, data_dir).requests.read(), Registry(spark, data_dir)
    )
    return new_table(spark, "answers").overwrite(predictions)


def score_sessions_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored sessions with the latest purchase model and write the predictions."""
    scorer = Scorer.latest(Registry(spark, data_dir))
    sessions = build_features_by_session(DataFolder(spark, data_dir).events.read())
    return new_table(spark, "predictions").overwrite(scorer.score(sessions))


def score_requests_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged request with the model version that was serving when it was received."""
    return score_requests_as_of_arrival(
        DataFolder(spark, data_dir).requests.read(), Registry(spark, data_dir)
    )


def explain_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature contributions to the latest model's prediction for each request."""
    registry = Registry(spark, data_dir)
    return explain_requests(
        DataFolder(spark, data_dir).requests.read(), registry.forest(registry.latest())
    )


def backtest_registered_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all versions of the purchase model on the same labelled sessions."""
    return backtest(_read_labeled_sessions(spark, data_dir), Registry(spark, data_dir))


def answer_changes_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged requests whose prediction changes between consecutive model versions."""
    return compare_version_predictions(
        DataFolder(spark, data_dir).requests.read(), Registry(spark, data_dir)
    )


def tune_forest_cross_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree count and depth with 3-fold cross-validation and register the best model."""
    return cross_validate(_read_labeled_sessions(spark, data_dir), _new_registry(spark))


def boosted_trees_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the same test sessions with a random forest and with gradient-boosted trees."""
    return compare_with_boosted_trees(
        _read_labeled_sessions(spark, data_dir), _new_registry(spark)
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impurity-based and permutation importance of each feature."""
    return feature_importance(_read_labeled_sessions(spark, data_dir))


def out_of_time_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score November 2019 sessions with a forest trained only on earlier events."""
    return score_out_of_time(
        DataFolder(spark, data_dir).events.read(), _OUT_OF_TIME_CUTOFF
    )


def early_intent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the first two minutes of sessions, and return its test scores."""
    return train_early_intent_model(
        DataFolder(spark, data_dir).events.read(), _new_registry(spark)
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and return its coefficients."""
    return fit_logistic_regression(_read_labeled_sessions(spark, data_dir))


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into six behavioural segments, each with its purchase rate."""
    return segment_sessions(_read_labeled_sessions(spark, data_dir))
