"""Promote a candidate model only if it outperforms the current one. The service always loads the latest version."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.totals import is_training_row
from shopsignal.model.forest import probability
from shopsignal.model.past_versions import COMPARISON_DECIMALS
from shopsignal.model.registry import PURCHASE_MODEL, FittedModel, Registry
from shopsignal.model.splits import TEST, TRAIN, hash_split, get_train_and_test
from shopsignal.model.training import (
    ForestSettings,
    fit_pipeline,
    require_both_labels,
    roc_auc_by,
    with_probability,
)
from shopsignal.sources.workspace import materialize

_SCORE_COLUMNS = ["current_probability", "candidate_probability"]


def promote_if_better(
    features: DataFrame,
    registry: Registry,
    settings: ForestSettings = ForestSettings(),
    model_name: str = PURCHASE_MODEL,
) -> DataFrame:
    """Train a candidate and register it if its test ROC AUC is strictly higher than the latest version's.

    The run is recorded either way. The split is keyed on session ID, so every candidate is evaluated on the
    same sessions. Returns one row per test session, with both models' probabilities and the promotion decision.
    """
    started_at = datetime.now(timezone.utc)
    current_forest = registry.forest(registry.latest(model_name))
    split_df = hash_split(features.filter(is_training_row()))
    require_both_labels(split_df, "split_name", (TRAIN, TEST))
    train, test = get_train_and_test(split_df)
    pipeline = fit_pipeline(settings.estimator(), train)

    predictions = with_probability(
        pipeline,
        test.withColumn(_SCORE_COLUMNS[0], probability(current_forest)),
        _SCORE_COLUMNS[1],
    )
    scored = materialize(predictions.select("user_session", "label", *_SCORE_COLUMNS))
    model_scores = scored.unpivot("label", _SCORE_COLUMNS, "model", "score")
    auc_by_model = roc_auc_by(
        model_scores.withColumn("probability", F.round("score", COMPARISON_DECIMALS)),
        "model",
    )
    current_auc, candidate_auc = (auc_by_model[(model,)] for model in _SCORE_COLUMNS)

    if promoted := candidate_auc > current_auc:
        registry.register(FittedModel(pipeline, candidate_auc, started_at), model_name)
    else:
        registry.record_unregistered(
            model_name,
            started_at,
            settings.num_trees,
            settings.max_depth,
            candidate_auc,
        )
    decision = {
        "current_auc": current_auc,
        "candidate_auc": candidate_auc,
        "promoted": promoted,
        "serving_version": registry.latest(model_name).model_version,
    }
    return scored.withColumns(
        {column: F.lit(value) for column, value in decision.items()}
    )
