"""Random forest diagnostics: feature importance, out-of-time validation and early-session prediction."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.features.point_in_time import build_early_session_features
from shopsignal.features.sessions import select_labelled_features
from shopsignal.functions.events import SECOND
from shopsignal.functions.totals import event_totals, is_training_row
from shopsignal.model.forest import predicted_purchase
from shopsignal.model.registry import FittedModel, Registry
from shopsignal.model.splits import TEST, TRAIN, hash_split, get_train_and_test
from shopsignal.model.training import (
    ForestSettings,
    fit_pipeline,
    held_out_auc,
    roc_auc_by,
    with_probability,
)
from shopsignal.operators.events import timed_session_events
from shopsignal.schemas import FEATURE_COLUMNS
from shopsignal.sources.workspace import create_literal_df, materialize

EARLY_INTENT_MODEL = "EarlyIntentModel"

_IMPORTANCE_SCHEMA = "feature string, test_rows bigint, split_importance double, base_auc double, auc_drop double"
_NO_FEATURE = ""
_ROWS_PER_PERMUTATION_GROUP = 100_000


def feature_importance(
    features: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compute each feature's Gini importance and permutation importance (the drop in test ROC AUC)."""
    train, test = get_train_and_test(hash_split(features.filter(is_training_row())))
    pipeline = fit_pipeline(settings.estimator(), train)
    test_count = test.count()

    variants = [
        F.struct(
            F.lit(permuted).alias("shuffled"),
            *(
                (F.col("donor")[name] if name == permuted else F.col(name)).alias(name)
                for name in FEATURE_COLUMNS
            ),
        )
        for permuted in (_NO_FEATURE, *FEATURE_COLUMNS)
    ]
    paired = with_permuted_features(
        test, test_count // _ROWS_PER_PERMUTATION_GROUP + 1, settings.seed
    )
    aucs = roc_auc_by(
        with_probability(
            pipeline, paired.select("label", F.inline(F.array(*variants)))
        ),
        "shuffled",
    )

    base_auc = aucs.get((_NO_FEATURE,))
    results = [
        (
            name,
            test_count,
            float(importance),
            base_auc,
            None if base_auc is None else base_auc - aucs[(name,)],
        )
        for name, importance in zip(
            FEATURE_COLUMNS, pipeline.stages[-1].featureImportances.toArray()
        )
    ]
    return create_literal_df(features.sparkSession, results, _IMPORTANCE_SCHEMA)


def with_permuted_features(sessions: DataFrame, rings: int, seed: int) -> DataFrame:
    """Add a `donor` struct with another session's features, sampled without replacement.

    Sessions are hashed into `rings` groups, and each takes the features of the next in its group, wrapping around.
    This permutes the whole table in one shuffle, with every session equally likely to be the donor.
    """
    session_hash = F.xxhash64(F.lit("donor"), F.lit(seed), "user_session")
    window = Window.partitionBy(F.pmod(session_hash, F.lit(rings))).orderBy(
        session_hash, "user_session"
    )
    features = F.struct(*FEATURE_COLUMNS)
    return sessions.withColumn(
        "donor",
        F.coalesce(F.lead(features).over(window), F.first(features).over(window)),
    )


def score_out_of_time(
    events: DataFrame, cutoff: datetime, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train on events before `cutoff` and score the sessions that start at or after it."""
    split_name = (
        F.when(F.col(SECOND) < cutoff.timestamp(), TRAIN)
        .otherwise(TEST)
        .alias("split_name")
    )
    parts = (
        timed_session_events(events)
        .groupBy("user_session", split_name)
        .agg(*event_totals())
    )

    # A session that spans the cutoff has one part in each split. Keep only the earlier part.
    is_first_part = F.col("first_second") == F.min("first_second").over(
        Window.partitionBy("user_session")
    )
    sessions = select_labelled_features(
        parts.withColumn("is_first_part", is_first_part).filter("is_first_part"),
        "split_name",
    )
    train, test = get_train_and_test(materialize(sessions.filter(is_training_row())))
    scored = with_probability(
        fit_pipeline(settings.estimator(), train), test.drop("split_name")
    )
    return scored.select("*", predicted_purchase(F.col("probability")))


def train_early_intent_model(
    events: DataFrame,
    registry: Registry,
    observation_seconds: int = 120,
    settings: ForestSettings = ForestSettings(keep_all_leaves=True),
) -> DataFrame:
    """Train and register a model that predicts a later purchase from a session's first `observation_seconds`.

    Returns the scored test set.
    """
    started_at = datetime.now(timezone.utc)
    early_features = materialize(
        build_early_session_features(events, observation_seconds).filter(
            is_training_row()
        )
    )
    train, test = get_train_and_test(hash_split(early_features))
    pipeline = fit_pipeline(settings.estimator(), train)
    scored = with_probability(pipeline, test)
    registry.register(
        FittedModel(pipeline, held_out_auc(scored), started_at), EARLY_INTENT_MODEL
    )
    return scored.select(*early_features.columns, "probability")
