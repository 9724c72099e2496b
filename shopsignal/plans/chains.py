"""Sequential job pipelines. Stages share data only through persisted tables, so each can be rerun independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.features.table import (
    build_feature_table,
    require_rows,
    validate_features,
)
from shopsignal.functions.columns import coalesce_zero
from shopsignal.ingest.replay import replay_export
from shopsignal.model.forest import predicted_purchase
from shopsignal.model.registry import PURCHASE_MODEL, Registry
from shopsignal.model.scoring import score_with_pipelines
from shopsignal.model.training import (
    ForestSettings,
    train_and_register,
    with_probability,
)
from shopsignal.schemas import EVENT_SCHEMA
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.exports import Export
from shopsignal.sources.tables import Table
from shopsignal.sources.topics import Topic, WritableTopic
from shopsignal.streaming.ingest import start_ingest, start_missing_ingest
from shopsignal.streaming.runner import Schedule, await_all


def features_train_validate(
    events: Table,
    features: Table,
    registry: Registry,
    settings: ForestSettings = ForestSettings(),
    model_name: str = PURCHASE_MODEL,
) -> DataFrame:
    """Rebuild the feature table, train and register a model, validate the features and return a one-row summary.

    A failed stage aborts the pipeline, and an empty feature table aborts it before training.
    """
    build_feature_table(events, features)
    training_result = train_and_register(
        require_rows(features), registry, settings, model_name
    )
    label_histogram = validate_features(features)

    run = registry.latest(model_name)
    return label_histogram.agg(
        F.sum("label_count").alias("session_count"),
        *(
            coalesce_zero(
                F.sum(F.when(F.col("label") == label, F.col("label_count")))
            ).alias(f"label_{label}_count")
            for label in (0, 1)
        ),
        F.lit(training_result.train_rows).cast("bigint").alias("train_rows"),
        F.lit(training_result.test_rows).cast("bigint").alias("test_rows"),
        *(
            F.lit(run[column]).alias(column)
            for column in ("num_trees", "max_depth", "model_version")
        ),
        F.lit(run.logged_auc).alias("roc_auc"),
    )


def export_to_features(
    export: Export,
    rejects: Table,
    topic: WritableTopic,
    checkpoint: str,
    events: Table,
    features: Table,
) -> DataFrame:
    """Publish an export, ingest it from the topic, rebuild the feature table and validate it."""
    replay_export(export, topic, rejects)
    await_all(start_ingest(topic, events, Schedule(checkpoint)))
    features_df = build_feature_table(events, features)
    validate_features(features)
    return features_df


def topic_to_model(
    topic: Topic,
    checkpoint: str,
    events: BatchTable,
    features: Table,
    registry: Registry,
    settings: ForestSettings = ForestSettings(),
    model_name: str = PURCHASE_MODEL,
) -> DataFrame:
    """Ingest the topic's events missing from the event table, rebuild and validate the features, and train a model.

    Return one row per usable session, with its split, the new version's prediction and the run metadata.
    """
    await_all(start_missing_ingest(topic, events, Schedule(checkpoint)))
    features_df = build_feature_table(
        Table(events.spark, events.path, EVENT_SCHEMA), features
    )
    validate_features(features)
    training_result = train_and_register(features_df, registry, settings, model_name)

    run = registry.latest(model_name)
    metadata = {
        "experiment_name": run.experiment_name,
        "model_version": run.model_version,
        "roc_auc": run.logged_auc,
    }
    scored_df = with_probability(training_result.model.pipeline, training_result.split)
    return scored_df.withColumns(
        {column: F.lit(value) for column, value in metadata.items()}
    )


def retrain_and_score(
    features: DataFrame,
    registry: Registry,
    requests: DataFrame,
    model_name: str = PURCHASE_MODEL,
) -> DataFrame:
    """Train and register a new model version, reload it from storage and use it to score the requests.

    `probability_before_save` comes from the in-memory model, to show that serialization preserves predictions.
    """
    fitted_pipeline = train_and_register(
        features, registry, name=model_name
    ).model.pipeline
    run = registry.latest(model_name)
    pipelines = {
        "probability": registry.pipeline(run),
        "probability_before_save": fitted_pipeline,
    }
    return score_with_pipelines(requests, pipelines).select(
        "request_id",
        F.lit(run.model_version).alias("model_version"),
        "is_valid",
        *pipelines,
        predicted_purchase(F.col("probability")),
    )
