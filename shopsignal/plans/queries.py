"""Entry points that run the end-to-end pipelines and operational simulations on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shopsignal.model.registry import Registry
from shopsignal.plans.chains import (
    export_to_features,
    features_train_validate,
    retrain_and_score,
    topic_to_model,
)
from shopsignal.plans.drills import simulate_model_swap, simulate_restart
from shopsignal.schemas import EVENT_SCHEMA
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.exports import LineTable
from shopsignal.sources.tables import DataFolder
from shopsignal.sources.topics import ArchivedTopic, MessageFolder
from shopsignal.sources.workspace import new_folder, new_table
from shopsignal.streaming.ingest import seed_events


def batch_features_train_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from stored events, train and register a model, and validate the feature table."""
    registry = Registry(spark, new_folder(spark, "registry"))
    return features_train_validate(
        DataFolder(spark, data_dir).events, new_table(spark, "features"), registry
    )


def export_to_features_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV export as messages through streaming ingestion, then build and validate the feature table."""
    return export_to_features(
        LineTable(DataFolder(spark, data_dir).export_lines.read()),
        rejects=new_table(spark, "rejected-lines"),
        topic=MessageFolder(spark, new_folder(spark, "messages")),
        checkpoint=new_folder(spark, "checkpoint"),
        events=new_table(spark, "events", EVENT_SCHEMA),
        features=new_table(spark, "features"),
    )


def topic_to_registered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new messages into a deduplicated event table and add a new model version to a copy of the registry."""
    data = DataFolder(spark, data_dir)
    events = BatchTable(spark, new_folder(spark, "events"))
    seed_events(data.events, events)
    return topic_to_model(
        ArchivedTopic(data.messages),
        checkpoint=new_folder(spark, "checkpoint"),
        events=events,
        features=new_table(spark, "features"),
        registry=Registry(spark, data_dir).fork(new_folder(spark, "registry")),
    )


def retrain_register_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model, register it in a copy of the registry, and score all requests with the new version."""
    data = DataFolder(spark, data_dir)
    registry = Registry(spark, data_dir).fork(new_folder(spark, "registry"))
    return retrain_and_score(
        data.labeled_sessions.read(), registry, data.requests.read()
    )


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion halfway through the topic and restart it; every message is stored exactly once."""
    return simulate_restart(
        DataFolder(spark, data_dir).messages.read(), new_folder(spark, "restart")
    )


def stream_retrain_and_swap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests without downtime while a model is retrained on the topic's sessions and hot-swapped in."""
    data = DataFolder(spark, data_dir)
    return simulate_model_swap(
        ArchivedTopic(data.messages),
        data.labeled_sessions,
        data.requests.read(),
        Registry(spark, data_dir),
        new_folder(spark, "model-swap"),
    )
