"""Entry points that run the export replay and topic checks against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shopsignal.ingest.exports import parse_export, rejected_lines
from shopsignal.ingest.replay import replay_export
from shopsignal.ingest.topic_checks import (
    dead_letters,
    profile_field_usage,
    compute_hourly_delays,
    find_offset_gaps,
)
from shopsignal.sources.exports import LineTable
from shopsignal.sources.tables import DataFolder
from shopsignal.sources.topics import MessageFolder
from shopsignal.sources.workspace import new_folder, new_table


def replay_export_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV export as typed JSON messages and quarantine lines that cannot be parsed."""
    topic = MessageFolder(spark, new_folder(spark, "messages"))
    export = LineTable(DataFolder(spark, data_dir).export_lines.read())
    return replay_export(export, topic, new_table(spark, "rejected-lines"))


def export_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export lines that need repair before a replay, with their rejection reasons."""
    export = LineTable(DataFolder(spark, data_dir).export_lines.read())
    return new_table(spark, "rejected-lines").overwrite(
        rejected_lines(parse_export(export))
    )


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that would lose data during ingestion to a dead-letter table."""
    return new_table(spark, "dead-letters").overwrite(
        dead_letters(DataFolder(spark, data_dir).messages.read())
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by comparing the topic's JSON keys and types with the fixed event schema."""
    return profile_field_usage(DataFolder(spark, data_dir).messages.read())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages from gaps in each partition's offsets."""
    return find_offset_gaps(DataFolder(spark, data_dir).messages.read())


def ingest_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly ingestion delay, which determines how long streaming jobs must wait for late events."""
    return compute_hourly_delays(DataFolder(spark, data_dir).messages.read())
