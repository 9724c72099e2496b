"""Entry points that run the audits and repairs on a data folder. The source tables are never modified."""

from pyspark.sql import DataFrame, SparkSession

from shopsignal.ingest.exports import select_accepted_lines, parse_export
from shopsignal.quality.audits import (
    compute_daily_quality,
    reconcile,
    find_anomalous_sessions,
)
from shopsignal.quality.repairs import backfill, compact_by_day, deduplicate
from shopsignal.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from shopsignal.sources.exports import LineTable
from shopsignal.sources.tables import DataFolder
from shopsignal.sources.workspace import materialize, new_table


def event_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of the data quality issues that the feature job would handle silently."""
    return compute_daily_quality(DataFolder(spark, data_dir).events.read())


def suspect_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sessions that likely come from bots, shared devices or stuck clients."""
    return find_anomalous_sessions(DataFolder(spark, data_dir).events.read())


def reconcile_export_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event table against the CSV export by date."""
    data = DataFolder(spark, data_dir)
    exported = select_accepted_lines(
        parse_export(LineTable(data.export_lines.read()))
    ).select(*EVENT_COLUMNS)
    return reconcile(materialize(exported), data.events.read())


def deduplicate_replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the event table without the duplicates caused by retries and replays."""
    return deduplicate(
        DataFolder(spark, data_dir).events, new_table(spark, "distinct-events")
    )


def backfill_events_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the event table from the export and return the appended rows."""
    data = DataFolder(spark, data_dir)
    events = new_table(spark, "events", EVENT_SCHEMA)
    events.overwrite(data.events.read())
    return backfill(
        LineTable(data.export_lines.read()), events, new_table(spark, "rejected-lines")
    )


def compact_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted, date-partitioned copy of the event table and return per-partition statistics."""
    return compact_by_day(
        DataFolder(spark, data_dir).events, new_table(spark, "events-by-day")
    )
