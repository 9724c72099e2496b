"""Publish a CSV export to the event topic."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.errors import BadExportError
from shopsignal.functions.json_text import event_json
from shopsignal.ingest.exports import (
    BAD_NUMBER_REASONS,
    select_accepted_lines,
    parse_export,
    rejected_lines,
)
from shopsignal.sources import files
from shopsignal.sources.exports import Export
from shopsignal.sources.tables import Table
from shopsignal.sources.topics import WritableTopic
from shopsignal.sources.workspace import materialize

log = logging.getLogger(__name__)


def parse_and_quarantine_lines(
    export: Export, quarantine_table: Table, strict: bool = False
) -> DataFrame:
    """Parse an export once, write rejected lines to `quarantine_table` and return the accepted lines.

    Existing quarantine rows are replaced for the files in this export and preserved for other files. With
    `strict`, an invalid numeric value fails the job after the rejected lines have been written for repair.
    """
    parsed = export.store(parse_export(export))
    rejected = rejected_lines(parsed)
    _quarantine(rejected, parsed.select("file_name").distinct(), quarantine_table)
    if rejected_count := rejected.count():
        log.warning(
            "Set %d unreadable lines aside in %s", rejected_count, quarantine_table.path
        )
    if strict:
        invalid_row = rejected.filter(
            F.col("reason").isin(*BAD_NUMBER_REASONS.values())
        ).first()
        if invalid_row is not None:
            raise BadExportError(
                f"{invalid_row.reason} in {invalid_row.file_name}, line {invalid_row.line_no}; see {quarantine_table.path}"
            )
    return select_accepted_lines(parsed)


def replay_export(
    export: Export, topic: WritableTopic, quarantine_table: Table, strict: bool = False
) -> DataFrame:
    """Publish one JSON message per accepted line and return those lines with a `message` column.

    Publishing is at-least-once: replaying an export twice sends its events twice.
    """
    messages = parse_and_quarantine_lines(export, quarantine_table, strict).withColumn(
        "message", event_json()
    )
    topic.publish(messages)
    return messages


def _quarantine(
    rejected: DataFrame, processed_files: DataFrame, quarantine_table: Table
) -> None:
    if not files.has_data(quarantine_table.spark, quarantine_table.path):
        quarantine_table.overwrite(rejected)
        return
    replace(quarantine_table, schema=rejected.schema.toDDL()).require_columns()
    existing = quarantine_table.read()
    if existing.join(processed_files, "file_name", "left_semi").isEmpty():
        quarantine_table.append(rejected)
    else:
        # The materialized copy stays in the work folder, so the data is recoverable if the overwrite crashes.
        quarantine_table.overwrite(
            materialize(
                existing.join(processed_files, "file_name", "left_anti").unionByName(
                    rejected
                )
            )
        )
