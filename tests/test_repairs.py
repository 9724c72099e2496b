"""Tests for event table compaction and backfills."""

from datetime import date

import pytest

from shopsignal.errors import JobError
from shopsignal.quality.queries import compact_events_by_day
from shopsignal.quality.repairs import backfill, compact_by_day
from shopsignal.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from shopsignal.session import overridden
from shopsignal.sources.exports import LineTable
from shopsignal.sources.tables import DataFolder, Table
from shopsignal.sources.topics import ArchivedTopic
from shopsignal.streaming.ingest import start_ingest
from shopsignal.streaming.runner import Schedule, await_all
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    event,
    frame,
    run_sql_query,
    stored_table,
)


def make_event_table(spark, path, rows) -> Table:
    table = Table(spark, str(path), EVENT_SCHEMA)
    table.overwrite(frame(spark, "events_raw", rows).repartition(4))
    return table


def test_compaction_reports_one_file_per_small_partition(spark, rough_dir):
    daily_stats = compact_events_by_day(spark, rough_dir).toArrow()
    assert_same_table(
        daily_stats.drop_columns("file_count"),
        run_sql_query("daily_event_totals", rough_dir),
    )
    assert set(daily_stats["file_count"].to_pylist()) == {1}


def test_compaction_splits_large_partitions_and_overwrites_only_input_dates(
    spark, tmp_path
):
    compacted = Table(spark, f"{tmp_path}/by_day")
    source = make_event_table(
        spark, tmp_path / "first", [event()] * 400 + [event(86_400)]
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        file_counts = dict(
            compact_by_day(source, compacted, rows_per_file=100)
            .select("event_date", "file_count")
            .collect()
        )
    assert (
        1 < file_counts[date(2019, 11, 1)] <= 4 and file_counts[date(2019, 11, 2)] == 1
    )

    assert (
        compact_by_day(
            make_event_table(spark, tmp_path / "second", [event(5)]), compacted
        ).count()
        == 1
    )
    assert_same_rows(
        compacted.read().select(*EVENT_COLUMNS),
        [tuple(event(ts).values()) for ts in (5, 86_400)],
    )


def test_backfill_appends_to_daily_partitions_and_is_idempotent(
    spark, rough_dir, tmp_path
):
    data = DataFolder(spark, rough_dir)
    target = Table(spark, f"{tmp_path}/by_day", EVENT_SCHEMA)
    compact_by_day(data.events, target)
    assert_same_table(
        target.read().select(*EVENT_COLUMNS), stored_table(rough_dir, "events_raw")
    )

    missing = run_sql_query("backfill_events_from_export", rough_dir)
    rejects = Table(spark, f"{tmp_path}/rejects")
    assert_same_table(
        backfill(LineTable(data.export_lines.read()), target, rejects), missing
    )
    assert backfill(LineTable(data.export_lines.read()), target, rejects).isEmpty()
    assert target.read().count() == data.events.read().count() + missing.num_rows
    assert_same_table(rejects.read(), run_sql_query("export_rejected_lines", rough_dir))


def test_backfill_rejects_streaming_sink_table(spark, rough_dir, tmp_path):
    data = DataFolder(spark, rough_dir)
    events = Table(spark, f"{tmp_path}/events", EVENT_SCHEMA)
    await_all(
        start_ingest(
            ArchivedTopic(data.messages), events, Schedule(f"{tmp_path}/checkpoint")
        )
    )
    with pytest.raises(JobError, match="work on a copy"):
        backfill(
            LineTable(data.export_lines.read()),
            events,
            Table(spark, f"{tmp_path}/rejects"),
        )
