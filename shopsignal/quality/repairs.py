"""Repair jobs for the event table: deduplication, backfill and small-file compaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.errors import DataLossError
from shopsignal.functions.columns import coalesce_zero
from shopsignal.functions.events import event_date, finite_price, session_or_null
from shopsignal.ingest.replay import parse_and_quarantine_lines
from shopsignal.operators.events import distinct_events
from shopsignal.operators.lookup import lookup_join
from shopsignal.quality.audits import count_event_copies
from shopsignal.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from shopsignal.sources.exports import Export
from shopsignal.sources.tables import Table
from shopsignal.sources.workspace import materialize


def deduplicate(events: Table, target: Table) -> DataFrame:
    """Write the distinct events to `target`, each with its number of `copies`, and return the new table."""
    target.require_apart_from(events)
    return target.overwrite(distinct_events(events.read()))


def backfill(export: Export, events: Table, rejects: Table) -> DataFrame:
    """Append and return the distinct exported events that are missing from the table.

    The job is idempotent and never modifies existing rows. If the table was written by
    `compact_by_day`, new rows are appended to their date partition.
    """
    rejects.require_apart_from(events)
    stored = events.read()
    copy_counts = count_event_copies(
        parse_and_quarantine_lines(export, rejects), stored
    )
    missing = materialize(
        copy_counts.filter(F.col("stored") == 0).select(*EVENT_COLUMNS)
    )
    if missing.isEmpty():
        return missing
    if "event_date" in stored.columns:
        events.append(
            missing.withColumn("event_date", event_date()), partition_by="event_date"
        )
    else:
        events.append(missing)
    return missing


def compact_by_day(
    events: Table, target: Table, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Compact the events into date partitions in `target`, verify the output, and return per-partition statistics.

    Each partition gets at most `max(1, row_count // rows_per_file)` files, and large partitions are
    written by multiple tasks in parallel. Partitions for dates not in `events` are left unchanged.
    """
    target.require_apart_from(events)
    source = (
        events.read()
        .select(*EVENT_COLUMNS, event_date().alias("event_date"))
        .withColumn("day", _day_key())
    )
    expected = materialize(
        source.groupBy("day").agg(F.count("*").alias("event_count"), _checksum())
    )

    layout = expected.select(
        "day",
        F.greatest(F.floor(F.col("event_count") / rows_per_file), F.lit(1)).alias(
            "files"
        ),
    )
    num_partitions = layout.agg(F.sum("files")).first()[0] or 1
    # Assign row IDs in read order so that a retried task partitions its rows deterministically.
    with_row_ids = source.withColumn("row_id", F.monotonically_increasing_id())
    (
        lookup_join(with_row_ids, layout, ["day"])
        .repartition(num_partitions, "day", F.col("row_id") % F.col("files"))
        .select(*EVENT_COLUMNS, "event_date")
        .write.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .save(target.path, target.format, mode="overwrite", partitionBy="event_date")
    )

    stored = Table(
        target.spark, target.path, f"{EVENT_SCHEMA}, event_date date", target.format
    ).read()
    stored = stored.select(
        "*", F.col("_metadata.file_path").alias("file"), _day_key().alias("day")
    )
    actual = materialize(
        _describe_days(
            lookup_join(stored, expected.select("day"), ["day"], "left_semi")
        )
    )
    if not expected.exceptAll(actual.select(*expected.columns)).isEmpty():
        raise DataLossError(
            f"{target.path} does not hold the same rows as {events.path}"
        )
    return actual.select(
        "event_date", "event_count", "session_count", "price_sum", "file_count"
    )


def _day_key() -> Column:
    """Return the event date as a non-null join key."""
    return F.coalesce(F.unix_date("event_date"), F.lit(-(2**31)))


def _checksum() -> Column:
    """Return an order-independent checksum of the rows, summed as decimals to avoid overflow."""
    return F.sum(F.hash(*EVENT_COLUMNS).cast("decimal(10,0)")).alias("checksum")


def _describe_days(stored: DataFrame) -> DataFrame:
    file_stats = stored.groupBy("day", "event_date", "file").agg(
        F.count("*").alias("rows"), F.sum(finite_price()).alias("prices"), _checksum()
    )
    day_stats = file_stats.groupBy("day", "event_date").agg(
        F.sum("rows").alias("event_count"),
        coalesce_zero(F.sum("prices")).alias("price_sum"),
        F.count("*").alias("file_count"),
        F.sum("checksum").alias("checksum"),
    )
    return day_stats.join(
        stored.groupBy("day").agg(
            F.count_distinct(session_or_null()).alias("session_count")
        ),
        "day",
    )
