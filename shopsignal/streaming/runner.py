"""Helpers for starting streaming queries and awaiting their termination."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopsignal.errors import JobError
from shopsignal.session import is_local_mode, overridden
from shopsignal.sources import files
from shopsignal.sources.tables import Table

# Defaults that the session config can override. State is kept on disk, since it can outgrow the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.05

# Original exceptions raised by batch handlers, since Spark propagates only the error text.
_query_errors: WeakKeyDictionary[StreamingQuery, list[JobError]] = WeakKeyDictionary()


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger of a streaming job.

    With an `interval` such as "10 seconds", the job runs until stopped. Without one, it processes the
    available data and exits; the next run processes only new data.
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> "Schedule":
        """Return a schedule with its own checkpoint subdirectory for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def append_stream(df: DataFrame, table: Table, schedule: Schedule) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics. This query must be the table's only writer."""
    # With a new checkpoint, a file sink would skip already committed batch numbers or hide existing rows.
    is_new_query = not files.exists(table.spark, f"{schedule.checkpoint}/offsets")
    if (
        is_new_query
        and table.is_plain_folder()
        and files.has_data(table.spark, table.path)
    ):
        raise JobError(
            f"{table.path} holds rows that were not written from the checkpoint {schedule.checkpoint}"
        )
    writer = (
        df.writeStream.format(table.format)
        .option("path", table.path)
        .outputMode("append")
    )
    return _start(df.sparkSession, writer, schedule)


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    schedule: Schedule,
    mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its number. It must be idempotent, as batches can be retried."""
    errors = []

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        try:
            handler(batch_df, batch_no)
        except JobError as error:
            errors.append(error)
            raise

    query = _start(
        df.sparkSession,
        df.writeStream.foreachBatch(process_batch).outputMode(mode),
        schedule,
    )
    _query_errors[query] = errors
    return query


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the rest."""
    running = list(queries)
    try:
        while running:
            # Poll in Python instead of blocking in the JVM, so an interrupt can stop the queries gracefully.
            time.sleep(_POLL_SECONDS)
            for query in [query for query in running if not query.isActive]:
                if errors := _query_errors.get(query):
                    raise errors[0]
                query.awaitTermination()
                running.remove(query)
    finally:
        for query in queries:
            query.stop()


def _start(
    spark: SparkSession, writer: DataStreamWriter, schedule: Schedule
) -> StreamingQuery:
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Every shuffle partition gets a state store, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )

    # A query copies the session config when it starts.
    with overridden(spark, missing_settings):
        return (
            writer.option("checkpointLocation", schedule.checkpoint)
            .trigger(**trigger)
            .start()
        )
