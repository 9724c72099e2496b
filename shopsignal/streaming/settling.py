"""Event-time aggregations finalized by a watermark, regardless of the order in which partitions are read.

Spark's watermark follows the fastest partition, so it would close windows that a slower one still has
messages for. This module's watermark (`frontier`), before which all events have arrived, follows the
slowest partition. Each batch is pre-aggregated into a log stored with the checkpoint, and logged rows are
finalized as the watermark passes them. A message behind the watermark fails its batch before anything is
committed, so a restart cannot skip it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignal.errors import DataLossError
from shopsignal.functions.events import SECOND
from shopsignal.functions.times import MINUTE
from shopsignal.ingest.topic_checks import MAX_DELAY
from shopsignal.sources import files
from shopsignal.sources.batch_tables import BATCH_NO, BatchTable
from shopsignal.sources.tables import Table
from shopsignal.sources.topics import Topic
from shopsignal.sources.workspace import create_literal_df
from shopsignal.streaming.runner import Schedule, for_each_batch
from shopsignal.streaming.timeliness import filter_on_time_events

# The watermark advances in increments of this many seconds, so most small batches are only logged.
TIME_BUCKET_SECONDS = 5 * MINUTE

_BEGINNING, _END = -(2**62), 2**62
_NO_PARTITION = -1
_PROGRESS_SCHEMA = "partitions array<bigint>, clocks array<bigint>, frontier bigint, first_open bigint, settled_in bigint"


@dataclass(frozen=True)
class WatermarkPolicy:
    """Policy for deriving the watermark from per-partition broker timestamps.

    The watermark needs a message from each of the topic's `partitions` to advance. If the partition count is
    unknown, only `mark_end_of_stream` closes windows. Within a partition, broker timestamps may be out of order
    by at most `disorder` seconds.
    """

    partitions: int | None = None
    disorder: int = 15 * MINUTE

    def at(self, partition_timestamps: dict[int, int]) -> int:
        """Return the watermark in epoch seconds, given each partition's latest broker timestamp.

        No on-time event earlier than the watermark can still arrive.
        """
        if not self.partitions or len(partition_timestamps) < self.partitions:
            return _BEGINNING
        return (
            (min(partition_timestamps.values()) - self.disorder - MAX_DELAY)
            // TIME_BUCKET_SECONDS
            * TIME_BUCKET_SECONDS
        )


@dataclass(frozen=True)
class WatermarkAggregation:
    """A two-phase aggregation of on-time events.

    `reduce` pre-aggregates a batch into rows that each lie within one time bucket (`TIME_BUCKET_SECONDS`),
    timestamped by `event_time_sec`. `settle` takes the rows before a watermark and the watermark itself. It
    returns the final results and the state rows to pass to its next call.
    """

    reduce: Callable[[DataFrame], DataFrame]
    settle: Callable[[DataFrame, int], tuple[DataFrame, DataFrame]]


class _Progress(NamedTuple):
    """Checkpointed job progress, including the first batch with pending rows and the last batch to finalize any."""

    partitions: list[int]
    clocks: list[int]
    frontier: int = _BEGINNING
    first_open: int = 0
    settled_in: int | None = None


def start_watermark_aggregation(
    topic: Topic,
    aggregation: WatermarkAggregation,
    output_table: BatchTable,
    schedule: Schedule,
    frontier: WatermarkPolicy,
) -> StreamingQuery:
    """Append each result of `aggregation` exactly once, in the batch that finalizes it."""
    spark = output_table.spark
    log_table, state_table = (
        BatchTable(spark, f"{schedule.checkpoint}/{name}")
        for name in ("log", "carried")
    )
    progress_table = BatchTable(
        spark, f"{schedule.checkpoint}/progress", schema=_PROGRESS_SCHEMA
    )

    def finalize_rows(previous: _Progress, watermark: int, batch_no: int) -> int:
        """Finalize rows between the previous and new watermarks, and return the first batch with pending rows."""
        log_df = log_table.batches(range(previous.first_open, batch_no + 1))
        event_time = F.col(SECOND)
        ready_df = log_df.filter(
            (previous.frontier <= event_time) & (event_time < watermark)
        ).drop(BATCH_NO)
        if previous.settled_in is not None:
            ready_df = ready_df.unionByName(
                state_table.batches([previous.settled_in]).drop(BATCH_NO)
            )
        finalized_df, pending_df = aggregation.settle(ready_df, watermark)
        output_table.write(finalized_df, batch_no)
        if watermark == _END:
            return batch_no
        state_table.write(pending_df, batch_no)
        return (
            log_df.filter(event_time >= watermark)
            .agg(F.coalesce(F.min(BATCH_NO), F.lit(batch_no)))
            .first()[0]
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        previous = (
            _Progress(*progress_table.batches([batch_no - 1]).drop(BATCH_NO).first())
            if batch_no
            else _Progress([], [])
        )
        log_table.write(aggregation.reduce(filter_on_time_events(batch_df)), batch_no)
        if (
            batch_no
            and not log_table.batches([batch_no])
            .filter(F.col(SECOND) < previous.frontier)
            .isEmpty()
        ):
            raise DataLossError(
                f"batch {batch_no} holds on-time messages whose windows have closed; rerun with a new checkpoint "
                "and output, giving the number of all partitions and enough disorder"
            )

        partition_timestamps, has_ended = _advance_partition_timestamps(
            batch_df, dict(zip(previous.partitions, previous.clocks))
        )
        watermark = (
            _END
            if has_ended
            else max(previous.frontier, frontier.at(partition_timestamps))
        )
        current = previous._replace(
            partitions=list(partition_timestamps),
            clocks=list(partition_timestamps.values()),
            frontier=watermark,
        )
        if watermark > previous.frontier or not batch_no:
            current = current._replace(
                first_open=finalize_rows(previous, watermark, batch_no),
                settled_in=batch_no,
            )
        progress_table.write(
            create_literal_df(spark, [current], _PROGRESS_SCHEMA), batch_no
        )

    marker_table = _get_end_marker_table(spark, schedule)
    files.make_folder(spark, marker_table.path)
    messages = topic.stream().unionByName(
        marker_table.stream(), allowMissingColumns=True
    )
    return for_each_batch(messages, process_batch, schedule.part("reading"))


def mark_end_of_stream(spark: SparkSession, schedule: Schedule) -> None:
    """Mark the job's next batch as its last, after which all open windows close.

    That batch must consume all remaining messages, so drain any backlog first if the batch size is limited.
    The checkpoint cannot accept further messages afterwards.
    """
    marker_table = _get_end_marker_table(spark, schedule)
    marker_table.append(create_literal_df(spark, [(True,)], marker_table.schema))


def _get_end_marker_table(spark: SparkSession, schedule: Schedule) -> Table:
    return Table(spark, f"{schedule.checkpoint}/end_of_stream", "is_end boolean")


def _advance_partition_timestamps(
    batch_df: DataFrame, partition_timestamps: dict[int, int]
) -> tuple[dict[int, int], bool]:
    """Return each partition's latest broker timestamp in seconds, and whether the batch has an end-of-stream marker."""
    by_partition = batch_df.groupBy(F.coalesce("msg_partition", F.lit(_NO_PARTITION)))
    partition_stats = by_partition.agg(
        F.unix_seconds(F.max("broker_time")), F.bool_or("is_end")
    ).collect()
    updates = {
        partition: max(ts, partition_timestamps.get(partition, ts))
        for partition, ts, _ in partition_stats
        if ts is not None
    }
    return partition_timestamps | updates, any(is_end for *_, is_end in partition_stats)
