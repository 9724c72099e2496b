"""Match prediction requests to their purchase outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignal.evaluation.outcomes import (
    select_timed_purchases,
    select_timed_requests,
    with_outcome,
)
from shopsignal.functions.events import SECOND
from shopsignal.functions.times import HOUR, WEEK, period_index
from shopsignal.operators.lookup import filter_partitions, lookup_join
from shopsignal.sources.batch_tables import BATCH_NO, BatchTable
from shopsignal.streaming.runner import Schedule, for_each_batch

OUTCOME_KEY = ("request_id",)

_HISTORY_SCHEMA = f"request_id bigint, user_session string, received_at timestamp, {SECOND} bigint, week bigint"


def start_outcome_matching(
    requests: DataFrame,
    events: DataFrame,
    outcomes: BatchTable,
    schedule: Schedule,
    horizon: int = HOUR,
) -> list[StreamingQuery]:
    """Upsert each request's outcome: the first purchase in its session within the next `horizon` seconds.

    Either stream can be arbitrarily late, so no record can ever be evicted. Both are therefore logged to a
    week-partitioned table next to the checkpoint instead of the state store. Each batch reads only the
    affected weeks, and resolves only its own requests and those that its purchases could match.
    """
    timed_requests = select_timed_requests(
        requests.select("request_id", "user_session", "received_at")
    )
    combined = timed_requests.unionByName(
        select_timed_purchases(events), allowMissingColumns=True
    )
    history_table = BatchTable(
        outcomes.spark, f"{schedule.checkpoint}/seen", schema=_HISTORY_SCHEMA
    )

    def upsert_outcomes(batch_df: DataFrame, batch_no: int) -> None:
        batch_with_week = batch_df.distinct().withColumn(
            "week", period_index(F.col(SECOND), WEEK)
        )
        history_table.write(
            batch_with_week.hint("rebalance", "week"), batch_no, partition_by="week"
        )
        history = history_table.history(before=batch_no + 1)
        affected_requests, purchases = (
            find_affected_requests(history, batch_no, horizon)
            if batch_no
            else _split_requests_and_purchases(history)
        )
        outcomes.write(
            with_outcome(affected_requests, purchases, horizon).drop(SECOND), batch_no
        )

    return [for_each_batch(combined, upsert_outcomes, schedule.part("matching"))]


def find_affected_requests(
    history: DataFrame, batch_no: int, horizon: int
) -> tuple[DataFrame, DataFrame]:
    """Return the requests whose outcome a batch can change, and the purchases needed to resolve them.

    A request can only match purchases in its own time bucket of `horizon` seconds or the next one.
    """
    bucket = period_index(F.col(SECOND), horizon)
    batch_df = history.filter(F.col(BATCH_NO) == batch_no)
    weeks = F.sequence(
        period_index((bucket - 1) * horizon, WEEK),
        period_index((bucket + 2) * horizon - 1, WEEK),
    )
    requests, purchases = _split_requests_and_purchases(
        filter_partitions(history, batch_df.select(F.explode(weeks).alias("week")))
    )

    def filter_to_buckets(df: DataFrame, lookahead: int) -> DataFrame:
        buckets = batch_df.select(
            "user_session",
            F.explode(F.sequence(bucket - 1, bucket + lookahead)).alias("slot"),
        )
        return lookup_join(
            df.withColumn("slot", bucket),
            buckets.distinct(),
            buckets.columns,
            "left_semi",
        )

    return filter_to_buckets(requests, 0).select(
        *requests.columns
    ).distinct(), filter_to_buckets(purchases, 1)


def _split_requests_and_purchases(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    df = history.drop(BATCH_NO, "week")
    return df.filter(F.isnotnull("request_id")), df.filter(F.isnull("request_id"))
