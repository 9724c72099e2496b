"""Streaming traffic totals and product rankings by event time.

Neither job has a watermark: a window is updated whenever one of its events arrives, in any order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.columns import coalesce_zero
from shopsignal.functions.events import SECOND, VIEW, is_type, revenue, type_counts
from shopsignal.functions.times import HOUR, MINUTE, period_index, utc_hour
from shopsignal.operators.events import timed_events
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.tables import Table
from shopsignal.sources.topics import Topic
from shopsignal.streaming.runner import Schedule, for_each_batch
from shopsignal.streaming.timeliness import filter_on_time_events, start_quarantine

HOUR_KEY = ("window_start",)
RANK_KEY = ("window_start", "product_rank")

_SLIDE_SECONDS = 15 * MINUTE
# Longer blocks produce fewer but wider state rows. Changing the length requires a new checkpoint.
_BLOCK_SECONDS = 2 * HOUR


def start_hourly_traffic(
    topic: Topic, totals: BatchTable, untimely: Table, schedule: Schedule
) -> list[StreamingQuery]:
    """Upsert each hour's event counts and revenue from on-time messages. The state is one row per hour."""
    hourly_totals = (
        filter_on_time_events(topic.stream())
        .groupBy(utc_hour(F.col(SECOND)).alias("window_start"))
        .agg(
            F.count("*").alias("event_count"),
            *type_counts(),
            revenue().alias("revenue")
        )
    )
    return [
        for_each_batch(hourly_totals, totals.write, schedule.part("totals"), "update"),
        start_quarantine(topic, untimely, schedule),
    ]


def start_trending(
    events: DataFrame, rankings: BatchTable, schedule: Schedule, top_n: int = 5
) -> list[StreamingQuery]:
    """Maintain the `top_n` most viewed products in each one-hour window, sliding every 15 minutes.

    Counts only increase, so a window's new top products are among its previous top products and those
    updated by the batch. No other product is ever read back.
    """
    counts = _count_views_by_window(
        timed_events(events.filter(is_type(VIEW) & F.isnotnull("product_id")))
    )

    def update_rankings(batch_df: DataFrame, batch_no: int) -> None:
        top_products = _select_top_products(batch_df, top_n)
        history_df = rankings.history(before=batch_no)
        if history_df is not None:
            # Updating one count re-emits the others in its block, so skip rewriting unchanged rankings.
            top_products = _filter_changed_windows(
                _select_top_products(
                    _merge_previous_top_products(top_products, history_df), top_n
                )
            )
        rankings.write(
            top_products.select(*RANK_KEY, "product_id", "view_count"), batch_no
        )

    return [for_each_batch(counts, update_rankings, schedule, "update")]


def _count_views_by_window(views: DataFrame) -> DataFrame:
    """Return each product's `view_count` for every sliding window in which it was viewed.

    A view falls in four windows, but these start in at most two time blocks. A block's windows are therefore
    shuffled and stored as the columns of one row, and only then unpivoted to one row per window.
    """
    event_time = F.col(SECOND)
    block_start = F.col("block") * _BLOCK_SECONDS
    blocks = F.sequence(
        period_index(event_time - (HOUR - _SLIDE_SECONDS), _BLOCK_SECONDS),
        period_index(event_time, _BLOCK_SECONDS),
    )
    count_exprs = [
        F.count_if((event_time - block_start).between(offset, offset + HOUR - 1)).alias(
            str(offset)
        )
        for offset in range(0, _BLOCK_SECONDS, _SLIDE_SECONDS)
    ]
    window_start = F.timestamp_seconds(block_start + F.col("offset").cast("int"))
    return (
        views.withColumn("block", F.explode(blocks))
        .groupBy("block", "product_id")
        .agg(*count_exprs)
        .unpivot(["block", "product_id"], None, "offset", "view_count")
        .filter(F.col("view_count") > 0)
        .select(window_start.alias("window_start"), "product_id", "view_count")
    )


def _merge_previous_top_products(
    top_products: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return the latest count of each current and previous top product, only for windows in `top_products`.

    `is_new` flags counts that are not stored yet.
    """
    combined_df = history_df.unionByName(
        top_products.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    latest_count = F.max("view_count")
    stored_count = F.max(F.when(F.isnull("is_new"), F.col("view_count")))
    return (
        _filter_changed_windows(combined_df)
        .groupBy("window_start", "product_id")
        .agg(
            latest_count.alias("view_count"),
            (latest_count > coalesce_zero(stored_count)).alias("is_new"),
        )
    )


def _filter_changed_windows(counts: DataFrame) -> DataFrame:
    """Return all rows of the windows that have at least one row flagged `is_new`."""
    has_changed = F.max("is_new").over(Window.partitionBy("window_start"))
    return counts.withColumn("has_changed", has_changed).filter("has_changed")


def _select_top_products(counts: DataFrame, top_n: int) -> DataFrame:
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("view_count"), "product_id"
    )
    ranked_df = counts.withColumn("product_rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("product_rank") <= top_n)
