"""Cart abandonment alerts for products added to a cart but not purchased in time."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.events import (
    CART,
    PURCHASE,
    SECOND,
    finite_price,
    has_session,
    is_type,
)
from shopsignal.functions.times import MINUTE, period_index
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.topics import Topic
from shopsignal.streaming.runner import Schedule
from shopsignal.streaming.settling import (
    WatermarkPolicy,
    WatermarkAggregation,
    start_watermark_aggregation,
)

_ITEM = ("user_session", "product_id")


def start_cart_alerts(
    topic: Topic,
    alerts: BatchTable,
    schedule: Schedule,
    frontier: WatermarkPolicy = WatermarkPolicy(),
    wait: int = 30 * MINUTE,
) -> list[StreamingQuery]:
    """Append one alert per cart event whose product is not purchased within `wait` seconds."""
    aggregation = WatermarkAggregation(
        _cart_activity_by_second, partial(_detect_abandoned_carts, wait)
    )
    return [start_watermark_aggregation(topic, aggregation, alerts, schedule, frontier)]


def _cart_activity_by_second(events: DataFrame) -> DataFrame:
    activity = events.filter(
        has_session() & F.isnotnull("product_id") & (is_type(CART) | is_type(PURCHASE))
    )
    columns = {
        "carted": is_type(CART),
        "bought": is_type(PURCHASE),
        "price": F.when(is_type(CART), finite_price()),
    }
    return _aggregate_by_second(activity.withColumns(columns))


def _aggregate_by_second(df: DataFrame) -> DataFrame:
    return df.groupBy(*_ITEM, SECOND).agg(
        *(F.max(name).alias(name) for name in ("carted", "bought", "price"))
    )


def _detect_abandoned_carts(
    wait: int, seconds: DataFrame, frontier: int
) -> tuple[DataFrame, DataFrame]:
    """Return alerts for carts that expired unpurchased, and the per-second state still needed for later carts.

    Joining carts to purchases would pair every cart event in a bot session with every purchase. Instead, use
    sliding windows of length `2 * wait` that slide by `wait`. A cart event in a window's first half has any
    matching purchase in the same window, which contains at most one row per second.
    """
    second = F.col(SECOND)
    time_bucket = period_index(second, wait)
    is_expired = second + wait < frontier
    lookahead_window = Window.partitionBy("window", *_ITEM).orderBy(second.desc())
    alerts = (
        _aggregate_by_second(seconds)
        .withColumn("window", F.explode(F.array(time_bucket - 1, time_bucket)))
        .withColumn(
            "next_purchase",
            F.min(F.when(F.col("bought"), second)).over(lookahead_window),
        )
        .filter(F.col("carted") & is_expired & (F.col("window") == time_bucket))
        .filter(F.isnull("next_purchase") | (F.col("next_purchase") > second + wait))
        .select(*_ITEM, F.timestamp_seconds(second).alias("cart_time"), "price")
    )
    return alerts, seconds.filter(~is_expired)
