"""Traffic metrics based on sketches, which shuffle kilobytes where exact counts would shuffle every ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.events import SECOND, session_or_null
from shopsignal.functions.times import utc_date
from shopsignal.operators.events import timed_events

# HyperLogLog with 2 ** 14 registers estimates distinct counts with a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_rolling_reach(events: DataFrame) -> DataFrame:
    """Estimate daily distinct users and sessions, and distinct users over a trailing seven-day window."""
    daily_stats = (
        timed_events(events)
        .groupBy(utc_date(F.col(SECOND)).alias("day"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("users"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(session_or_null(), _REGISTER_BITS)
            ).alias("day_sessions"),
        )
        .withColumn("day_users", F.hll_sketch_estimate("users"))
    )
    is_same_day = F.col("days_later") == 0
    daily_metric_cols = ("event_count", "day_users", "day_sessions")
    return (
        daily_stats.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "days_later").alias("event_date"))
        .agg(
            *(
                F.max(F.when(is_same_day, F.col(name))).alias(name)
                for name in daily_metric_cols
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("week_users"),
        )
        .filter(F.isnotnull("event_count"))
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find sessions, users and products that account for at least `min_share` of their column's non-null rows.

    The first pass finds frequent items using a fixed number of counters per column, with no false negatives.
    The second pass counts only those candidates, so the reported counts are exact.
    """
    keys = events.select(
        session_or_null().alias("user_session"), "user_id", "product_id"
    )
    candidates = keys.freqItems(keys.columns, min_share / 2).first()
    key_structs = [
        F.struct(
            F.lit(name).alias("key_column"),
            F.when(F.col(name).isin(values), F.col(name).cast("string")).alias(
                "key_value"
            ),
            F.isnotnull(name).alias("is_named"),
        )
        for name, values in zip(keys.columns, candidates)
    ]
    return (
        keys.select(F.inline(F.array(*key_structs)))
        .filter("is_named")
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("key_column"))
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
        )
        .select("key_column", "key_value", "total_rows", "estimated_rows")
    )
