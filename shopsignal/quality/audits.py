"""Read-only data quality checks for the event table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.columns import all_of, is_finite, coalesce_zero
from shopsignal.functions.events import (
    FUNNEL_TYPES,
    SECOND,
    event_date,
    finite_price,
    has_session,
)
from shopsignal.functions.times import DAY, HOUR, MINUTE, period_index
from shopsignal.operators.events import session_events, timed_events
from shopsignal.operators.lookup import lookup_join
from shopsignal.schemas import EVENT_COLUMNS
from shopsignal.sources.workspace import materialize

_DATE_LENGTH = len("yyyy-MM-dd")


def compute_daily_quality(events: DataFrame) -> DataFrame:
    """Count rows with each type of defect per day. Rows without a valid timestamp are grouped under a null date."""
    defects = {
        "all_null": all_of(F.isnull(name) for name in EVENT_COLUMNS),
        "no_session": ~has_session(),
        "other_type": F.isnull("event_type") | ~F.col("event_type").isin(*FUNNEL_TYPES),
        "no_product": F.isnull("product_id"),
        "no_user": F.isnull("user_id"),
        "null_price": F.isnull("price"),
        "non_finite_price": F.isnotnull("price") & ~is_finite("price"),
        "non_positive_price": finite_price() <= 0,
    }
    return events.groupBy(event_date().alias("event_date")).agg(
        F.count("*").alias("event_count"),
        *(F.count_if(condition).alias(name) for name, condition in defects.items())
    )


def find_anomalous_sessions(
    events: DataFrame, max_duration: int = DAY, burst_threshold: int = 30
) -> DataFrame:
    """Find sessions with multiple users, over `max_duration` seconds, or `burst_threshold`+ events in a minute."""
    per_user = (
        session_events(events)
        .groupBy("user_session", "user_id")
        .agg(
            F.count("*").alias("rows"),
            F.min(SECOND).alias("first"),
            F.max(SECOND).alias("last"),
        )
    )
    sessions = per_user.groupBy("user_session").agg(
        F.sum("rows").alias("event_count"),
        F.count("user_id").alias("user_count"),
        coalesce_zero(F.max("last") - F.min("first")).alias("span_seconds"),
    )
    is_shared_or_too_long = (F.col("user_count") > 1) | (
        F.col("span_seconds") > max_duration
    )

    # The peak event rate is expensive, so compute it only for sessions that could be flagged.
    candidates = materialize(
        sessions.filter(
            is_shared_or_too_long | (F.col("event_count") >= burst_threshold)
        )
    )
    event_times = events.filter(has_session()).select("user_session", "event_time")
    candidate_times = lookup_join(
        event_times, candidates.select("user_session"), ["user_session"], "left_semi"
    )
    return (
        candidates.join(
            _peak_events_per_minute(timed_events(candidate_times)),
            "user_session",
            "left",
        )
        .withColumn("peak_minute_events", coalesce_zero("peak_minute_events"))
        .filter(
            is_shared_or_too_long | (F.col("peak_minute_events") >= burst_threshold)
        )
    )


def _peak_events_per_minute(events: DataFrame) -> DataFrame:
    """Return each session's maximum event count over a sliding 60-second window.

    Sessions are partitioned into hourly buckets. The first 59 seconds of each hour are replicated to
    the previous bucket, so every window is fully contained in at least one bucket.
    """
    second = F.col(SECOND)
    hour_buckets = F.sequence(
        period_index(second - (MINUTE - 1), HOUR), period_index(second, HOUR)
    )
    minute_window = (
        Window.partitionBy("user_session", "hour")
        .orderBy(SECOND)
        .rangeBetween(0, MINUTE - 1)
    )
    return (
        events.groupBy("user_session", SECOND)
        .agg(F.count("*").alias("rows"))
        .withColumn("hour", F.explode(hour_buckets))
        .withColumn("minute_rows", F.sum("rows").over(minute_window))
        .groupBy("user_session")
        .agg(F.max("minute_rows").alias("peak_minute_events"))
    )


def count_event_copies(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the `exported` and `stored` copies of each distinct event on the dates in the export.

    Identical events have the same date string, valid or not, so stored rows from other dates are filtered
    out before the shuffle. Using a union and aggregation instead of a join matches nulls and NaN and
    allows map-side partial counts. `exported` is read twice.
    """
    date_text = F.substring("event_time", 1, _DATE_LENGTH)
    date_key = F.coalesce(date_text, F.lit("")).alias("date_text")
    export_dates = materialize(exported.select(date_key).distinct())
    filtered_stored = lookup_join(
        stored.select(*EVENT_COLUMNS, date_key),
        export_dates,
        ["date_text"],
        "left_semi",
    )
    combined = exported.select(*EVENT_COLUMNS, F.lit(True).alias("is_exported")).union(
        filtered_stored.select(*EVENT_COLUMNS, F.lit(False))
    )
    is_exported = F.col("is_exported")
    return combined.groupBy(*EVENT_COLUMNS).agg(
        F.count_if(is_exported).alias("exported"),
        F.count_if(~is_exported).alias("stored"),
    )


def reconcile(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the table's matched, missing and surplus rows for each date in the export."""
    matched = F.least("exported", "stored")
    return (
        count_event_copies(timed_events(exported), stored)
        .groupBy(event_date().alias("event_date"))
        .agg(
            F.sum("exported").alias("exported_count"),
            F.sum("stored").alias("stored_count"),
            F.sum(matched).alias("matched_count"),
            F.sum(F.col("exported") - matched).alias("missing_count"),
            F.sum(F.col("stored") - matched).alias("surplus_count"),
        )
        .filter(F.col("exported_count") > 0)
    )
