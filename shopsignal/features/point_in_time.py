"""Point-in-time features, computed only from data available as of a given time.

Whole-session features leak the label: the purchase's price is included in the session value and its
timestamp in the duration. These variants avoid that leakage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.features.sessions import select_labelled_features
from shopsignal.functions.columns import coalesce_zero
from shopsignal.functions.events import (
    PURCHASE,
    SECOND,
    has_session,
    is_type,
    revenue,
    event_second_if_type,
    type_counts,
)
from shopsignal.functions.times import WEEK
from shopsignal.functions.totals import (
    TOTAL_MERGE_FUNCTIONS,
    event_totals,
    features_from_totals,
    single_event_totals,
)
from shopsignal.operators.events import (
    session_events,
    timed_events,
    timed_session_events,
)
from shopsignal.operators.lookup import lookup_join, salted_join
from shopsignal.operators.scan import Scan, Span, scan_as_of, scan_timeline
from shopsignal.sources.workspace import materialize


def _running_totals() -> dict[str, Scan]:
    return {
        name: Scan(TOTAL_MERGE_FUNCTIONS[name], value)
        for name, value in single_event_totals().items()
    }


def build_running_features(events: DataFrame) -> DataFrame:
    """Build cumulative features for each session as of every second in which it has an event."""
    scans = {
        **_running_totals(),
        "last_purchase": Scan(F.max, event_second_if_type(PURCHASE), Span.WHOLE),
    }
    return scan_timeline(timed_session_events(events), "user_session", **scans).select(
        "user_session",
        F.timestamp_seconds(SECOND).alias("as_of"),
        *features_from_totals(),
        (F.col("label") == 1).alias("has_purchased"),
        F.coalesce(F.col("last_purchase") > F.col(SECOND), F.lit(False)).alias(
            "purchases_later"
        ),
    )


def compute_totals_as_of(as_of_times: DataFrame, events: DataFrame) -> DataFrame:
    """Compute session totals as of each distinct (`user_session`, `event_time_sec`) in `as_of_times`.

    `first_second` is null if the session has no events by that time. `as_of_times` is read multiple times.
    """
    inputs = events.filter(has_session()).select(
        "user_session", "event_time", "event_type", "price"
    )
    matched_events = lookup_join(
        inputs,
        as_of_times.select("user_session").distinct(),
        ["user_session"],
        "left_semi",
    )
    return scan_as_of(
        as_of_times, timed_events(matched_events), "user_session", **_running_totals()
    )


def build_features_before_purchase(events: DataFrame) -> DataFrame:
    """Build features from events strictly before a session's first purchase, or all events if it has none."""
    cutoffs = materialize(
        timed_session_events(events.filter(is_type(PURCHASE)))
        .groupBy("user_session")
        .agg((F.min(SECOND) - 1).alias("cutoff"))
    )
    return select_labelled_features(
        _compute_totals_until_cutoff(events, cutoffs).withColumn(
            "label", F.isnotnull("cutoff").cast("int")
        )
    )


def build_early_session_features(
    events: DataFrame, observation_seconds: int
) -> DataFrame:
    """Build features from a session's first `observation_seconds`, labelled by whether a purchase follows.

    Sessions with a purchase inside the observation window are excluded, as their outcome is already known.
    """
    sessions = materialize(
        timed_session_events(events).groupBy("user_session").agg(*event_totals())
    )
    cutoff = F.col("first_second") + observation_seconds
    exceeds_cutoff = F.col("last_second") > cutoff
    no_purchase = F.col("label") == 0

    # Most sessions end within the observation window and do not need to be re-aggregated.
    cutoffs = sessions.filter(exceeds_cutoff).select(
        "user_session", cutoff.alias("cutoff"), F.col("label").alias("buys")
    )
    early_totals = (
        _compute_totals_until_cutoff(events, cutoffs, "inner")
        .filter(no_purchase)
        .withColumn("label", F.col("buys"))
    )
    return select_labelled_features(
        sessions.filter(~exceeds_cutoff & no_purchase)
    ).union(select_labelled_features(early_totals))


def _compute_totals_until_cutoff(
    events: DataFrame, cutoffs: DataFrame, how: str = "left"
) -> DataFrame:
    """Aggregate each session's timestamped events up to its `cutoff`, if any, keeping the columns of `cutoffs`."""
    # Mask events without a valid timestamp instead of filtering, so hot key detection can skip timestamp parsing.
    inputs = session_events(events).select(
        "user_session", SECOND, "event_type", "price"
    )
    is_within_cutoff = F.col(SECOND) <= F.coalesce("cutoff", SECOND)
    return (
        lookup_join(inputs, cutoffs, ["user_session"], how)
        .groupBy(*cutoffs.columns)
        .agg(
            *event_totals(only=is_within_cutoff), F.count(SECOND).alias("timed_events")
        )
        .filter(F.col("timed_events") > 0)
    )


def user_history(events: DataFrame) -> DataFrame:
    """For each user and session, aggregate the user's activity strictly before their first event in the session."""
    # Read and parse the events once; all later steps reuse this narrow aggregate.
    activity = materialize(
        timed_session_events(events.filter(F.isnotnull("user_id")))
        .groupBy("user_id", "user_session", SECOND)
        .agg(*type_counts(), revenue().alias("revenue"))
    )
    session_starts = materialize(
        activity.groupBy("user_id", "user_session").agg(F.min(SECOND).alias(SECOND))
    )
    start_markers = session_starts.select("user_id", SECOND, F.lit(1).alias("sessions"))
    facts = activity.withColumn("active_at", F.col(SECOND)).unionByName(
        start_markers, allowMissingColumns=True
    )

    # The 7-day view count is the difference between the cumulative counts at the window's end and start.
    lookback_start = F.col(SECOND) - WEEK
    history = scan_as_of(
        session_starts.withColumn(
            SECOND, F.explode(F.array(F.col(SECOND), lookback_start))
        ),
        facts,
        "user_id",
        one_pass=True,
        sessions=Scan(F.sum, "sessions", Span.BEFORE),
        purchases=Scan(F.sum, "purchase_count", Span.BEFORE),
        spend=Scan(F.sum, "revenue", Span.BEFORE),
        views=Scan(F.sum, "view_count", Span.BEFORE),
        active_at=Scan(F.max, "active_at", Span.BEFORE),
    )
    # Partitioning by user and time of week puts each session start directly after its lookback start.
    week_window = Window.partitionBy("user_id", F.pmod(SECOND, WEEK)).orderBy(SECOND)
    lagged = history.withColumns(
        {
            "since": F.lag(SECOND).over(week_window),
            "old_views": F.lag("views").over(week_window),
        }
    )
    return salted_join(
        session_starts,
        lagged.filter(F.col("since") == lookback_start),
        ["user_id", SECOND],
    ).select(
        "user_id",
        "user_session",
        F.timestamp_seconds(SECOND).alias("session_start"),
        coalesce_zero("sessions").alias("prior_sessions"),
        coalesce_zero("purchases").alias("prior_purchases"),
        coalesce_zero("spend").alias("prior_spend"),
        (coalesce_zero("views") - coalesce_zero("old_views")).alias(
            "views_last_7_days"
        ),
        (F.col(SECOND) - F.col("active_at")).alias("seconds_since_last_event"),
    )
