"""Shopper reports: customer value, cohort retention and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.events import (
    PURCHASE,
    SECOND,
    event_second,
    has_session,
    is_type,
    revenue,
    event_second_if_type,
    session_or_null,
    type_counts,
)
from shopsignal.functions.times import utc_monday
from shopsignal.operators.components import find_component_roots
from shopsignal.operators.events import timed_events
from shopsignal.operators.lookup import lookup_join
from shopsignal.sources.workspace import materialize


def shopper_summary(events: DataFrame) -> DataFrame:
    """Summarize each user's sessions, events, and purchase recency, frequency and monetary value (RFM)."""
    per_session = (
        events.filter(F.isnotnull("user_id"))
        .withColumn(SECOND, event_second())
        .groupBy("user_id", session_or_null().alias("session"))
        .agg(
            *type_counts(),
            revenue().alias("spend"),
            F.min(SECOND).alias("first_seen"),
            F.max(SECOND).alias("last_seen"),
            F.max(event_second_if_type(PURCHASE)).alias("last_purchase"),
        )
    )
    return per_session.groupBy("user_id").agg(
        F.count("session").alias("session_count"),
        F.count_if(F.isnotnull("session") & (F.col("purchase_count") > 0)).alias(
            "buying_sessions"
        ),
        *(
            F.sum(name).alias(name)
            for name in ("view_count", "cart_count", "purchase_count", "spend")
        ),
        F.timestamp_seconds(F.min("first_seen")).alias("first_seen"),
        *(
            F.timestamp_seconds(F.max(name)).alias(name)
            for name in ("last_seen", "last_purchase")
        ),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention per cohort, defined by a user's first active week.

    Both windows run over weekly aggregates, so their size does not depend on a user's or cohort's event count.
    """
    user_weeks = (
        timed_events(events.filter(F.isnotnull("user_id")))
        .groupBy("user_id", utc_monday(F.col(SECOND)).alias("week"))
        .agg(F.count_if(is_type(PURCHASE)).alias("purchases"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    return (
        user_weeks.groupBy("cohort_week", week_offset)
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("purchases") > 0).alias("buying_users"),
        )
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .select("cohort_week", "week_no", "cohort_size", "active_users", "buying_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def session_users(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct (session, user) pairs, and each session's user count (`users`) and lowest user ID (`owner`)."""
    visits = materialize(
        events.filter(has_session() & F.isnotnull("user_id"))
        .select("user_session", "user_id")
        .distinct()
    )
    sessions = visits.groupBy("user_session").agg(
        F.min("user_id").alias("owner"), F.count("*").alias("users")
    )
    return visits, materialize(sessions)


def find_user_group_roots(visits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Map each non-root `user_id` to its `root`, the lowest user ID connected to it through shared sessions.

    Each user in a session gets an edge only to the session's owner, which yields the same connected
    components as linking every pair of users.
    """
    shared_sessions = sessions.filter(F.col("users") > 1).drop("users")
    edges = lookup_join(visits, shared_sessions, ["user_session"]).filter(
        F.col("user_id") != F.col("owner")
    )
    roots = find_component_roots(
        edges.select(F.col("user_id").alias("high"), F.col("owner").alias("low"))
    )
    return roots.withColumnRenamed("node", "user_id")


def find_user_groups(events: DataFrame) -> DataFrame:
    """Find the connected components of users linked directly or transitively by shared sessions."""
    visits, sessions = session_users(events)

    # Attribute each session only to its owner, so group totals can be summed without a distinct count.
    users = (
        visits.select("user_id", F.lit(0).alias("owned"))
        .union(sessions.select("owner", F.lit(1)))
        .groupBy("user_id")
        .agg(F.sum("owned").alias("owned"))
    )
    members = materialize(
        users.join(find_user_group_roots(visits, sessions), "user_id", "left").select(
            "user_id", F.coalesce("root", "user_id").alias("group_id"), "owned"
        )
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_users"), F.sum("owned").alias("group_sessions")
    )
    return lookup_join(members, materialize(group_stats), ["group_id"]).select(
        "user_id", "group_id", "group_users", "group_sessions"
    )
