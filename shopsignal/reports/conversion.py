"""Conversion reports: daily funnel, category rollup and purchase probabilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.events import (
    CART,
    FUNNEL_TYPES,
    PURCHASE,
    SECOND,
    VIEW,
    is_type,
    revenue,
    event_second_if_type,
    type_counts,
)
from shopsignal.functions.times import HOUR, period_index, utc_date
from shopsignal.operators.absorption import compute_absorption_probabilities
from shopsignal.operators.events import timed_session_events
from shopsignal.operators.lookup import lookup_join
from shopsignal.operators.scan import Scan, Span, scan_groups
from shopsignal.sources.workspace import materialize


def _category() -> Column:
    return F.coalesce("category_id", F.lit("")).alias("category_id")


def compute_daily_funnel(events: DataFrame) -> DataFrame:
    """Count sessions at each stage of the ordered funnel (view, cart, purchase) by session start date."""
    sessions = materialize(
        timed_session_events(events)
        .groupBy("user_session")
        .agg(
            utc_date(F.min(SECOND)).alias("session_date"),
            F.min(event_second_if_type(VIEW)).alias("viewed_at"),
            (
                F.max(event_second_if_type(CART)) >= F.min(event_second_if_type(VIEW))
            ).alias("carted"),
            F.bool_or(is_type(PURCHASE)).alias("bought"),
        )
    )
    # Event order only needs checking for the few sessions with both a cart event and a purchase.
    conversions = _seconds_to_purchase(
        events, sessions.filter("carted and bought").drop("carted", "bought")
    )
    return (
        sessions.unionByName(conversions, allowMissingColumns=True)
        .groupBy("session_date")
        .agg(
            F.count_if(F.isnull("seconds")).alias("session_count"),
            F.count("viewed_at").alias("viewed"),
            F.count_if("carted").alias("carted"),
            F.count("seconds").alias("purchased"),
            F.count_if("bought").alias("any_purchase"),
            F.avg("seconds").alias("mean_seconds_to_purchase"),
        )
    )


def _seconds_to_purchase(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the `seconds` from first view to conversion for sessions that view, cart and purchase in order."""
    steps = timed_session_events(events.filter(is_type(CART) | is_type(PURCHASE)))
    steps = lookup_join(
        steps.select("user_session", SECOND, "event_type"), sessions, ["user_session"]
    )
    steps = materialize(steps.filter(F.col(SECOND) >= F.col("viewed_at")))
    first_carts = (
        steps.filter(is_type(CART))
        .groupBy("user_session")
        .agg(F.min(SECOND).alias("carted_at"))
    )
    return (
        lookup_join(steps.filter(is_type(PURCHASE)), first_carts, ["user_session"])
        .filter(F.col(SECOND) >= F.col("carted_at"))
        .groupBy("user_session", "session_date")
        .agg(F.min(F.col(SECOND) - F.col("viewed_at")).alias("seconds"))
    )


def category_rollup(events: DataFrame) -> DataFrame:
    """Aggregate events, revenue and exact session conversion by category and day, with subtotals and a grand total."""
    facts = timed_session_events(events).select(
        _category(),
        utc_date(F.col(SECOND)).alias("event_date"),
        "user_session",
        "event_type",
        "price",
    )
    dimensions = ["category_id", "event_date"]
    grouping_sets = [
        [*group_cols, "user_session"]
        for group_cols in (dimensions, ["category_id"], ["event_date"], [])
    ]
    per_session = facts.groupingSets(grouping_sets, *dimensions, "user_session").agg(
        *type_counts(), revenue().alias("revenue")
    )

    # Neither dimension is ever null in the input, so a null means the dimension was rolled up.
    by_category = F.isnotnull("category_id")
    by_day = F.isnotnull("event_date")
    grain = (
        F.when(by_category & by_day, "category_day")
        .when(by_category, "category")
        .when(by_day, "day")
    )
    return (
        per_session.groupBy(*dimensions)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("view_count", "cart_count", "purchase_count", "revenue")
            ),
            F.count("*").alias("session_count"),
            F.count_if(F.col("purchase_count") > 0).alias("buying_sessions"),
        )
        .select(grain.otherwise("total").alias("grain"), "*")
        .withColumn(
            "conversion_rate", F.col("buying_sessions") / F.col("session_count")
        )
    )


def compute_purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability that a view or cart event in each category eventually leads to a purchase.

    Sessions are modeled as paths through a Markov chain whose states are (category, event type).
    """
    return compute_absorption_probabilities(_count_transitions(events)).select(
        F.split("state", ":", 2)[1].alias("category_id"),
        F.split("state", ":", 2)[0].alias("event_type"),
        F.col("visits").alias("event_count"),
        F.col("chance").alias("reach_probability"),
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between `type:category` states, including terminal transitions."""
    stage = F.array_position(F.lit(list(FUNNEL_TYPES)), F.col("event_type")).alias(
        "stage"
    )
    steps = (
        timed_session_events(events.filter(F.col("event_type").isin(*FUNNEL_TYPES)))
        .withColumn(
            "state",
            F.when(~is_type(PURCHASE), F.concat_ws(":", "event_type", _category())),
        )
        .groupBy("user_session", SECOND, stage, "state")
        .agg(F.count("*").alias("copies"))
        .select(
            "user_session", "copies", F.struct(SECOND, "stage", "state").alias("stop")
        )
    )
    hour_bucket = period_index(F.col("stop")[SECOND], HOUR)
    transitions = scan_groups(
        steps,
        ["user_session"],
        "stop",
        hour_bucket,
        next_stop=Scan(F.min, "stop", Span.AFTER),
    )

    # Purchases have a null state. In a run of identical events, all but the last are self-transitions.
    state = F.col("stop.state")
    next_state = F.col("next_stop.state")
    next_is_purchase = F.isnotnull("next_stop") & next_state.isNull()
    outgoing = F.struct(
        next_state.alias("next_state"),
        F.lit(1).alias("moves"),
        next_is_purchase.alias("won"),
    )
    self_loop = F.struct(
        state.alias("next_state"),
        (F.col("copies") - 1).alias("moves"),
        F.lit(False).alias("won"),
    )
    return (
        transitions.filter(state.isNotNull())
        .select(state, F.inline(F.array(outgoing, self_loop)))
        .filter(F.col("moves") > 0)
        .groupBy("state", "next_state")
        .agg(F.sum("moves").alias("moves"), F.count_if("won").alias("successes"))
    )
