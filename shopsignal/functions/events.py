"""Predicates and aggregates over event rows. String comparisons are exact: `VIEW` does not match `view`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsignal.functions.columns import is_finite, coalesce_zero
from shopsignal.functions.times import epoch_seconds, utc_date

# Recognised event types, in funnel order.
VIEW, CART, PURCHASE = FUNNEL_TYPES = ("view", "cart", "purchase")

# Column holding the parsed event time in epoch seconds.
SECOND = "event_time_sec"


def has_session() -> Column:
    """Check that the session id is neither null nor empty. Whitespace-only ids are valid."""
    return F.col("user_session").isNotNull() & (F.col("user_session") != "")


def session_or_null() -> Column:
    return F.when(has_session(), F.col("user_session"))


def event_second() -> Column:
    return epoch_seconds(F.col("event_time"))


def event_date() -> Column:
    """Return the event's UTC date, or null if its timestamp is invalid."""
    return utc_date(event_second())


def is_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def event_type_indicator(event_type: str) -> Column:
    return F.when(is_type(event_type), 1).otherwise(0)


def event_second_if_type(event_type: str) -> Column:
    """Return the event time in epoch seconds for events of the given type, otherwise null."""
    return F.when(is_type(event_type), F.col(SECOND))


def finite_price() -> Column:
    return F.when(is_finite("price"), F.col("price"))


def type_counts() -> list[Column]:
    """Return the `view_count`, `cart_count` and `purchase_count` aggregates."""
    return [
        F.count_if(is_type(event_type)).alias(f"{event_type}_count")
        for event_type in FUNNEL_TYPES
    ]


def amount_paid() -> Column:
    """Return a purchase's finite price, otherwise null. Prices on view and cart events are not revenue."""
    return F.when(is_type(PURCHASE), finite_price())


def revenue() -> Column:
    return coalesce_zero(F.sum(amount_paid()))
