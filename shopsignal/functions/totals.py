"""Single source of truth for the four features and the label.

Features are derived from partial aggregates called *totals*: two counts, the raw price sum, the first and
last event time, and the label. Totals can be merged; final features cannot, because they drop the start and
end times and replace a NaN sum with 0. Batch, incremental and streaming jobs all use totals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsignal.functions.columns import all_of, is_finite, coalesce_zero
from shopsignal.functions.events import (
    CART,
    PURCHASE,
    SECOND,
    VIEW,
    event_type_indicator,
)
from shopsignal.schemas import FEATURE_COLUMNS

# Aggregate function used to merge each partial total.
TOTAL_MERGE_FUNCTIONS = {
    "view_count": F.sum,
    "cart_count": F.sum,
    "price_sum": F.sum,
    "first_second": F.min,
    "last_second": F.max,
    "label": F.max,
}


def single_event_totals() -> dict[str, Column]:
    """Return a single event's contribution to each total."""
    return {
        "view_count": event_type_indicator(VIEW),
        "cart_count": event_type_indicator(CART),
        "price_sum": F.col("price"),
        "first_second": F.col(SECOND),
        "last_second": F.col(SECOND),
        "label": event_type_indicator(PURCHASE),
    }


def event_totals(only: Column | None = None) -> list[Column]:
    """Return aggregates that compute totals from events, optionally restricted by the `only` predicate."""
    return [
        TOTAL_MERGE_FUNCTIONS[name](
            value if only is None else F.when(only, value)
        ).alias(name)
        for name, value in single_event_totals().items()
    ]


def merged_totals() -> list[Column]:
    """Return aggregates that merge partial totals."""
    return [
        merge_fn(name).alias(name) for name, merge_fn in TOTAL_MERGE_FUNCTIONS.items()
    ]


def features_from_totals() -> list[Column]:
    """Derive the four features from totals, replacing nulls and a NaN price sum with 0."""
    return [
        coalesce_zero("view_count").alias("view_count"),
        coalesce_zero("cart_count").alias("cart_count"),
        coalesce_zero(F.nanvl("price_sum", F.lit(0.0))).alias("total_session_value"),
        coalesce_zero(F.col("last_second") - F.col("first_second")).alias(
            "session_duration_seconds"
        ),
    ]


def has_finite_features() -> Column:
    return all_of(is_finite(name) for name in FEATURE_COLUMNS)


def is_training_row() -> Column:
    """Check that a row is valid for training: all features are finite and the label is 0 or 1."""
    return has_finite_features() & F.col("label").isin(0, 1)
