"""Evaluation of served and backtested in-session predictions against actual purchases."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.features.point_in_time import build_running_features
from shopsignal.functions.events import PURCHASE, SECOND, has_session, is_type
from shopsignal.functions.times import HOUR, utc_date
from shopsignal.functions.totals import has_finite_features
from shopsignal.model.past_versions import (
    compute_classification_metrics,
    with_point_in_time_prediction,
)
from shopsignal.model.registry import PURCHASE_MODEL, Registry
from shopsignal.model.scoring import Scorer
from shopsignal.operators.events import timed_session_events
from shopsignal.operators.lookup import salted_join
from shopsignal.operators.ranks import score_counts
from shopsignal.operators.scan import Scan, Span, scan_as_of
from shopsignal.sources.workspace import materialize


def select_timed_requests(requests: DataFrame) -> DataFrame:
    """Select requests that have a session ID and add their arrival time in epoch seconds."""
    return requests.filter(has_session()).withColumn(
        SECOND, F.unix_seconds("received_at")
    )


def select_timed_purchases(events: DataFrame) -> DataFrame:
    return timed_session_events(events.filter(is_type(PURCHASE))).select(
        "user_session", SECOND
    )


def with_outcome(
    requests: DataFrame, purchases: DataFrame, horizon_seconds: int
) -> DataFrame:
    """Add columns for whether and when each request's session made a purchase within the next `horizon_seconds`."""
    # Purchase timestamps are whole seconds, so truncating the request timestamp never changes its outcome.
    next_purchases = scan_as_of(
        requests, purchases, "user_session", bought_at=Scan(F.min, SECOND, Span.AFTER)
    )
    purchase_time_in_horizon = F.when(
        F.col("bought_at") <= F.col(SECOND) + horizon_seconds, F.col("bought_at")
    )
    return salted_join(requests, next_purchases, ["user_session", SECOND]).select(
        *requests.columns,
        purchase_time_in_horizon.isNotNull().cast("int").alias("outcome"),
        F.timestamp_seconds(purchase_time_in_horizon).alias("first_purchase_time"),
    )


def evaluate_served_predictions(
    requests: DataFrame,
    events: DataFrame,
    registry: Registry,
    horizon_seconds: int = HOUR,
    model_name: str = PURCHASE_MODEL,
    as_of: datetime | None = None,
) -> DataFrame:
    """Evaluate each model version's predictions against purchases in the following `horizon_seconds`.

    The AUC logged in training is measured on completed sessions; this one reflects serving-time performance.
    Events are assumed complete up to `as_of`, which defaults to the time of the last request. A request whose
    horizon extends past that has no outcome yet and only counts toward `pending_count`.
    """
    label_cutoff = requests.agg(
        F.unix_seconds(F.coalesce(F.lit(as_of), F.max("received_at")))
    ).first()[0]
    valid_requests = select_timed_requests(
        requests.filter(has_finite_features())
    ).distinct()
    scored = with_point_in_time_prediction(valid_requests, registry, model_name).filter(
        F.isnotnull("model_version")
    )
    label = F.when(
        F.col(SECOND) + horizon_seconds <= F.lit(label_cutoff), F.col("outcome")
    ).alias("label")
    outcomes = with_outcome(scored, select_timed_purchases(events), horizon_seconds)
    labeled = materialize(outcomes.select("model_version", "probability", label))

    pending_counts = labeled.groupBy("model_version").agg(
        F.count_if(F.isnull("label")).alias("pending_count")
    )
    counts = score_counts(labeled, ["model_version"], "probability")
    return compute_classification_metrics(counts, "model_version").join(
        pending_counts, "model_version"
    )


def compute_detection_lead_times(events: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute, per session start date, how many buyers the model would have detected before purchase and how early.

    Each session is scored after every second in which it has events. Its detection time is that of its first
    positive prediction. A detection in a session with no purchase is a false positive.
    """
    event_second = F.unix_seconds("as_of")
    sessions = (
        scorer.score(build_running_features(events))
        .groupBy("user_session")
        .agg(
            F.min(event_second).alias("began"),
            F.min(F.when(F.col("predicted_purchase") == 1, event_second)).alias(
                "warned_at"
            ),
            F.min(F.when(F.col("has_purchased"), event_second)).alias("bought_at"),
        )
    )
    lead_seconds = F.col("bought_at") - F.col("warned_at")
    return sessions.groupBy(utc_date(F.col("began")).alias("session_date")).agg(
        F.count("*").alias("session_count"),
        F.count("bought_at").alias("buying_sessions"),
        F.count_if(lead_seconds > 0).alias("warned_in_time"),
        F.count_if(lead_seconds <= 0).alias("warned_too_late"),
        F.count_if(F.isnotnull("warned_at") & F.isnull("bought_at")).alias(
            "false_alarms"
        ),
        F.avg(F.when(lead_seconds > 0, lead_seconds)).alias("mean_lead_seconds"),
    )
