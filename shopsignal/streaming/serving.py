"""Score a stream of prediction requests and retrain the model as new sessions arrive."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopsignal.model.registry import PURCHASE_MODEL, Registry
from shopsignal.model.scoring import Scorer
from shopsignal.model.training import ForestSettings, train_and_register
from shopsignal.schemas import FEATURE_COLUMNS
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.tables import Table
from shopsignal.sources.workspace import create_literal_df
from shopsignal.streaming.runner import Schedule, append_stream, for_each_batch

log = logging.getLogger(__name__)

MIN_NEW_SESSIONS = 1_000

PREDICTION_SCHEMA = "request_id bigint, received_at timestamp, model_version int, probability double, predicted_purchase int"


def start_scoring(
    requests: DataFrame, scorer: Scorer, predictions: Table, schedule: Schedule
) -> list[StreamingQuery]:
    """Append a prediction for every request, using the fixed model version in `scorer`. The query is stateless."""
    return [
        append_stream(
            scorer.answer(requests, "request_id", "received_at"), predictions, schedule
        )
    ]


def start_scoring_with_latest(
    requests: DataFrame,
    registry: Registry,
    predictions: BatchTable,
    schedule: Schedule,
    name: str = PURCHASE_MODEL,
) -> list[StreamingQuery]:
    """Like `start_scoring`, but switch to a newly registered model version at the next batch, without a restart."""
    scorer = Scorer.latest(registry, name)

    def score_batch(batch_df: DataFrame, batch_no: int) -> None:
        nonlocal scorer
        run = registry.latest(name)
        if run.run_id != scorer.run.run_id:
            scorer = Scorer(registry, run)
            log.info(
                "Answering with version %d of %s from batch %d on",
                run.model_version,
                name,
                batch_no,
            )
        predictions.write(
            scorer.answer(batch_df, "request_id", "received_at"), batch_no
        )

    return [for_each_batch(requests, score_batch, schedule)]


def start_retraining(
    closed: Table,
    history: Table,
    registry: Registry,
    schedule: Schedule,
    settings: ForestSettings = ForestSettings(),
    name: str = PURCHASE_MODEL,
    min_new_sessions: int = MIN_NEW_SESSIONS,
) -> list[StreamingQuery]:
    """Train and register a model on all of `closed` and `history` whenever `closed` gains `min_new_sessions` rows.

    The count persists across batches and restarts. A crash just after registration repeats the training,
    which only registers an extra version of the same model.
    """
    pending_counts = BatchTable(
        closed.spark, f"{schedule.checkpoint}/waiting", schema="sessions bigint"
    )
    columns = ("user_session", *FEATURE_COLUMNS, "label")

    def retrain(batch_df: DataFrame, batch_no: int) -> None:
        num_pending = batch_df.count() + (
            pending_counts.batches([batch_no - 1]).first().sessions if batch_no else 0
        )
        if num_pending >= max(1, min_new_sessions):
            sessions = (
                history.read().select(*columns).union(closed.read().select(*columns))
            )
            train_and_register(sessions, registry, settings, name)
            num_pending = 0
        pending_counts.write(
            create_literal_df(closed.spark, [(num_pending,)], pending_counts.schema),
            batch_no,
        )

    return [for_each_batch(closed.stream(), retrain, schedule.part("training"))]
