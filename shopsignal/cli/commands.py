"""CLI commands. Each is a thin wrapper around a library job, and its docstring is used as its help text."""

import json
from collections.abc import Callable

from shopsignal.catalog import all_queries
from shopsignal.cli.options import Job
from shopsignal.errors import JobError
from shopsignal.features.sessions import build_features_by_session
from shopsignal.features.table import (
    build_feature_table,
    merge_events,
    validate_features,
)
from shopsignal.ingest.replay import replay_export
from shopsignal.model.promotion import promote_if_better
from shopsignal.model.registry import get_latest_versions
from shopsignal.model.scoring import score_with_latest_version
from shopsignal.model.selection import cross_validate
from shopsignal.model.training import train_and_register
from shopsignal.plans import chains
from shopsignal.quality import repairs
from shopsignal.schemas import FEATURE_COLUMNS
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.workspace import create_literal_df
from shopsignal.streaming.carts import start_cart_alerts
from shopsignal.streaming.ingest import (
    seed_events,
    start_deduplicating_ingest,
    start_ingest,
    start_missing_ingest,
)
from shopsignal.streaming.outcomes import OUTCOME_KEY, start_outcome_matching
from shopsignal.streaming.runner import await_all
from shopsignal.streaming.serving import (
    start_scoring,
    start_scoring_with_latest,
    start_retraining,
)
from shopsignal.streaming.sessions import (
    SESSION_KEY,
    start_closing_sessions,
    start_live_features,
    start_live_scores,
)
from shopsignal.streaming.traffic import (
    HOUR_KEY,
    RANK_KEY,
    start_hourly_traffic,
    start_trending,
)

Command = Callable[[Job], None]

# Maps each command to its option names, in the order shown in the help text.
COMMANDS: dict[Command, tuple[str, ...]] = {}

_TRIGGER_OPTIONS = ("checkpoint", "interval", "max_per_batch")
_TOPIC_STREAM_OPTIONS = ("topic", "brokers", "archived", *_TRIGGER_OPTIONS)
_MODEL_OPTIONS = ("registry", "model_name")
_TRAINING_OPTIONS = (*_MODEL_OPTIONS, "experiment", "num_trees", "max_depth", "seed")
_FINALIZATION_OPTIONS = ("partitions", "disorder", "final")


def _command(*option_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler] = option_names
        return handler

    return register


@_command("export", "topic", "brokers", "rejects", "strict")
def replay(job: Job) -> None:
    """Publish CSV exports as JSON event messages."""
    replay_export(job.export(), job.topic(), job.table("rejects"), job.options.strict)


@_command(*_TOPIC_STREAM_OPTIONS, "events")
def ingest(job: Job) -> None:
    """Stream the topic into the event table."""
    await_all(start_ingest(job.topic(), job.table("events"), job.schedule()))


@_command("events", "features")
def features(job: Job) -> None:
    """Rebuild the feature table from the event table."""
    build_feature_table(job.table("events"), job.table("features"))


@_command("features", *_TRAINING_OPTIONS)
def train(job: Job) -> None:
    """Train the random forest purchase model and register it as the next version."""
    train_and_register(
        job.table("features").read(),
        job.registry(),
        job.forest_settings(),
        job.options.model_name,
    )


@_command("features")
def validate(job: Job) -> None:
    """Show the feature table's label histogram; fail if the table is empty."""
    validate_features(job.table("features")).orderBy("label").show()


@_command("events", "features", *_TRAINING_OPTIONS)
def batch(job: Job) -> None:
    """Run features, train and validate, stopping at the first failure."""
    tables = job.table("events"), job.table("features")
    chains.features_train_validate(
        *tables, job.registry(), job.forest_settings(), job.options.model_name
    ).show()


@_command("export", "rejects", "topic", "brokers", "checkpoint", "events", "features")
def export_to_features(job: Job) -> None:
    """Run replay, ingest, features and validate, stopping at the first failure."""
    tables = job.table("events"), job.table("features")
    chains.export_to_features(
        job.export(), job.table("rejects"), job.topic(), job.options.checkpoint, *tables
    )


@_command(
    "topic",
    "brokers",
    "archived",
    "checkpoint",
    "events",
    "distinct_events",
    "features",
    *_TRAINING_OPTIONS,
)
def topic_to_model(job: Job) -> None:
    """Run ingest-missing, features, validate and train, stopping at the first failure."""
    events = job.batch_output(option="distinct_events")
    train_args = (job.forest_settings(), job.options.model_name)
    seed_events(job.table("events"), events)
    chains.topic_to_model(
        job.topic(),
        job.options.checkpoint,
        events,
        job.table("features"),
        job.registry(),
        *train_args,
    )


@_command("features", *_TRAINING_OPTIONS)
def promote(job: Job) -> None:
    """Train a candidate, and register it only if it beats the latest version on held-out sessions."""
    sessions = job.table("features").read()
    comparison = promote_if_better(
        sessions, job.registry(), job.forest_settings(), job.options.model_name
    )
    comparison.select(
        "current_auc", "candidate_auc", "promoted", "serving_version"
    ).limit(1).show()


@_command(*_MODEL_OPTIONS, *FEATURE_COLUMNS)
def predict(job: Job) -> None:
    """Print the latest model's prediction for a single request as JSON."""
    values = [getattr(job.options, name) for name in FEATURE_COLUMNS]
    request = create_literal_df(
        job.spark, [values], ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
    )
    prediction = job.scorer().answer(request).first()
    if prediction.probability is None:
        raise JobError("all four features must be finite numbers")
    print(json.dumps(prediction.asDict()))


@_command("requests", *_MODEL_OPTIONS, "output")
def score(job: Job) -> None:
    """Score a table of requests with the latest model."""
    predictions = score_with_latest_version(
        job.table("requests").read(), job.registry(), job.options.model_name
    )
    job.table("output").overwrite(predictions)


@_command("events", *_MODEL_OPTIONS, "output")
def score_sessions(job: Job) -> None:
    """Predict the purchase probability of every session in the event table."""
    job.table("output").overwrite(
        job.scorer().score(build_features_by_session(job.table("events").read()))
    )


@_command("requests", *_MODEL_OPTIONS, "output", *_TRIGGER_OPTIONS)
def score_stream(job: Job) -> None:
    """Score a stream of requests with the latest model version available at startup."""
    await_all(
        start_scoring(
            job.stream("requests"), job.scorer(), job.table("output"), job.schedule()
        )
    )


@_command("requests", *_MODEL_OPTIONS, "output", *_TRIGGER_OPTIONS)
def score_stream_latest(job: Job) -> None:
    """Score a stream of requests, loading each new model version without a restart."""
    requests = job.stream("requests")
    sink = job.batch_output()
    await_all(
        start_scoring_with_latest(
            requests, job.registry(), sink, job.schedule(), job.options.model_name
        )
    )


@_command("registry")
def models(job: Job) -> None:
    """Show the latest version of every registered model."""
    get_latest_versions(job.registry().runs()).orderBy("model_name").show(
        truncate=False
    )


@_command("features", *_MODEL_OPTIONS, "experiment")
def tune(job: Job) -> None:
    """Tune the random forest's size by cross-validation and register the best model."""
    cross_validate(
        job.table("features").read(), job.registry(), name=job.options.model_name
    ).show()


@_command(
    "closed",
    "features",
    *_TRAINING_OPTIONS,
    "min_new_sessions",
    "checkpoint",
    "interval",
)
def retrain(job: Job) -> None:
    """Whenever enough sessions have closed, retrain on them and the feature table and register a new version."""
    tables = job.table("closed"), job.table("features")
    train_args = (
        job.forest_settings(),
        job.options.model_name,
        job.options.min_new_sessions,
    )
    await_all(start_retraining(*tables, job.registry(), job.schedule(), *train_args))


@_command("events", "output")
def deduplicate(job: Job) -> None:
    """Write a deduplicated copy of the event table."""
    repairs.deduplicate(job.table("events"), job.table("output"))


@_command("events", "output")
def compact(job: Job) -> None:
    """Write a compacted copy of the event table, partitioned by day."""
    repairs.compact_by_day(job.table("events"), job.table("output")).orderBy(
        "event_date"
    ).show()


@_command("export", "events", "rejects")
def backfill(job: Job) -> None:
    """Backfill missing events from CSV exports into a copy of the event table."""
    added_events = repairs.backfill(
        job.export(), job.table("events"), job.table("rejects")
    )
    print(f"Added {added_events.count()} events")


@_command("events", "output", "batch_no")
def merge_features(job: Job) -> None:
    """Incrementally merge a table of new events into a feature table."""
    merge_events(
        job.batch_output(*SESSION_KEY), job.table("events").read(), job.options.batch_no
    )


@_command("table", "output")
def compact_upserts(job: Job) -> None:
    """Copy an upserted table without its superseded rows. Its stopped job can resume on the copy."""
    table = BatchTable.found_at(job.spark, job.options.table)
    if table is None:
        raise JobError(f"{job.options.table} holds no batches")
    table.compact_into(job.batch_output().path)


@_command(*_TOPIC_STREAM_OPTIONS, "events", "distinct_events")
def ingest_missing(job: Job) -> None:
    """Stream missing events into a deduplicated copy of the event table."""
    events = job.batch_output(option="distinct_events")
    seed_events(job.table("events"), events)
    await_all(start_missing_ingest(job.topic(), events, job.schedule()))


@_command(*_TOPIC_STREAM_OPTIONS, "output")
def ingest_distinct(job: Job) -> None:
    """Stream the topic into a table, dropping duplicate events."""
    await_all(
        start_deduplicating_ingest(job.topic(), job.batch_output(), job.schedule())
    )


@_command(*_TOPIC_STREAM_OPTIONS, "output")
def live_features(job: Job) -> None:
    """Incrementally update session features from the topic."""
    await_all(
        start_live_features(job.topic(), job.batch_output(*SESSION_KEY), job.schedule())
    )


@_command(*_TOPIC_STREAM_OPTIONS, *_MODEL_OPTIONS, "output")
def live_scores(job: Job) -> None:
    """Incrementally update the purchase prediction for every session on the topic."""
    await_all(
        start_live_scores(
            job.topic(), job.scorer(), job.batch_output(*SESSION_KEY), job.schedule()
        )
    )


@_command(*_TOPIC_STREAM_OPTIONS, "closed", "untimely", *_FINALIZATION_OPTIONS)
def close_sessions(job: Job) -> None:
    """Append a labeled feature row for each session that has been idle for 30 minutes."""
    tables = job.batch_output(option="closed"), job.table("untimely")
    await_all(
        start_closing_sessions(
            job.topic(), *tables, job.closing_schedule(), job.frontier()
        )
    )


@_command(*_TOPIC_STREAM_OPTIONS, "output", *_FINALIZATION_OPTIONS)
def cart_alerts(job: Job) -> None:
    """Append an alert for each product added to a cart and not purchased within 30 minutes."""
    await_all(
        start_cart_alerts(
            job.topic(), job.batch_output(), job.closing_schedule(), job.frontier()
        )
    )


@_command(*_TOPIC_STREAM_OPTIONS, "output", "untimely")
def hourly_traffic(job: Job) -> None:
    """Incrementally update hourly event counts and revenue from the topic."""
    await_all(
        start_hourly_traffic(
            job.topic(),
            job.batch_output(*HOUR_KEY),
            job.table("untimely"),
            job.schedule(),
        )
    )


@_command("events", "output", *_TRIGGER_OPTIONS)
def trending(job: Job) -> None:
    """Stream the event table and track the five most viewed products per one-hour sliding window."""
    await_all(
        start_trending(
            job.stream("events"), job.batch_output(*RANK_KEY), job.schedule()
        )
    )


@_command("requests", "events", "output", *_TRIGGER_OPTIONS)
def match_outcomes(job: Job) -> None:
    """Track whether each request's session made a purchase within the next hour."""
    streams = job.stream("requests"), job.stream("events")
    await_all(
        start_outcome_matching(*streams, job.batch_output(*OUTCOME_KEY), job.schedule())
    )


@_command("query", "data", "save_to")
def run(job: Job) -> None:
    """Run a named query against a data directory."""
    result = all_queries()[job.options.query](job.spark, job.options.data)
    if job.options.save_to:
        result.write.save(job.options.save_to, job.options.format, mode="errorifexists")
    else:
        result.show(truncate=40)
