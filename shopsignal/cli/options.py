"""Shared CLI options and the tables, topics and settings built from them."""

from argparse import Namespace
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from shopsignal.catalog import all_queries
from shopsignal.errors import JobError
from shopsignal.model.registry import DEFAULT_EXPERIMENT, PURCHASE_MODEL, Registry
from shopsignal.model.scoring import Scorer
from shopsignal.model.training import ForestSettings
from shopsignal.schemas import (
    EVENT_SCHEMA,
    FEATURE_COLUMNS,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
)
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.exports import ExportFiles
from shopsignal.sources.tables import Table
from shopsignal.sources.topics import ArchivedTopic, KafkaTopic, MessageFolder, Topic
from shopsignal.streaming.runner import Schedule
from shopsignal.streaming.serving import MIN_NEW_SESSIONS
from shopsignal.streaming.sessions import CLOSED_SESSION_SCHEMA
from shopsignal.streaming.settling import WatermarkPolicy, mark_end_of_stream

# Options that take a local or object-store path. Each is required by any command that lists it.
PATH_OPTIONS = {
    "export": "CSV file, folder or glob pattern",
    "rejects": "table for the export lines that cannot be read",
    "events": "event table",
    "distinct_events": "event table without repeats; if new, it starts as a copy of --events",
    "features": "feature table",
    "table": "table that is kept current by upserts",
    "registry": "folder of training runs and registered models",
    "requests": "table of prediction requests",
    "closed": "table of closed sessions",
    "untimely": "table for the messages that are not on time",
    "checkpoint": "folder in which a streaming job keeps its progress",
    "output": "table to write",
    "data": "folder that holds the standard tables",
}

OPTIONS = {
    **{
        name: {"required": True, "metavar": "PATH", "help": help_text}
        for name, help_text in PATH_OPTIONS.items()
    },
    **{name: {"required": True, "type": float} for name in FEATURE_COLUMNS},
    "topic": {
        "required": True,
        "help": "folder of message files; with --brokers, a Kafka topic",
    },
    "brokers": {"help": "Kafka bootstrap servers"},
    "archived": {
        "action": "store_true",
        "help": "the topic is a table of records with their positions",
    },
    "interval": {
        "help": 'run until stopped, with a batch this often, e.g. "10 seconds"; default: end when done'
    },
    "max_per_batch": {
        "type": int,
        "help": "most Kafka records, or files, that one batch takes",
    },
    "partitions": {
        "type": int,
        "help": "number of the topic's partitions; the slowest decides what closes",
    },
    "disorder": {
        "type": int,
        "default": WatermarkPolicy.disorder,
        "help": "seconds that a partition's clock may fall back",
    },
    "min_new_sessions": {
        "type": int,
        "default": MIN_NEW_SESSIONS,
        "help": "per version (default: %(default)s)",
    },
    "final": {
        "action": "store_true",
        "help": "the topic is complete: take the rest and close what is open",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a bad number instead of only setting its line aside",
    },
    "model_name": {
        "default": PURCHASE_MODEL,
        "help": "name in the registry (default: %(default)s)",
    },
    "experiment": {
        "default": DEFAULT_EXPERIMENT,
        "help": "recorded with the run (default: %(default)s)",
    },
    "num_trees": {
        "type": int,
        "default": ForestSettings.num_trees,
        "help": "default: %(default)s",
    },
    "max_depth": {
        "type": int,
        "default": ForestSettings.max_depth,
        "help": "default: %(default)s",
    },
    "seed": {
        "type": int,
        "default": ForestSettings.seed,
        "help": "of split and forest (default: %(default)s)",
    },
    "batch_no": {
        "required": True,
        "type": int,
        "help": "rising number of this batch; a repeat is skipped",
    },
    "query": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "see the command queries",
    },
    "save_to": {
        "metavar": "PATH",
        "help": "new table for the result; default: print its first rows",
    },
}


@dataclass(frozen=True)
class Job:
    """Context for one command invocation. Builds library objects from the SparkSession and parsed options."""

    spark: SparkSession
    options: Namespace

    def table(self, option: str) -> Table:
        schemas = {
            "events": EVENT_SCHEMA,
            "requests": REQUEST_SCHEMA,
            "closed": CLOSED_SESSION_SCHEMA,
        }
        return Table(
            self.spark,
            getattr(self.options, option),
            schemas.get(option),
            self.options.format,
        )

    def stream(self, option: str) -> DataFrame:
        return self.table(option).stream(self.options.max_per_batch)

    def batch_output(self, *key_columns: str, option: str = "output") -> BatchTable:
        if self.options.format != "parquet":
            raise JobError(
                f"this command writes its output in batches of Parquet, not as {self.options.format}"
            )
        return BatchTable(self.spark, getattr(self.options, option), key_columns)

    def export(self) -> ExportFiles:
        return ExportFiles(self.spark, self.options.export)

    def topic(self) -> Topic:
        options = vars(self.options)
        max_per_batch = options.get("max_per_batch")
        if options["brokers"]:
            return KafkaTopic(
                self.spark, options["brokers"], options["topic"], max_per_batch
            )
        if options.get("archived"):
            return ArchivedTopic(
                Table(self.spark, options["topic"], MESSAGE_SCHEMA, options["format"]),
                max_per_batch,
            )
        return MessageFolder(self.spark, options["topic"], max_per_batch)

    def registry(self) -> Registry:
        return Registry(
            self.spark,
            self.options.registry,
            vars(self.options).get("experiment", DEFAULT_EXPERIMENT),
        )

    def scorer(self) -> Scorer:
        return Scorer.latest(self.registry(), self.options.model_name)

    def forest_settings(self) -> ForestSettings:
        return ForestSettings(
            self.options.num_trees, self.options.max_depth, self.options.seed
        )

    def schedule(self) -> Schedule:
        return Schedule(self.options.checkpoint, self.options.interval)

    def frontier(self) -> WatermarkPolicy:
        num_partitions = (
            1 if isinstance(self.topic(), MessageFolder) else self.options.partitions
        )
        if not (num_partitions or self.options.final):
            raise JobError(
                "give --partitions, or nothing could close before the final run"
            )
        return WatermarkPolicy(num_partitions, self.options.disorder)

    def closing_schedule(self) -> Schedule:
        """Return the schedule for a job that closes windows, marking end of stream if `--final` is set."""
        if self.options.final:
            if self.options.interval or self.options.max_per_batch:
                raise JobError(
                    "a final run is a single batch, so it takes neither --interval nor --max-per-batch"
                )
            mark_end_of_stream(self.spark, self.schedule())
        return self.schedule()

    def require_separate_locations(self) -> None:
        """Fail if any two paths overlap, since overwriting an output could then delete an input."""
        options = vars(self.options)
        paths = [
            path
            for name, path in options.items()
            if name in PATH_OPTIONS and name != "registry"
        ]
        if "topic" in options and not options["brokers"]:
            paths.append(options["topic"])
        if "registry" in options:
            paths += self.registry().own_paths()
        for path_a, path_b in combinations(paths, 2):
            Table(self.spark, path_a).require_apart_from(Table(self.spark, path_b))
