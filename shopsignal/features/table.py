"""Build, update and validate the stored feature table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.errors import EmptyTableError
from shopsignal.features.sessions import (
    build_features_by_session,
    select_labelled_features,
    session_totals,
)
from shopsignal.functions.totals import merged_totals
from shopsignal.operators.lookup import lookup_join
from shopsignal.sources.batch_tables import BatchTable
from shopsignal.sources.tables import Table
from shopsignal.sources.workspace import create_literal_df, materialize

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 5
_HISTOGRAM_SCHEMA = "label int, label_count bigint, row_count bigint"


def build_feature_table(event_table: Table, feature_table: Table) -> DataFrame:
    """Rebuild the feature table from all events, log a preview and return the stored rows.

    If the event table is unreadable, the job fails and leaves the existing feature table unchanged.
    """
    feature_table.require_apart_from(event_table)
    if feature_table.exists():
        event_table.require_columns()
    feature_table.overwrite(build_features_by_session(event_table.read()))
    features = feature_table.read()
    preview = "\n".join(map(str, features.take(_PREVIEW_ROWS)))
    log.info(
        "Wrote %s\n%s%s", feature_table.path, features.schema.treeString(), preview
    )
    return features


def require_rows(feature_table: Table) -> DataFrame:
    """Read the table, raising `EmptyTableError` if it is empty."""
    features = feature_table.read()
    if features.isEmpty():
        raise _empty_table_error(feature_table)
    return features


def validate_features(feature_table: Table) -> DataFrame:
    """Compute the label histogram and total `row_count` in one aggregation. Raise if the table is empty."""
    histogram = feature_table.read().groupBy("label").count().collect()
    row_count = sum(count for _, count in histogram)
    if not row_count:
        raise _empty_table_error(feature_table)
    log.info("Validation passed: %s holds %d rows", feature_table.path, row_count)
    return create_literal_df(
        feature_table.spark, [(*row, row_count) for row in histogram], _HISTOGRAM_SCHEMA
    )


def _empty_table_error(feature_table: Table) -> EmptyTableError:
    return EmptyTableError(
        f"validation failed: the feature table {feature_table.path} is empty"
    )


def merge_events(table: BatchTable, events: DataFrame, batch_no: int) -> None:
    """Aggregate a batch of new events and upsert the result into a feature table keyed by `user_session`.

    Only sessions in the batch are written, with their features and the totals needed for the next merge.
    Batch numbers must increase. A batch number already in the table is skipped, which makes the merge
    idempotent.
    """
    committed_batches = table.batch_numbers()
    if batch_no in committed_batches:
        log.info("Batch %d is already in %s", batch_no, table.path)
        return
    table.require_no_later_batch(batch_no)

    current_batch = F.lit(batch_no).cast("bigint")
    totals = session_totals(events).withColumn("inserted_in", current_batch)
    if committed_batches:
        totals = materialize(totals)
        matched_history = lookup_join(
            table.history(),
            totals.select("user_session"),
            ["user_session"],
            "left_semi",
        )
        totals = (
            totals.union(table.newest(matched_history).select(*totals.columns))
            .groupBy("user_session")
            .agg(*merged_totals(), F.min("inserted_in").alias("inserted_in"))
        )
    state_columns = "price_sum", "first_second", "last_second", "inserted_in"
    table.write(
        select_labelled_features(totals, *state_columns).withColumn(
            "updated_in", current_batch
        ),
        batch_no,
    )


def read_merged_features(table: BatchTable) -> DataFrame:
    """Read the table maintained by `merge_events`, with each session's `change_kind` in the latest batch."""
    totals = table.read()
    last_batch = table.batch_numbers()[-1]
    change_kind = (
        F.when(F.col("inserted_in") == last_batch, "inserted")
        .when(F.col("updated_in") == last_batch, "updated")
        .otherwise("kept")
    )
    return select_labelled_features(
        totals.withColumn("change_kind", change_kind), "change_kind"
    )
