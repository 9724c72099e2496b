"""Find the tokens in each set that also occur in other sets.

Most shingles in a corpus occur only once, and one row per shingle would cost far more than its eight bytes.
Tokens are therefore shuffled as arrays, one per input batch and bucket, and matched by sorting. Tokens are
deduplicated within each batch, so even a token that appears in a third of all documents causes no bucket skew.

Both public functions expect a materialized DataFrame with no duplicates within each row's `tokens`.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopsignal.llm.texts import (
    to_list_array,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)

TOKENS_PER_BUCKET = 250_000

_TOKENS_PER_BATCH = 2**20
_BUCKETS_PER_COUNT_GROUP = 16
_INT64_LIST = pa.list_(pa.int64())

# `known` holds tokens repeated within a batch. They need no `owners` entries, because their documents
# are already counted in `credited` (document IDs) and `credits` (counts).
_TOKEN_BUCKET_SCHEMA = pa.schema(
    {"bucket": pa.int64()}
    | dict.fromkeys(("tokens", "owners", "known", "credited", "credits"), _INT64_LIST)
)
_SHARED_COUNT_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "credited": _INT64_LIST, "credits": _INT64_LIST}
)
_TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "bucket": pa.int64(),
        "tokens": _INT64_LIST,
        "counts": _INT64_LIST,
    }
)


def count_shared_tokens(
    token_sets: DataFrame, tokens_per_bucket: int = TOKENS_PER_BUCKET
) -> DataFrame:
    """Return `doc_id` and `n_shared` for each set that shares a token. The input rows themselves are not shuffled."""
    num_buckets = _bucket_count(token_sets, tokens_per_bucket)

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "tokens", _TOKENS_PER_BATCH):
            tokens = _flatten(batch["tokens"])
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), _list_lengths(batch["tokens"])
            )
            repeated_mask = _is_repeated(tokens)
            singletons = (tokens[~repeated_mask], doc_ids[~repeated_mask])
            shared_tokens = (np.unique(tokens[repeated_mask]),)
            batch_counts = np.unique(doc_ids[repeated_mask], return_counts=True)
            yield pa.record_batch(
                _partition_by_bucket(
                    [singletons, shared_tokens, batch_counts], num_buckets
                ),
                _TOKEN_BUCKET_SCHEMA,
            )

    def compute_partial_counts(bucket: pa.Table) -> pa.Table:
        tokens, doc_ids, shared_tokens, counted_ids, batch_counts = map(
            _flatten, bucket.columns[1:]
        )
        matched_ids = doc_ids[
            _is_repeated(np.concatenate([tokens, shared_tokens]))[: len(tokens)]
        ]
        totals = _sum_by_key(
            np.concatenate([matched_ids, counted_ids]),
            np.concatenate([np.ones_like(matched_ids), batch_counts]),
        )
        return pa.table(
            _partition_by_bucket(
                [totals], math.ceil(num_buckets / _BUCKETS_PER_COUNT_GROUP)
            ),
            _SHARED_COUNT_SCHEMA,
        )

    def merge_partial_counts(bucket: pa.Table) -> pa.Table:
        return pa.table(
            [*_sum_by_key(_flatten(bucket["credited"]), _flatten(bucket["credits"]))],
            ["doc_id", "n_shared"],
        )

    bucketed_tokens = map_batches(
        token_sets.select("doc_id", "tokens"), partition_tokens, _TOKEN_BUCKET_SCHEMA
    )
    partial_counts = bucketed_tokens.groupBy("bucket").applyInArrow(
        compute_partial_counts, from_arrow_schema(_SHARED_COUNT_SCHEMA)
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_partial_counts, "doc_id bigint, n_shared bigint"
    )


def map_with_frequencies(
    token_sets: DataFrame,
    transform: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: pa.Schema,
    tokens_per_bucket: int = TOKENS_PER_BUCKET,
) -> DataFrame:
    """Call `transform` with the rows of each `chunk` and the document frequencies of their flattened tokens."""
    num_buckets = _bucket_count(token_sets, tokens_per_bucket)

    def partition_token_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch["chunk"].unique():
                tokens = _flatten(
                    batch["tokens"].filter(pc.equal(batch["chunk"], chunk))
                )
                columns = _partition_by_bucket(
                    [np.unique(tokens, return_counts=True)], num_buckets
                )
                yield pa.record_batch(
                    [pa.repeat(chunk, len(columns[0])), *columns], _TOKEN_COUNT_SCHEMA
                )

    def transform_chunk(rows: pa.Table, totals: pa.Table) -> pa.Table:
        indices = pc.index_in(
            _flatten(rows["tokens"]), pa.array(_flatten(totals["tokens"]))
        )
        return transform(
            rows, pc.take(_flatten(totals["counts"]), indices).fill_null(1).to_numpy()
        )

    partial_counts = map_batches(
        token_sets.select("chunk", "tokens"),
        partition_token_counts,
        _TOKEN_COUNT_SCHEMA,
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _sum_shared_token_counts, from_arrow_schema(_TOKEN_COUNT_SCHEMA)
    )
    return (
        token_sets.groupBy("chunk")
        .cogroup(totals.groupBy("chunk"))
        .applyInArrow(transform_chunk, from_arrow_schema(schema))
    )


def _bucket_count(token_sets: DataFrame, tokens_per_bucket: int) -> int:
    total_tokens = token_sets.agg(F.sum(F.size("tokens"))).first()[0] or 0
    shuffle_partitions = int(
        token_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(4 * shuffle_partitions, math.ceil(total_tokens / tokens_per_bucket))


def _partition_by_bucket(
    tables: Sequence[Sequence[np.ndarray]], num_buckets: int
) -> list:
    """Partition each table by its first column.

    Return the non-empty bucket IDs, followed by every column as one list per bucket.
    """
    bucket_ids_by_table = [table[0] % num_buckets for table in tables]
    used_buckets = np.unique(np.concatenate(bucket_ids_by_table))
    columns = []
    for bucket_ids, table in zip(bucket_ids_by_table, tables):
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        offsets = np.append(
            np.searchsorted(bucket_ids[order], used_buckets), len(bucket_ids)
        )
        columns += [to_list_array(values[order], offsets) for values in table]
    return [used_buckets, *columns]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def _sum_shared_token_counts(bucket: pa.Table) -> pa.Table:
    """Replace each row's counts with totals across all chunks, dropping tokens that occur only once."""
    tokens = _flatten(bucket["tokens"])
    _, inverse = np.unique(tokens, return_inverse=True)
    totals = np.bincount(inverse, _flatten(bucket["counts"])).astype(np.int64)[inverse]
    offsets = lengths_to_offsets(totals > 1)[
        lengths_to_offsets(_list_lengths(bucket["tokens"]))
    ]
    shared_columns = (
        to_list_array(values[totals > 1], offsets) for values in (tokens, totals)
    )
    return pa.table(
        [bucket["chunk"], bucket["bucket"], *shared_columns], _TOKEN_COUNT_SCHEMA
    )


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    repeated_mask = np.zeros(len(values), bool)
    repeated_mask[order[duplicate_indices]] = repeated_mask[
        order[duplicate_indices + 1]
    ] = True
    return repeated_mask


def _flatten(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()
