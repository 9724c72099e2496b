"""Pack documents into fixed-length training sequences with a target source mixture.

Documents are tokenized once. Each source's tokens form a queue, with documents shuffled deterministically
by their ids and tokens. `mixture.Schedule` allocates tokens from the queues to sequences, and documents
are split at allocation boundaries. Only the last sequence may need padding.

Null text is treated as empty and yields only the end token. Every row is packed regardless of its id,
and rows are not deduplicated. Empty input produces no pieces.
"""

import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsignal.llm.mixture import Schedule, Allocation, split_allocation
from shopsignal.llm.texts import (
    rows_to_batches,
    id_column,
    map_batches,
    lengths_to_offsets,
    rows_of,
    slice_batches,
    text_column,
)
from shopsignal.llm.vocabulary import make_text_encoder
from shopsignal.operators.lookup import salted_join
from shopsignal.operators.scan import Scan, scan_groups
from shopsignal.sources.workspace import materialize

WINDOW = 4_096
END_ID = 2
MAX_QUEUES = 256

_WINDOWS_PER_BLOCK = 64
_DOCUMENTS_PER_BLOCK = 4_096
_POOL_SIZE = 16

_DOCUMENT_FIELDS = {
    "doc_id": pa.int64(),
    "source": pa.string(),
    "doc_tokens": pa.int64(),
}
_PLACEMENT_FIELDS = dict.fromkeys(
    ("start", "length", "sequence_id", "offset"), pa.int64()
)
_TOKENIZED_SCHEMA = pa.schema(_DOCUMENT_FIELDS | {"ids": pa.binary()})
_PIECES_SCHEMA = pa.schema(_DOCUMENT_FIELDS | _PLACEMENT_FIELDS | {"ids": pa.binary()})
_ALLOCATIONS_SCHEMA = pa.schema(dict.fromkeys(Allocation._fields, pa.int64()))


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    window: int = WINDOW,
    end_id: int = END_ID,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Return one row per document piece, with `doc_id`, `source` and `doc_tokens` (including `end_id`).

    A piece covers `length` tokens from `start` in its document and is placed at `offset` in `sequence_id`.
    Its `ids` are encoded as little-endian uint32.

    `weights` sets the target proportions by source, which hold until a source is exhausted. Null and unlisted
    sources share a queue, weighted by the None key or, if absent, the minimum weight. Without `weights`, each
    sequence follows the corpus proportions, and every source, including null, has its own queue and deficit counter.
    The `max_queues` largest are scheduled directly; the rest share a pool whose allocations are split on executors.
    """
    if window < 1 or not all(
        0 < weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError("the window and all weights must be positive")
    id_type = np.min_scalar_type(max(end_id, *tokenizer.get_vocab().values()))
    tokenized = _tokenize_documents(documents, tokenizer, end_id, id_type)
    # The row id only breaks ties between identical rows, whose relative order does not matter.
    sort_key = F.struct(
        F.xxhash64("doc_id", "source", "ids").alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    )
    tokenized = materialize(tokenized.withColumn("order", sort_key))

    sources = (
        sorted(name for name in weights if name is not None)
        if weights
        else _get_largest_sources(tokenized, max_queues)
    )
    queued = tokenized.select(
        _assign_queue(sources).alias("queue"), "order", "doc_tokens"
    )
    queue_stats = (
        queued.groupBy("queue")
        .agg(F.sum("doc_tokens").alias("tokens"), F.count("*").alias("rows"))
        .collect()
    )
    tokens_by_queue = {stats.queue: stats.tokens for stats in queue_stats}
    totals = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    schedule = Schedule(
        totals, _to_integer_weights(weights, sources) if weights else totals, window
    )

    allocations = _build_allocations(documents.sparkSession, schedule)
    row_count = sum(stats.rows for stats in queue_stats)
    if not weights and len(sources) == max_queues and totals[0]:
        queued, allocations = _expand_pooled_queue(
            tokenized.withColumn("queue", _assign_queue(sources)),
            allocations,
            row_count,
        )
    placements = _compute_placements(
        _with_queue_offsets(queued, row_count), allocations, window
    )
    planned = (
        tokenized.withColumn("row", F.col("order.row"))
        .join(placements, "row")
        .select(*_TOKENIZED_SCHEMA.names, "places")
    )
    return map_batches(planned, partial(_split_into_pieces, id_type), _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `n_tokens`, piece `offsets` and `ids` padded to `window` tokens."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
    )
    return sequences.withColumn(
        "ids", F.rpad("ids", F.lit(4 * window), F.lit(pad_id.to_bytes(4, "little")))
    )


def _tokenize_documents(
    documents: DataFrame, tokenizer: Tokenizer, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize each document into binary `ids` encoded as `id_type`, the narrowest dtype that fits them."""
    tokenizer_json = tokenizer.to_str()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in slice_batches(batches):
            encode = encode or make_text_encoder(Tokenizer.from_str(tokenizer_json))
            encoded = encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.flatten().to_numpy().astype(id_type), offsets[1:], end_id
            )
            lengths = np.diff(offsets).astype(np.int64) + 1
            yield pa.record_batch(
                [batch["doc_id"], batch["source"], lengths, _as_bytes(ids, lengths)],
                _TOKENIZED_SCHEMA,
            )

    return map_batches(
        documents.select(id_column(), F.col("source").cast("string"), text_column()),
        tokenize,
        _TOKENIZED_SCHEMA,
    )


def _as_bytes(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `ids` into consecutive slices of the given `lengths`, one binary value per slice."""
    offsets = pa.array(lengths_to_offsets(lengths) * ids.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(ids)]
    )


def _get_largest_sources(tokenized: DataFrame, limit: int) -> list[str]:
    totals = (
        tokenized.filter(F.isnotnull("source"))
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    return [
        row.source for row in totals.orderBy(F.desc("tokens"), "source").take(limit)
    ]


def _assign_queue(sources: list[str]) -> Column:
    """Map each source to its 1-based position in `sources`, or to queue 0 if it is not listed."""
    return F.coalesce(
        F.array_position(F.lit(sources).cast("array<string>"), F.col("source")),
        F.lit(0),
    )


def _to_integer_weights(
    weights: Mapping[str | None, float], sources: list[str]
) -> list[int]:
    exact_weights = [
        Fraction(str(weights.get(source, min(weights.values()))))
        for source in (None, *sources)
    ]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    return [int(weight * scale) for weight in exact_weights]


def _with_queue_offsets(queued: DataFrame, row_count: int) -> DataFrame:
    """Add `end`, the inclusive running token count per queue, without moving a whole queue to one task."""
    block = F.shiftright(
        "order.draw", 64 - max(8, (row_count // _DOCUMENTS_PER_BLOCK).bit_length())
    )
    return scan_groups(queued, ["queue"], "order", block, end=Scan(F.sum, "doc_tokens"))


def _build_allocations(spark: SparkSession, schedule: Schedule) -> DataFrame:
    def generate_allocations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_starts = chain.from_iterable(batch["id"].to_pylist() for batch in batches)
        return rows_to_batches(
            (
                alloc
                for start in block_starts
                for alloc in schedule.turns(start, start + _WINDOWS_PER_BLOCK)
            ),
            _ALLOCATIONS_SCHEMA,
        )

    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        1 + schedule.windows // _WINDOWS_PER_BLOCK,
    )
    return map_batches(
        spark.range(0, schedule.windows, _WINDOWS_PER_BLOCK, num_partitions),
        generate_allocations,
        _ALLOCATIONS_SCHEMA,
    )


def _expand_pooled_queue(
    tokenized: DataFrame, allocations: DataFrame, row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split queue 0 into per-source queues (-1, -2, ...) and return the updated documents and allocations.

    Sources are the leaves of a tree of small pools. Each level runs deficit round robin within its parent's
    allocations, so neither a task nor the driver ever holds all sources.
    """
    # The prefix keeps a null source distinct from every source name.
    keyed = tokenized.withColumn(
        "name", F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
    )
    source_totals = (
        keyed.filter(F.col("queue") == 0)
        .groupBy("queue", "name")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    numbering_columns = {
        "order": F.struct(F.xxhash64("name").alias("draw"), "name"),
        "doc_tokens": F.lit(1),
    }
    numbered = _with_queue_offsets(
        source_totals.withColumns(numbering_columns), row_count
    )
    members = materialize(
        numbered.select("name", "tokens", (F.col("end") - 1).alias("member"))
    )

    pool_allocations = allocations.filter(F.col("queue") == 0)
    member_count = members.count()
    subtree_size = 1
    while subtree_size < member_count:
        subtree_size *= _POOL_SIZE
    while subtree_size := subtree_size // _POOL_SIZE:
        subtrees = members.groupBy(
            F.expr(f"member div {subtree_size}").alias("part")
        ).agg(F.sum("tokens").alias("tokens"))
        pools = subtrees.groupBy(F.expr(f"part div {_POOL_SIZE}").alias("queue"))
        pools = pools.agg(
            F.sort_array(F.collect_list(F.struct("tokens", "part"))).alias("parts")
        )
        joined = salted_join(materialize(pool_allocations), pools, ["queue"])
        pool_allocations = map_batches(
            joined.select(*_ALLOCATIONS_SCHEMA.names, "parts.part", "parts.tokens"),
            _split_allocations,
            _ALLOCATIONS_SCHEMA,
        )

    queued = salted_join(
        keyed.select("name", "queue", "order", "doc_tokens"), members, ["name"], "left"
    )
    return (
        queued.select(
            F.coalesce(-1 - F.col("member"), "queue").alias("queue"),
            "order",
            "doc_tokens",
        ),
        allocations.filter(F.col("queue") > 0).unionByName(
            pool_allocations.withColumn("queue", -1 - F.col("queue"))
        ),
    )


def _split_allocations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(map(rows_of, batches))
    child_allocations = (
        split_allocation(Allocation(*fields), queues, totals)
        for *fields, queues, totals in rows
    )
    return rows_to_batches(chain.from_iterable(child_allocations), _ALLOCATIONS_SCHEMA)


def _compute_placements(
    doc_offsets: DataFrame, allocations: DataFrame, window: int
) -> DataFrame:
    """Find each document's overlaps with its queue's allocations, using a range join bucketed by `window`."""

    def get_bucket(position: Column) -> Column:
        return F.call_function("div", position, F.lit(window))

    def explode_buckets(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(get_bucket(start), get_bucket(end - 1)))

    doc_start = F.col("end") - F.col("doc_tokens")
    allocation_end = F.col("first") + F.col("length")
    overlap_start = F.greatest(doc_start, "first")
    overlap_end = F.least("end", allocation_end)
    candidates = doc_offsets.withColumn(
        "stretch", explode_buckets(doc_start, F.col("end"))
    ).join(
        allocations.withColumn(
            "stretch", explode_buckets(F.col("first"), allocation_end)
        ).hint("merge"),
        ["queue", "stretch"],
    )
    overlaps = candidates.filter(
        (overlap_start < overlap_end) & (get_bucket(overlap_start) == F.col("stretch"))
    )
    placement = F.struct(
        (overlap_start - doc_start).alias("start"),
        (overlap_end - overlap_start).alias("length"),
        "sequence_id",
        (F.col("offset") + overlap_start - F.col("first")).alias("offset"),
    )
    return overlaps.groupBy("order.row").agg(
        F.sort_array(F.collect_list(placement)).alias("places")
    )


def _split_into_pieces(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents into one row per piece. Pieces are contiguous, so only the offsets need to change."""
    for batch in slice_batches(batches, "ids"):
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type).astype("<u4")
        placements = batch["places"].flatten()
        doc_metadata = batch.select([*_DOCUMENT_FIELDS]).take(
            batch["places"].value_parent_indices()
        )
        pieces = _as_bytes(ids, placements.field("length").to_numpy())
        yield pa.record_batch(
            [*doc_metadata.columns, *placements.flatten(), pieces], _PIECES_SCHEMA
        )
