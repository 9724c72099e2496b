"""Exact substring deduplication of a corpus using a distributed enhanced suffix array.

1. Split texts into pieces so that each window of `min_length` bytes falls within one piece, and identical
   windows fall in pieces with the same anchor. This pass emits hashes rather than text.
2. Drop pieces whose anchor occurs only once, since they cannot contain a repeat. Deduplicate and count the
   rest, and fetch the bytes of one copy of each.
3. Bucket the pieces by anchor. Each bucket is an independent partition of the suffix array. Oversized
   buckets are split using longer anchors.
4. Sort each bucket's suffixes and run a stack scan over their common prefixes to find the maximal
   repeats and all their occurrences (`suffix_arrays`).

Passages that meet the word threshold but have too few bytes for this search are matched by hash
(`_find_short_repeat_spans`), as are passages that are counted but not removed (`_count_shared_passages`).

Texts are processed as UTF-8 bytes, and matches never cross document boundaries. Null text is treated as empty.
Every row is a separate document regardless of its `doc_id`, so a duplicate row counts as a copy. Overlapping
occurrences within a text also count. Positions are zero-based byte offsets with an exclusive end. Empty input
produces an empty result.
"""

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.columns import coalesce_zero
from shopsignal.llm.shared_tokens import count_shared_tokens
from shopsignal.llm.suffix_arrays import (
    Anchoring,
    Piece,
    common_prefix,
    find_maximal_repeats,
)
from shopsignal.llm.texts import (
    Words,
    rows_to_batches,
    id_column,
    to_list_array,
    map_batches,
    flat_map_rows,
    lengths_to_offsets,
    rows_of,
    slice_batches,
    text_column,
)
from shopsignal.operators.lookup import salted_join
from shopsignal.sources.workspace import Scratch

MIN_LENGTH = 400
MAX_BUCKET = 1_000

_FAN_OUT = 16
_NULL_ID_SENTINEL = -(2**63)
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))

# The hash distinguishes different texts that share an ID.
_DOCUMENT_FIELDS = {"doc_key": pa.int64(), "text_hash": pa.int32()}
_PIECE_FIELDS = {"anchor": pa.int64(), "digest": pa.int64()}
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}

_CUTS_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    | _PIECE_FIELDS
    | {"lead": pa.int32(), "length": pa.int32(), "starts": pa.list_(pa.int32())}
)
_CORES_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    | {
        "core": pa.int64(),
        "length": pa.int32(),
        "before": pa.binary(),
        "after": pa.binary(),
    }
    | {"starts": pa.list_(pa.int32())}
)
_ANCHORS_SCHEMA = pa.schema(_DOCUMENT_FIELDS | {"tokens": pa.list_(pa.int64())})
_VARIANTS_SCHEMA = pa.schema(
    _PIECE_FIELDS | {"data": pa.binary(), "lead": pa.int32(), "copies": pa.int64()}
)
_MATCH_SCHEMA = pa.schema(_PIECE_FIELDS | _SPAN_FIELDS | {"repeat": pa.binary()})
_EXTENSION_SCHEMA = pa.schema(
    {"repeat": pa.binary(), "left": pa.int32(), "right": pa.int32()}
)

# Callback that yields a bucket's matches as (piece index, start, end, optional repeat hash).
_BucketReporter = Callable[
    [Sequence[Piece], int], Iterator[tuple[int, int, int, bytes | None]]
]


def find_repeated_spans(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket: int = MAX_BUCKET,
    passage_words: int | None = None,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_bytes`, `spans` and `kept` (the bytes outside the spans).

    `spans` lists the maximal byte ranges covered by substrings of `min_length` bytes that also occur at
    another position. All occurrences are included, even the first. `max_bucket` limits the number of distinct
    pieces a task sorts at once and does not affect the result.

    If `passage_words` is set, also return `n_shared_passages`: the number of distinct word n-grams of that length
    that appear in another document, ignoring differences in ASCII whitespace. This count includes duplicated
    passages that are too short to be removed.
    """
    if passage_words is not None and passage_words < 2:
        raise ValueError("a passage must be at least two words long")
    annotated = _with_spans(
        documents.select(id_column(), "text"), min_length, max_bucket
    )
    data = _text_to_bytes("row.text")
    count_columns = []
    if passage_words:
        annotated = annotated.join(
            _count_shared_passages(documents, passage_words),
            [*_DOCUMENT_FIELDS],
            "left",
        )
        count_columns = [coalesce_zero("n_shared").alias("n_shared_passages")]
    return annotated.select(
        "row.doc_id",
        F.length(data).cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(_bytes_outside_spans(data, whole_characters=False), data).alias(
            "kept"
        ),
        *count_columns,
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket: int = MAX_BUCKET,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans reported by `find_repeated_spans` from `text`, leaving other columns unchanged.

    Partially covered characters are removed entirely, so the output is valid UTF-8. If `min_words` is set,
    repeated substrings with that many words (split on ASCII whitespace) are also removed, regardless of byte length.
    """
    if min_words is not None and min_words < 2:
        raise ValueError("a passage must be at least two words long")
    remaining_text = _bytes_outside_spans(
        _text_to_bytes("row.text"), whole_characters=True
    ).cast("string")
    updated_row = F.col("row").withField("text", F.coalesce(remaining_text, "row.text"))
    return _with_spans(documents, min_length, max_bucket, min_words).select(
        F.inline(F.array(updated_row))
    )


def find_repeat_groups(
    documents: DataFrame, min_length: int = MIN_LENGTH, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat, with `group_id`, `length`, `doc_id` and `start`.

    A repeat is maximal if extending it by one byte on either side would reduce its occurrence count. The scan
    finds repeats that are maximal within pieces, then extends each as far as all its occurrences match.
    Together they cover exactly the bytes reported by `find_repeated_spans`. A repeat distinguished from these only
    by differences more than one piece apart is not listed separately. Duplicate input rows share the same output rows.
    """
    texts = _texts(documents)
    with Scratch(documents.sparkSession) as scratch:
        search = _RepeatSearch(
            Anchoring.for_window(min_length),
            max_bucket,
            _find_repeat_occurrences,
            scratch,
        )
        matches = search.in_texts(texts).select(
            "repeat",
            (F.col("end") - F.col("start")).alias("length"),
            *_DOCUMENT_FIELDS,
            F.explode(
                F.transform("starts", lambda piece_start: piece_start + F.col("start"))
            ).alias("start"),
        )
        return scratch.keep(
            scratch.store(_extend_repeats(scratch.store(matches), texts, scratch))
        )


@dataclass(frozen=True)
class _RepeatSearch:
    """Distributed repeat search that applies the `report` callback to each bucket."""

    anchoring: Anchoring
    max_bucket: int
    report: _BucketReporter
    scratch: Scratch

    def in_texts(self, texts: DataFrame) -> DataFrame:
        """Return each piece's matches for every document containing it, with the piece's `starts` in that document."""
        piece_refs = self.scratch.store(
            flat_map_rows(
                texts, partial(_split_into_pieces, self.anchoring), _CUTS_SCHEMA, "data"
            )
        )
        piece_refs = self.scratch.replace(piece_refs, _shared(piece_refs, "anchor"))
        return salted_join(
            piece_refs,
            self.in_pieces(_distinct_pieces(piece_refs, texts)),
            [*_PIECE_FIELDS],
        )

    def in_pieces(self, pieces: DataFrame) -> DataFrame:
        """Find matches within distinct pieces, recursively splitting oversized buckets.

        The recursion always terminates: once anchors span whole windows, each bucket contains a single piece.
        """
        pieces = self.scratch.store(pieces)
        oversized_buckets = self.scratch.store(
            pieces.groupBy("anchor")
            .count()
            .filter(F.col("count") > max(1, self.max_bucket))
        )
        if oversized_buckets.isEmpty():
            return _scan_buckets(pieces, self.report, self.anchoring.window)

        finer_anchoring = Anchoring(
            self.anchoring.window, max(1, self.anchoring.places // _FAN_OUT)
        )
        pieces = self.scratch.replace(
            pieces, salted_join(pieces, oversized_buckets, ["anchor"], "left")
        )
        subpieces = self.scratch.store(
            _split(pieces.filter(F.isnotnull("count")), finer_anchoring)
        )
        distinct_subpieces = subpieces.groupBy(*_PIECE_FIELDS, "data", "lead").agg(
            F.sum("copies").alias("copies")
        )
        subpiece_matches = replace(self, anchoring=finer_anchoring).in_pieces(
            distinct_subpieces
        )
        parent_matches = salted_join(
            subpieces.select(*_PIECE_FIELDS, "whole", "shift"),
            subpiece_matches,
            [*_PIECE_FIELDS],
        ).select(
            "whole.*",
            *((F.col(field) + F.col("shift")).alias(field) for field in _SPAN_FIELDS),
            "repeat",
        )
        return _scan_buckets(
            pieces.filter(F.isnull("count")), self.report, self.anchoring.window
        ).unionByName(parent_matches)


def _text_to_bytes(column_name: str) -> Column:
    return F.coalesce(column_name, F.lit("")).cast("binary")


def _document_key() -> list[Column]:
    return [
        F.coalesce(id_column(), F.lit(_NULL_ID_SENTINEL)).alias("doc_key"),
        F.hash("text").alias("text_hash"),
    ]


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(*_document_key(), _text_to_bytes("text").alias("data"))


def _with_spans(
    documents: DataFrame, min_length: int, max_bucket: int, min_words: int | None = None
) -> DataFrame:
    """Return each document as a `row` struct with its repeated `spans` (null if there are none)."""
    with Scratch(documents.sparkSession) as scratch:
        search = _RepeatSearch(
            Anchoring.for_window(min_length), max_bucket, _find_covered_spans, scratch
        )
        matches = search.in_texts(_texts(documents)).select(
            *_DOCUMENT_FIELDS, *_SPAN_FIELDS, "starts"
        )
        if min_words:
            matches = matches.unionByName(
                _find_short_repeat_spans(
                    _texts(documents), min_words, min_length, scratch
                )
            )
        by_document = matches.groupBy(*_DOCUMENT_FIELDS).agg(
            F.collect_set(F.struct(*_SPAN_FIELDS, "starts")).alias("found")
        )
        spans = scratch.keep(
            scratch.store(
                by_document.select(
                    *_DOCUMENT_FIELDS, _to_document_spans("found").alias("spans")
                )
            )
        )
    return documents.select(*_document_key(), F.struct("*").alias("row")).join(
        spans, [*_DOCUMENT_FIELDS], "left"
    )


def _shared(df: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose `key` occurs at more than one position in the corpus."""
    repeated_keys = (
        df.groupBy(key)
        .agg(F.sum(F.size("starts")).alias("uses"))
        .filter(F.col("uses") > 1)
    )
    return salted_join(df, repeated_keys.select(key), [key], "left_semi")


def _find_short_repeat_spans(
    texts: DataFrame, words: int, limit: int, scratch: Scratch
) -> DataFrame:
    """Find spans, relative to their `starts`, that cover repeats of `words` words shorter than `limit` bytes.

    Each such repeat has a *core* that runs from the last byte of its first word to the first byte of its last word.
    A duplicated core is extended in each direction as far as it matches another occurrence.
    """
    cores = scratch.store(
        flat_map_rows(
            texts, partial(_extract_cores, words, limit), _CORES_SCHEMA, "data"
        )
    )
    step = F.explode(F.sequence(-F.length("before"), F.length("after")))
    left = F.greatest(-F.col("step"), F.lit(0))
    right = F.greatest("step", F.lit(0))
    passage_hash = F.xxhash64(
        "core", "step", F.substring("before", 1, left), F.substring("after", 1, right)
    )
    span_columns = {
        "passage": passage_hash,
        "start": -left,
        "end": F.col("length") + right,
    }
    extended = (
        _shared(cores, "core")
        .withColumn("step", step)
        .withColumns(span_columns)
        .select(*_DOCUMENT_FIELDS, *span_columns, "starts")
    )
    return _shared(scratch.replace(cores, extended), "passage").drop("passage")


def _extract_cores(
    words: int, limit: int, doc_key: int, text_hash: int, data: bytes
) -> Iterator[tuple]:
    """Return one row per distinct core shorter than `limit` bytes, with its context bytes up to the adjacent words."""
    is_space = np.frombuffer(b"\1" + data.translate(_IS_SPACE) + b"\1", bool)
    boundaries = np.concatenate(
        [[0], np.flatnonzero(is_space[1:] != is_space[:-1]), [len(data)]]
    )
    core_ends = boundaries[2 * words - 1 : -1 : 2] + 1
    core_starts = boundaries[2::2][: len(core_ends)] - 1
    starts_by_core = defaultdict(partial(array, "i"))
    for word_index in np.flatnonzero(core_ends - core_starts < limit).tolist():
        start = int(core_starts[word_index])
        end = int(core_ends[word_index])
        before = data[max(boundaries[2 * word_index], end - limit) : start]
        after = data[end : min(boundaries[2 * (word_index + words) + 1], start + limit)]
        starts_by_core[_hash(data[start:end]), end - start, before[::-1], after].append(
            start
        )
    return (
        (doc_key, text_hash, *core, starts) for core, starts in starts_by_core.items()
    )


def _count_shared_passages(documents: DataFrame, words: int) -> DataFrame:
    """Count the n-grams of `words` words each document shares with another (`n_shared`), omitting zero counts.

    Identical n-grams have the same anchor, so only documents that share an anchor need a full comparison.
    """
    texts = documents.select(*_document_key(), text_column())
    with Scratch(documents.sparkSession) as scratch:
        candidates = texts.join(
            _count_shared_anchors(texts, Anchoring.for_window(words), scratch),
            [*_DOCUMENT_FIELDS],
            "left_semi",
        )
        return scratch.keep(
            _count_shared_anchors(candidates, Anchoring(words, places=1), scratch)
        )


def _count_shared_anchors(
    texts: DataFrame, anchoring: Anchoring, scratch: Scratch
) -> DataFrame:
    """Count the distinct anchors each text shares with other texts, omitting zero counts.

    Here `anchoring` is measured in words, not bytes.
    """

    def get_distinct_anchors(hashes: np.ndarray, words: int) -> np.ndarray:
        for step in range(anchoring.places.bit_length() - 1):
            hashes = np.minimum(hashes[: -(2**step)], hashes[2**step :])
        hashes = np.sort(hashes) if words >= anchoring.window else hashes[:0]
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokenized = Words.split(batch["text"])
            anchor_sets = [
                *map(
                    get_distinct_anchors,
                    tokenized.window_hashes(anchoring.anchor_length),
                    tokenized.counts(),
                )
            ]
            tokens = to_list_array(
                np.concatenate(anchor_sets),
                lengths_to_offsets([*map(len, anchor_sets)]),
            )
            yield pa.record_batch(
                [*(batch[name] for name in _DOCUMENT_FIELDS), tokens], _ANCHORS_SCHEMA
            )

    # Assign each row a surrogate ID, since input IDs may be null or duplicated.
    anchors = map_batches(texts, find_anchors, _ANCHORS_SCHEMA).withColumn(
        "doc_id", F.monotonically_increasing_id()
    )
    anchors = scratch.store(anchors)
    counts = anchors.join(count_shared_tokens(anchors), "doc_id").select(
        *_DOCUMENT_FIELDS, "n_shared"
    )
    return scratch.replace(anchors, counts.distinct())


def _split_into_pieces(
    anchoring: Anchoring, doc_key: int, text_hash: int, data: bytes
) -> Iterator[tuple]:
    """Yield one row per distinct piece of a text. Periodic text yields few pieces, each with many start offsets."""
    starts_by_piece = defaultdict(partial(array, "i"))
    for start, end, anchor_start in anchoring.cut(data):
        starts_by_piece[data[start:end], anchor_start - start].append(start)
    anchor_length = anchoring.anchor_length
    for (piece, lead), starts in starts_by_piece.items():
        yield doc_key, text_hash, _hash(piece[lead : lead + anchor_length]), _hash(
            piece
        ), lead, len(piece), starts


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def _distinct_pieces(piece_refs: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate pieces, returning the bytes and occurrence count of each."""
    location = F.struct(
        *_DOCUMENT_FIELDS, F.col("starts")[0].alias("start"), "length", "lead"
    )
    deduplicated = piece_refs.groupBy(*_PIECE_FIELDS).agg(
        F.sum(F.size("starts")).alias("copies"), F.min(location).alias("example")
    )
    fields = F.array(
        *_PIECE_FIELDS, "example.start", "example.length", "example.lead", "copies"
    )
    pieces_to_fetch = deduplicated.groupBy("example.doc_key", "example.text_hash").agg(
        F.collect_list(fields).alias("wanted")
    )
    source_texts = texts.join(pieces_to_fetch, [*_DOCUMENT_FIELDS]).dropDuplicates(
        [*_DOCUMENT_FIELDS]
    )
    return flat_map_rows(
        source_texts.select("data", "wanted"),
        _extract_piece_bytes,
        _VARIANTS_SCHEMA,
        "data",
    )


def _extract_piece_bytes(data: bytes, wanted: list[list[int]]) -> Iterator[tuple]:
    for anchor, digest, start, length, lead, copies in wanted:
        yield anchor, digest, data[start : start + length], lead, copies


def _split(pieces: DataFrame, finer_anchoring: Anchoring) -> DataFrame:
    """Split pieces into subpieces of up to `finer_anchoring.places` windows.

    Each subpiece starts at offset `shift` in its parent piece `whole`. Its anchor is the overlap of all its windows.
    """
    lead = F.col("lead")
    min_lead = F.col("least")
    num_windows = finer_anchoring.places
    last_lead = lead - (F.length("data") - finer_anchoring.window)
    max_lead = F.least(lead, min_lead + num_windows - 1)
    data = F.substring(
        "data",
        lead - max_lead + 1,
        max_lead - F.greatest(last_lead, min_lead) + finer_anchoring.window,
    )
    anchor = F.substring("data", lead - min_lead + 1, finer_anchoring.anchor_length)
    window_groups = pieces.withColumn(
        "least",
        F.explode(
            F.sequence(last_lead - last_lead % num_windows, lead, F.lit(num_windows))
        ),
    )
    return window_groups.select(
        F.xxhash64("anchor", anchor).alias("anchor"),
        F.xxhash64(data).alias("digest"),
        data.alias("data"),
        (max_lead - min_lead).alias("lead"),
        "copies",
        F.struct(*_PIECE_FIELDS).alias("whole"),
        (lead - max_lead).alias("shift"),
    )


def _scan_buckets(
    pieces: DataFrame, report: _BucketReporter, min_length: int
) -> DataFrame:
    """Apply `report` to every bucket. Each task holds one bucket in memory at a time."""

    def iter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for anchor, rows in groupby(
            chain.from_iterable(map(rows_of, batches)), itemgetter(0)
        ):
            digests, bucket = zip(
                *((digest, Piece(*piece)) for _, digest, *piece in rows)
            )
            for piece_index, *match in report(bucket, min_length):
                yield anchor, digests[piece_index], *match

    buckets = (
        pieces.select(*_VARIANTS_SCHEMA.names)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return map_batches(
        buckets,
        lambda batches: rows_to_batches(iter_matches(batches), _MATCH_SCHEMA),
        _MATCH_SCHEMA,
    )


def _find_covered_spans(pieces: Sequence[Piece], min_length: int) -> Iterator[tuple]:
    """Return the merged spans of each piece that are covered by maximal repeats."""
    spans_by_piece = defaultdict(list)
    for suffixes, repeats in find_maximal_repeats(pieces, min_length):
        max_lengths = [0] * len(suffixes)
        for length, first, end in reversed(repeats):
            max_lengths[first:end] = [length] * (end - first)
        for (_, piece_index, start), length in zip(suffixes, max_lengths):
            if length:
                spans_by_piece[piece_index].append((start, start + length))
    return (
        (piece_index, *span, None)
        for piece_index, spans in spans_by_piece.items()
        for span in _merge_spans(spans)
    )


def _find_repeat_occurrences(
    pieces: Sequence[Piece], min_length: int
) -> Iterator[tuple]:
    """Yield each maximal repeat once for every piece that contains it."""
    for suffixes, repeats in find_maximal_repeats(pieces, min_length):
        for length, first, end in repeats:
            repeat_hash = xxhash.xxh3_128_digest(suffixes[first].data[:length])
            for piece_index, start in {suffix[1:] for suffix in suffixes[first:end]}:
                yield piece_index, start, start + length, repeat_hash


def _extend_repeats(
    matches: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Extend each repeat in both directions as far as all its occurrences match the first one."""
    texts = texts.dropDuplicates([*_DOCUMENT_FIELDS]).select(
        F.struct(*_DOCUMENT_FIELDS).alias("document"), "data"
    )
    matches = matches.withColumn("document", F.struct(*_DOCUMENT_FIELDS))
    first_occurrences = matches.groupBy("repeat").agg(
        F.min(F.struct("document", "start")).alias("first")
    )
    matches = scratch.store(salted_join(matches, first_occurrences, ["repeat"]))

    comparisons = matches.groupBy(
        "document", F.col("first.document").alias("other")
    ).agg(
        F.collect_set(
            F.struct(
                "repeat", "length", "start", F.col("first.start").alias("other_start")
            )
        ).alias("places")
    )
    comparisons = scratch.store(
        salted_join(scratch.store(comparisons), texts, ["document"])
    )
    text_pairs = salted_join(comparisons, texts.toDF("other", "other_data"), ["other"])
    extensions = flat_map_rows(
        text_pairs.select("data", "other_data", "places"),
        _compute_extensions,
        _EXTENSION_SCHEMA,
        "data",
    )
    min_extensions = extensions.groupBy("repeat").agg(
        F.min("left").alias("left"), F.min("right").alias("right")
    )

    length = F.col("left") + F.col("length") + F.col("right")
    occurrences = salted_join(matches, min_extensions, ["repeat"]).select(
        F.xxhash64(
            "first.document", F.col("first.start") - F.col("left"), length
        ).alias("group_id"),
        length.alias("length"),
        F.nullif("doc_key", F.lit(_NULL_ID_SENTINEL)).alias("doc_id"),
        (F.col("start") - F.col("left")).alias("start"),
    )
    return occurrences.distinct()


def _compute_extensions(
    data: bytes, other: bytes, places: list[dict]
) -> Iterator[tuple]:
    """Yield how far two texts match on each side of their shared repeats, comparing each matching range only once."""
    ranges_by_shift: dict[int, tuple[int, int]] = {}
    for occurrence in sorted(places, key=itemgetter("start")):
        repeat_hash, length, start, other_start = occurrence.values()
        match_start, match_end = ranges_by_shift.get(other_start - start, (0, 0))
        if match_end <= start:
            match_start = start - common_prefix(
                data[:start][::-1], other[:other_start][::-1]
            )
            match_end = start + common_prefix(data[start:], other[other_start:])
            ranges_by_shift[other_start - start] = match_start, match_end
        yield repeat_hash, start - match_start, match_end - start - length


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def _to_document_spans(matches_column: str) -> Column:
    """Convert piece-relative spans to merged document-level spans using each piece's start offsets."""

    def shift_and_merge(matches: pa.StructArray) -> list[tuple[int, int]]:
        # Vectorized because periodic text has a piece starting at nearly every byte.
        start, end, piece_starts = matches.flatten()
        offsets = piece_starts.flatten().to_numpy()
        match_indices = piece_starts.value_parent_indices().to_numpy()
        starts = np.sort(offsets + start.to_numpy()[match_indices])
        ends = np.sort(offsets + end.to_numpy()[match_indices])
        is_gap = starts[1:] > ends[:-1]
        return list(
            zip(
                starts[np.append(True, is_gap)].tolist(),
                ends[np.append(is_gap, True)].tolist(),
            )
        )

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def shift_and_merge_udf(documents: pa.Array) -> pa.Array:
        return pa.array(
            [shift_and_merge(matches.values) for matches in documents],
            pa.list_(pa.struct(_SPAN_FIELDS)),
        )

    return shift_and_merge_udf(matches_column)


def _bytes_outside_spans(data: Column, whole_characters: bool) -> Column:
    """Return the bytes outside the row's `spans`. Rows without spans return null, and their text stays in the JVM."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        parts = (
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist())
        return pa.array(
            [
                remove_spans(text.as_py(), row_spans) if row_spans else None
                for text, row_spans in rows
            ],
            pa.binary(),
        )

    return remove_spans_udf(F.when(F.isnotnull("spans"), data), "spans")
