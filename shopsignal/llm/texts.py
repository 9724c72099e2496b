"""Shared helpers for text operators: reading text columns and splitting Arrow batches into words."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SLICE_BYTES = 2 * 2**20
_OUTPUT_BATCH_ROWS = 10_000


def text_column(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)


def id_column(name: str = "doc_id") -> Column:
    return F.col(name).cast("bigint").alias(name)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(id_column(), text_column())


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_size: int = _SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `target_size` bytes or list items in `column`. Values are never split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(batch[column]).to_numpy())[:-1]
        boundaries = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
        for start, end in pairwise([*boundaries, batch.num_rows]):
            yield batch.slice(start, end - start)
            # Arrow's pool would otherwise retain the freed memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch := list(islice(rows, _OUTPUT_BATCH_ROWS)):
        yield pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*batch), schema)
            ],
            schema,
        )


def map_batches(
    df: DataFrame, transform: Callable[[Iterator], Iterator], schema: pa.Schema
) -> DataFrame:
    """Apply `transform` to each partition's Arrow batches. Its output must match `schema`."""
    return df.mapInArrow(lambda batches: transform(batches), from_arrow_schema(schema))


def flat_map_rows(
    df: DataFrame,
    row_fn: Callable[..., Iterable[tuple]],
    schema: pa.Schema,
    column: str = "text",
) -> DataFrame:
    """Apply `row_fn` to each row's values and flatten the results, slicing batches by `column` to limit memory use."""

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            yield from rows_to_batches(
                (result for row in rows_of(batch) for result in row_fn(*row)), schema
            )

    return map_batches(df, flat_map_partition, schema)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True, eq=False)
class Words:
    """The words of a batch of texts, dictionary-encoded as indices into a shared `vocabulary`.

    Words are delimited by ASCII whitespace. The words of text i are `codes[offsets[i] : offsets[i + 1]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(texts)
        encoded = parts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = parts.offsets.to_numpy()
        # Drop the empty strings produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def totals(self, word_values: pa.Array) -> np.ndarray:
        """Sum `word_values`, which has one value per vocabulary entry, over the words of each text."""
        return np.diff(
            lengths_to_offsets(word_values.to_numpy(zero_copy_only=False)[self.codes])[
                self.offsets
            ]
        )

    def window_hashes(self, width: int) -> list[np.ndarray]:
        """Return 64-bit hashes of each text's `width`-word shingles. A shorter text forms a single shingle."""
        vocabulary = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]
        shingles = _hash_windows(hashes, width)
        return [
            (
                shingles[start : end - width + 1]
                if end - start >= width
                else _hash_windows(hashes[start:end], end - start)
            )
            for start, end in pairwise(self.offsets.tolist())
        ]


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(0, len(word_hashes) - max(width, 1) + 1)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + num_windows]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
