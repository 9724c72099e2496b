"""Byte-level BPE encoding and decoding, run as DuckDB queries within each partition without a shuffle.

Text is pre-tokenized into words with a regex. Each word missing from the task's cache is expanded to one row
per byte, and a recursive query merges its leftmost lowest-ranked pair until no merge applies. Token IDs
match tiktoken's output without special tokens. Decoding is an ordered aggregation of token bytes.

Each input row produces one output row, regardless of its ID. Null text is treated as empty and yields no tokens.
"""

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.texts import (
    Words,
    id_column,
    select_id_and_text,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from shopsignal.llm.vocabulary import TOKEN_IDS_TYPE, WordCache

# Pre-tokenization pattern used by GPT-2 and vocabularies based on it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row stores the next token, so iterations need no sort. A merge sets the right row's token to the
# pair's rank and drops the left row.
CONTRACT_PAIRS_SQL = """
WITH RECURSIVE tokens(word, position, token, following, finished) AS (
    SELECT word, position, token, following, false FROM letters
    UNION ALL (
        WITH best AS (
            SELECT word, (least >> 32)::INT AS rank, (least & 4294967295)::INT AS place
            FROM (
                SELECT word, min(rank::BIGINT << 32 | position) AS least
                FROM tokens JOIN merges USING (token, following)
                GROUP BY word
            )
        )
        SELECT
            word,
            if(position > place, position - 1, position),
            if(position = place + 1, rank, token),
            if(position = place - 1, rank, following),
            place IS NULL
        FROM tokens LEFT JOIN best USING (word)
        WHERE NOT finished AND position IS DISTINCT FROM place
    )
)
SELECT word, position, token FROM tokens WHERE finished
"""

# Merging one pair per iteration is quadratic in word length. This query produces the same tokens, but also
# merges the other pairs of the same rank in that iteration, unless one would create a lower-ranked pair.
CONTRACT_PAIR_RUNS_SQL = """
WITH RECURSIVE tokens(word, position, token, finished) AS (
    SELECT word, position, token, false FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT word, position, token, row_number() OVER in_word AS place, lag(token) OVER in_word AS before,
                   lead(token) OVER in_word AS following, lead(token, 2) OVER in_word AS after
            FROM tokens WHERE NOT finished
            WINDOW in_word AS (PARTITION BY word ORDER BY position)
        ), ranked AS (
            SELECT *, min(rank) OVER (PARTITION BY word) AS best FROM pairs LEFT JOIN merges USING (token, following)
        ), ties AS (
            SELECT *, row_number() OVER (PARTITION BY word ORDER BY place) AS nth FROM ranked WHERE rank = best
        ), formed AS (
            SELECT word, best, unnest([before, best, best]) AS token, unnest([best, best, after]) AS following FROM ties
        ), chosen AS (
            SELECT word, place, true AS contracted FROM ties
            WHERE nth = 1
               OR word NOT IN (SELECT word FROM formed JOIN merges USING (token, following) WHERE rank < best)
            QUALIFY row_number() OVER (PARTITION BY word, place - nth ORDER BY place) % 2 = 1
        )
        SELECT word, position, if(contracted, best, token), best IS NULL
        FROM ranked
        LEFT JOIN chosen USING (word, place)
        ANTI JOIN (SELECT word, place + 1 AS place FROM chosen) USING (word, place)
    )
)
SELECT word, position, token FROM tokens WHERE finished
"""

JOIN_TOKEN_BYTES_SQL = """
SELECT unhex(coalesce(string_agg(digits, '' ORDER BY position), '')) FROM ids JOIN spellings USING (token)
"""

_LONG_WORD_BYTES = 64
_SLICE_TOKENS = 2**19
_ENGINE_SETTINGS = {"threads": 1, "temp_directory": ""}

_ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": TOKEN_IDS_TYPE})
_DECODED_FIELD = pa.field("decoded", pa.binary())


@dataclass(frozen=True, eq=False)
class BytePairs:
    """A BPE vocabulary stored as tables: `tokens`, and `merges` mapping token pairs to their merged token.

    `joinable` records, for each pair of bytes, whether they are adjacent in any token.
    """

    tokens: pa.Table
    merges: pa.Table
    byte_ids: np.ndarray
    joinable: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "BytePairs":
        """Build a vocabulary using each token's rank as its ID. All 256 single-byte tokens must have a rank."""
        splits = (
            (token[:split_idx], token[split_idx:], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
        )
        merges, joinable = [], np.zeros((256, 256), bool)
        for left, right, rank in splits:
            if left in ranks and right in ranks:
                merges.append((ranks[left], ranks[right], rank))
                joinable[left[-1], right[0]] = True
        return cls(
            pa.table(
                {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["token", "following", "rank"],
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            joinable,
            pattern,
        )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairs":
        """Load a `.tiktoken` file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode_documents(
    documents: DataFrame, vocabulary: BytePairs, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and token `ids` for each document; `with_decoded` adds the round-trip `decoded` bytes."""
    schema = _ENCODED_SCHEMA.append(_DECODED_FIELD) if with_decoded else _ENCODED_SCHEMA

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with duckdb.connect(config=_ENGINE_SETTINGS) as connection:
            codec = _BytePairCodec(vocabulary, connection)
            for batch in slice_batches(batches):
                token_ids = codec.encode(batch["text"])
                yield pa.record_batch(
                    [
                        batch["doc_id"],
                        token_ids,
                        *([codec.decode(token_ids)] if with_decoded else []),
                    ],
                    schema,
                )

    return map_batches(select_id_and_text(documents), encode_partition, schema)


def decode_documents(encoded: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """Return `doc_id` and `decoded` bytes. Null `ids` is treated as empty; a null or unknown token ID yields null."""
    schema = pa.schema([_ENCODED_SCHEMA.field("doc_id"), _DECODED_FIELD])

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with duckdb.connect(config=_ENGINE_SETTINGS) as connection:
            codec = _BytePairCodec(vocabulary, connection)
            for batch in slice_batches(batches, "ids", _SLICE_TOKENS):
                yield pa.record_batch(
                    [batch["doc_id"], codec.decode(batch["ids"])], schema
                )

    token_ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    return map_batches(encoded.select(id_column(), token_ids), decode_partition, schema)


class _BytePairCodec:
    """Per-task BPE codec backed by an in-process DuckDB database that holds the vocabulary."""

    def __init__(self, vocabulary: BytePairs, connection: duckdb.DuckDBPyConnection):
        self._vocabulary = vocabulary
        self._connection = connection
        self._split = regex.compile(vocabulary.pattern).findall
        self._cache = WordCache(self._encode_words)
        connection.from_arrow(vocabulary.merges).create("merges")
        connection.from_arrow(vocabulary.tokens).select(
            "token, hex(bytes) AS digits"
        ).create("spellings")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words_per_text = [
            self._split(text, concurrent=False) for text in texts.to_pylist()
        ]
        words = pa.array(
            list(chain.from_iterable(words_per_text)), pa.string()
        ).dictionary_encode()
        return self._cache.encode(
            Words(
                words.dictionary,
                words.indices.to_numpy(),
                lengths_to_offsets([*map(len, words_per_text)]),
            )
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode the whole batch in one aggregation, which is twice as fast as aggregating per text."""
        flat_ids = token_ids.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(token_ids).to_numpy())
        id_table = pa.table(
            {"position": np.arange(len(flat_ids), dtype=np.int32), "token": flat_ids}
        )
        decoded_bytes = self._query(JOIN_TOKEN_BYTES_SQL, "ids", id_table)[0][0].as_py()

        vocab_tokens = self._vocabulary.tokens
        byte_lengths = (
            pc.binary_length(vocab_tokens["bytes"])
            .take(pc.index_in(flat_ids, vocab_tokens["token"]))
            .fill_null(0)
            .to_numpy()
        )
        texts = (
            decoded_bytes[start:end]
            for start, end in pairwise(lengths_to_offsets(byte_lengths)[offsets])
        )
        return pa.array(
            list(texts),
            pa.binary(),
            mask=np.diff(lengths_to_offsets(byte_lengths == 0)[offsets]) > 0,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode in-vocabulary words as single tokens and apply BPE merges to the bytes of the rest."""
        words = words.cast(pa.binary())
        vocab_tokens = self._vocabulary.tokens
        whole_word_ids = (
            vocab_tokens["token"]
            .take(pc.index_in(words, vocab_tokens["bytes"]))
            .fill_null(-1)
            .to_numpy()
        )
        unmatched_words = words.filter(whole_word_ids < 0)
        word_bytes = np.frombuffer(
            b"".join(unmatched_words.to_numpy(zero_copy_only=False)), np.uint8
        )
        subword_ids, offsets = self._contract(
            word_bytes, lengths_to_offsets(pc.binary_length(unmatched_words).to_numpy())
        )

        token_counts = np.ones(len(words), np.int64)
        token_counts[whole_word_ids < 0] = np.diff(offsets)
        flat_ids = whole_word_ids.repeat(token_counts)
        flat_ids[flat_ids < 0] = subword_ids
        return to_list_array(flat_ids, lengths_to_offsets(token_counts))

    def _contract(
        self, word_bytes: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to concatenated word bytes and return the token IDs and per-word offsets into them.

        No merge spans two bytes that are never adjacent in a token, so the queries treat each side as a word.
        """
        is_boundary = np.ones(len(word_bytes) + 1, bool)
        is_boundary[1:-1] = ~self._vocabulary.joinable[word_bytes[:-1], word_bytes[1:]]
        is_boundary[word_offsets] = True
        segment_ids = np.cumsum(is_boundary[:-1], dtype=np.int32) - 1
        token_ids = self._vocabulary.byte_ids[word_bytes]
        byte_tokens = pa.table(
            {
                "word": segment_ids,
                "position": np.arange(len(word_bytes), dtype=np.int32),
                "token": token_ids,
                "following": pa.array(np.roll(token_ids, -1), mask=is_boundary[1:]),
            }
        )
        is_long = (np.bincount(segment_ids) > _LONG_WORD_BYTES)[segment_ids]
        results = [
            self._query(CONTRACT_PAIRS_SQL, "letters", byte_tokens.filter(~is_long))
        ]
        if is_long.any():
            results.append(
                self._query(
                    CONTRACT_PAIR_RUNS_SQL, "letters", byte_tokens.filter(is_long)
                )
            )

        # Each token's position stays within its word's byte range.
        ids_by_position = np.full(len(word_bytes), -1, np.int32)
        merged_tokens = pa.concat_tables(results)
        ids_by_position[merged_tokens["position"].to_numpy()] = merged_tokens[
            "token"
        ].to_numpy()
        return (
            ids_by_position[ids_by_position >= 0],
            lengths_to_offsets(ids_by_position >= 0)[word_offsets],
        )

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        return self._connection.register(view_name, table).sql(sql).to_arrow_table()
