"""Tests for sequence packing that reconstruct the documents and check the source mixture of each sequence."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopsignal.llm.mixture import Schedule
from shopsignal.llm.packing import assemble_sequences, pack_documents
from shopsignal.llm.queries import packed_pieces, packing_tokenizer
from shopsignal.llm.texts import Words
from shopsignal.llm.vocabulary import (
    TOKEN_IDS_TYPE,
    WordCache,
    make_text_encoder,
    vocabulary_path,
)
from tests.helpers import get_dataset_path, stored_table
from tests.llm.helpers import EDGE_CASE_TEXTS, make_corpus, generate_random_text


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return packing_tokenizer()


def get_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(pieces, sequence_length: int) -> None:
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@given(
    st.lists(st.tuples(st.integers(0, 200), st.integers(1, 50)), max_size=6),
    st.integers(1, 40),
    st.integers(0, 30),
)
def test_schedule_is_resumable_and_assigns_each_token_once(
    queues, sequence_length, resume_index
):
    totals = [total for total, _ in queues]
    schedule = Schedule(totals, [weight for _, weight in queues], sequence_length)
    turns = list(schedule.turns(0, schedule.windows))
    assert turns == [
        *schedule.turns(0, resume_index),
        *schedule.turns(resume_index, schedule.windows),
    ]
    assert_contiguous(turns, sequence_length)
    assigned_tokens = [0] * len(queues)
    for turn in turns:
        assert turn.first == assigned_tokens[turn.queue]
        assigned_tokens[turn.queue] += turn.length
    assert assigned_tokens == totals


def test_fractional_token_shares_accumulate_across_sequences():
    turns = Schedule([1_000, 1_000], [1, 39], 10).turns(0, 20)
    assert [turn.sequence_id for turn in turns if turn.queue == 0] == [3, 7, 11, 15, 19]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encode = make_text_encoder(tokenizer)
    fragments = [
        *"aZéÉİΣß日1½ \t\n\x1c\xa0́.,!'|🙂",
        "'s",
        "'LL",
        "Word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=12).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    @example(["İ.", "\u0958!"])
    def assert_encodings_match(texts):
        assert encode(pa.array(texts)).to_pylist() == [
            get_token_ids(tokenizer, text) for text in texts
        ]

    assert_encodings_match()


def test_word_cache_resets_when_full():
    cache_misses = []

    def encode_as_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array([[len(word)] for word in words.to_pylist()], TOKEN_IDS_TYPE)

    cache = WordCache(encode_as_lengths, capacity=2)
    results = [
        cache.encode(Words.split(pa.array([text])))[0].as_py()
        for text in ("a bb a", "bb ccc", "ccc a")
    ]
    assert results == [[1, 2, 1], [2, 3], [3, 1]]
    assert cache_misses == ["a", "bb", "ccc", "ccc", "a"]


def test_packing_preserves_documents_and_follows_mixture_weights(spark, tokenizer):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, rng.randint(0, 120)) for _ in range(150)),
    ]
    sources = rng.choices(["web", "web", "books", "code", None], k=len(texts))
    documents_df = make_corpus(spark, texts, source=sources)
    weights = {"web": 0.2, "books": 0.5, None: 0.3, "absent": 4}
    packed_df = pack_documents(documents_df, tokenizer, 128, weights=weights)
    pieces = packed_df.collect()

    assert_contiguous(pieces, 128)
    reconstructed = defaultdict(list)
    mixtures = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        mixtures[piece.sequence_id][
            piece.source if piece.source in weights else None
        ] += piece.length
    assert reconstructed == {
        doc_id: [*get_token_ids(tokenizer, text), 2]
        for doc_id, text in enumerate(texts)
    }
    last_books_sequence_id = max(
        piece.sequence_id for piece in pieces if piece.source == "books"
    )
    assert last_books_sequence_id > 64
    for sequence_id in range(last_books_sequence_id):
        assert all(
            abs(mixtures[sequence_id][source] - 128 * weights[source]) < 2
            for source in ("web", "books", None)
        )

    assert set(
        pack_documents(
            documents_df.repartition(5), tokenizer, 128, weights=weights
        ).collect()
    ) == set(pieces)
    token_bytes = b"".join(
        piece.ids
        for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    )
    padded_bytes = b"".join(
        row.ids
        for row in sorted(assemble_sequences(packed_df, 128, pad_id=7).collect())
    )
    assert padded_bytes == token_bytes + (7).to_bytes(4, "little") * (
        -len(token_bytes) // 4 % 128
    )


def test_packs_duplicate_rows_null_ids_and_more_sources_than_queues(spark, tokenizer):
    documents_df = make_corpus(
        spark,
        ["a b", "a b", "c", None],
        ids=[1, 1, None, 2],
        source=["x", "x", "y", "z"],
    )
    pieces = pack_documents(documents_df, tokenizer, 4, max_queues=1).collect()
    assert_contiguous(pieces, 4)
    assert sum(
        (Counter({piece.doc_id: piece.length}) for piece in pieces), Counter()
    ) == {1: 6, None: 2, 2: 1}
    assert pack_documents(make_corpus(spark, [], source=[]), tokenizer).collect() == []


def test_each_sequence_preserves_mixture_with_hundreds_of_sources(spark, tokenizer):
    rng = random.Random(1)
    sources = [None, "", *(f"site-{i}" for i in range(598))]
    texts = [
        generate_random_text(rng, rng.randint(5, 30)) for _ in range(2 * len(sources))
    ]
    pieces = pack_documents(
        make_corpus(spark, texts, source=sources * 2), tokenizer
    ).collect()

    assert_contiguous(pieces, 4_096)
    reconstructed = defaultdict(list)
    token_counts = np.zeros(
        (1 + max(piece.sequence_id for piece in pieces), len(sources))
    )
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reconstructed[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        token_counts[piece.sequence_id, sources.index(piece.source)] += piece.length
    assert reconstructed == {
        doc_id: [*get_token_ids(tokenizer, text), 2]
        for doc_id, text in enumerate(texts)
    }
    errors = (
        token_counts
        - np.outer(token_counts.sum(axis=1), token_counts.sum(axis=0))
        / token_counts.sum()
    )
    assert np.abs(errors).max() < 3 and np.abs(errors.cumsum(axis=0)).max() < 3


def test_query_returns_checksum_per_piece(spark, tokenizer):
    data_dir = get_dataset_path("sf0.001")
    token_ids = {
        row["doc_id"]: [*get_token_ids(tokenizer, row["text"]), 2]
        for row in stored_table(data_dir, "documents").to_pylist()
    }
    pieces = packed_pieces(spark, data_dir).collect()
    assert_contiguous(pieces, 4_096)
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
