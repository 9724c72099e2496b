"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random

import pytest
import tiktoken

from shopsignal.llm.byte_pairs import BytePairs, decode_documents, encode_documents
from shopsignal.llm.queries import BYTE_RANKS, token_round_trip
from shopsignal.llm.vocabulary import vocabulary_path
from tests.helpers import get_dataset_path, get_query_plan, stored_table
from tests.llm.helpers import EDGE_CASE_TEXTS, make_corpus


@pytest.fixture(scope="module")
def vocabulary() -> BytePairs:
    return BytePairs.load(vocabulary_path(BYTE_RANKS))


def make_tiktoken_encoder(vocabulary: BytePairs):
    ranks = dict(zip(*(column.to_pylist() for column in vocabulary.tokens.columns)))
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's 3.14  <|endoftext|>\r\n\r\n  x\x1c\x85\xa0y  　 WE'LL",
        "=" * 100_001,
        " " * 3_000 + "end",
        "thereand" * 3_000,
        "中文没有空格" * 500,
    ]
    encoded_df = encode_documents(make_corpus(spark, texts), vocabulary)
    assert [row.ids for row in sorted(encoded_df.collect())] == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )
    decoded = sorted(decode_documents(encoded_df, vocabulary).collect())
    assert [row.decoded for row in decoded] == [(text or "").encode() for text in texts]


@pytest.mark.parametrize("seed", range(3))
def test_encoding_matches_tiktoken_with_shuffled_ranks(spark, seed):
    # With shuffled ranks, a merge often forms a lower-ranked pair, and some tokens only match as a whole piece.
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)}
    )
    rng.shuffle(merged_tokens)
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    vocabulary = BytePairs.from_ranks(
        {token: rank for rank, token in enumerate(tokens)}
    )
    texts = [
        "".join(rng.choices("aab", k=length))
        for length in [*range(1, 12), 60, 64, 65, 90] * 8
    ]
    rows = sorted(encode_documents(make_corpus(spark, texts), vocabulary).collect())
    assert [row.ids for row in rows] == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [], [64], [64, None], [10**6], [-1], [65, 64]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id bigint, ids array<bigint>"
    ).coalesce(1)
    decoded = [
        row.decoded
        for row in sorted(decode_documents(encoded_df, vocabulary).collect())
    ]
    assert decoded == [b"", b"", b"a", None, None, None, b"ba"]


def test_encoding_preserves_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    rows = encode_documents(
        make_corpus(spark, ["a", "a", "b"], ids=[1, 1, None]), vocabulary
    ).collect()
    assert sorted(rows, key=lambda row: row.ids) == [(1, [64]), (1, [64]), (None, [65])]
    assert (
        encode_documents(
            make_corpus(spark, []), vocabulary, with_decoded=True
        ).collect()
        == []
    )


def test_query_hashes_ids_and_bytes_without_shuffle(spark, vocabulary):
    data_dir = get_dataset_path("sf0.001")
    encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for document in stored_table(data_dir, "documents").to_pylist():
        ids = encode(document["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), document["text"])
        )
        expected.append((document["doc_id"], len(ids), *digests))
    result = token_round_trip(spark, data_dir)
    assert sorted(result.collect()) == sorted(expected)
    assert "Exchange" not in get_query_plan(result)
