"""Tests for repeated passage detection, checked against brute-force sliding window counts."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopsignal.llm.queries import repeated_passages
from shopsignal.llm.repeats import (
    remove_repeats,
    find_repeat_groups,
    find_repeated_spans,
)
from shopsignal.llm.suffix_arrays import Anchoring, lcp_intervals
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    generate_random_text,
)


def find_repeated_byte_offsets(texts: list, length: int) -> list[set[int]]:
    encoded = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [data[start : start + length] for start in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        {
            offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(start, start + length)
        }
        for windows in windows_by_doc
    ]


def generate_repetitive_texts(seed: int) -> list:
    """Generate exact duplicates, near duplicates, texts sharing a passage, periodic texts and edge cases."""
    rng = random.Random(seed)
    original = generate_random_text(rng, 150)
    passage = generate_random_text(rng, 90)
    return [
        *[original] * 3,
        *(replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(25)),
        *(
            f"{generate_random_text(rng, rng.randint(0, 40))} {passage} {generate_random_text(rng, rng.randint(0, 40))}"
            for _ in range(25)
        ),
        *("".join(rng.choices("ab", k=300)) for _ in range(5)),
        generate_random_text(rng, 200),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    ("length", "max_bucket"), [(400, 1_000), (400, 3), (13, 5), (2, 1_000)]
)
def test_repeated_spans_match_brute_force(spark, length, max_bucket):
    texts = generate_repetitive_texts(length)
    rows = sorted(
        find_repeated_spans(make_corpus(spark, texts), length, max_bucket).collect()
    )
    assert len(rows) == len(texts)
    for row, text, repeated_offsets in zip(
        rows, texts, find_repeated_byte_offsets(texts, length)
    ):
        data = (text or "").encode()
        assert row.n_bytes == len(data)
        assert {
            offset for start, end in row.spans for offset in range(start, end)
        } == repeated_offsets
        assert len(row.spans) == sum(
            offset - 1 not in repeated_offsets for offset in repeated_offsets
        )
        assert row.kept == bytes(
            byte for offset, byte in enumerate(data) if offset not in repeated_offsets
        )


def test_repeat_must_reach_min_length_within_one_document(spark):
    texts = ["xABCDEy", "zABCDE", "uFGHIv", "wFGHI", "JKLMN", "JKL", "MN"]
    rows = sorted(find_repeated_spans(make_corpus(spark, texts), 5).collect())
    assert [row.kept.decode() for row in rows] == ["xy", "z", *texts[2:]]


def test_reports_shared_passage_over_fifty_words_even_if_too_short_to_remove(
    spark, tmp_path
):
    rng = random.Random(0)
    shared_passage = generate_random_text(rng, 51)
    short_passage = generate_random_text(rng, 50)
    intra_doc_repeat = generate_random_text(rng, 51)
    insertions = [
        shared_passage,
        shared_passage,
        short_passage,
        short_passage,
        f"{intra_doc_repeat} {intra_doc_repeat}",
        "",
    ]
    texts = [
        f"{generate_random_text(rng, 60)} {insertion} {generate_random_text(rng, 60)}"
        for insertion in insertions
    ]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            doc_id,
            len(text.encode()),
            0,
            0,
            sha256(text.encode()).hexdigest(),
            int(shared_passage in text),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(repeated_passages(spark, str(tmp_path)).collect()) == expected


def test_shared_passage_count_matches_word_ngrams_found_in_other_rows(spark):
    texts = generate_repetitive_texts(2)
    doc_ids = [7, 7, None, None, *range(4, len(texts))]
    words_by_doc = [(text or "").encode().split() for text in texts]
    ngrams_by_doc = [
        {tuple(words[start : start + 51]) for start in range(len(words) - 50)}
        for words in words_by_doc
    ]
    doc_frequency = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = [
        (doc_id, sum(doc_frequency[ngram] > 1 for ngram in ngrams))
        for doc_id, ngrams in zip(doc_ids, ngrams_by_doc)
    ]
    rows = find_repeated_spans(
        make_corpus(spark, texts, doc_ids), passage_words=51
    ).collect()
    assert Counter((row.doc_id, row.n_shared_passages) for row in rows) == Counter(
        expected
    )
    assert find_repeated_spans(make_corpus(spark, []), passage_words=51).collect() == []


def test_removal_preserves_columns_valid_utf8_and_rows_with_null_or_duplicate_ids(
    spark,
):
    # The two accented characters share their first UTF-8 byte, so that byte is part of the repeat.
    texts = [
        "1 same words é",
        "2 same words è",
        None,
        "only once",
        "twice the row",
        "twice the row",
        "another one",
    ]
    documents_df = make_corpus(spark, texts, ids=[None, 1, 2, 3, 4, 4, 4])
    cleaned_df = remove_repeats(documents_df, 10)
    assert cleaned_df.columns == documents_df.columns
    rows = cleaned_df.collect()
    expected = [
        (None, "1"),
        (1, "2"),
        (2, None),
        (3, "only once"),
        (4, ""),
        (4, ""),
        (4, "another one"),
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert {row.spans for row in rows} == {"mine"}


@pytest.mark.parametrize("max_bucket", [1_000, 4])
def test_groups_are_maximal_repeats_with_all_occurrences(spark, max_bucket):
    texts = generate_repetitive_texts(1)[:40]
    encoded = [text.encode() for text in texts]
    groups = defaultdict(set)
    repeated_offsets = [set() for _ in texts]
    for row in find_repeat_groups(make_corpus(spark, texts), 100, max_bucket).collect():
        groups[row.group_id, row.length].add((row.doc_id, row.start))
        repeated_offsets[row.doc_id].update(range(row.start, row.start + row.length))
    assert repeated_offsets == find_repeated_byte_offsets(texts, 100)
    for (_, length), occurrences in groups.items():
        (repeat,) = {
            encoded[doc_id][start : start + length] for doc_id, start in occurrences
        }
        assert occurrences == {
            (doc_id, data.index(repeat))
            for doc_id, data in enumerate(encoded)
            if repeat in data
        }
        assert (
            len(
                {
                    encoded[doc_id][:start][-1:] or doc_id
                    for doc_id, start in occurrences
                }
            )
            > 1
        )
        assert (
            len(
                {
                    encoded[doc_id][start + length :][:1] or doc_id
                    for doc_id, start in occurrences
                }
            )
            > 1
        )


def test_empty_input_returns_no_repeats(spark):
    assert find_repeated_spans(make_corpus(spark, [])).collect() == []


def test_chunks_cover_each_window_of_long_text_exactly_once():
    data = generate_random_text(random.Random(0), 30_000).encode()
    anchoring = Anchoring.for_window(400)
    chunks = list(anchoring.cut(data))
    assert [
        offset for start, end, _ in chunks for offset in range(start, end - 399)
    ] == list(range(len(data) - 399))
    shifted_chunks = {
        (start - 7, end - 7, anchor - 7)
        for start, end, anchor in anchoring.cut(b"shifted" + data)
    }
    assert set(chunks[1:]) <= shifted_chunks


@given(
    st.lists(st.text("ab", max_size=5).map(str.encode), min_size=1, max_size=12),
    st.integers(0, 3),
)
def test_lcp_intervals_finds_every_branching_prefix(strings, min_length):
    strings.sort()
    prefixes = {commonprefix(pair) for pair in zip(strings, strings[1:])}
    ranks_by_prefix = {
        prefix: [rank for rank, text in enumerate(strings) if text.startswith(prefix)]
        for prefix in prefixes
    }
    expected = [
        (len(prefix), ranks[0], ranks[-1] + 1)
        for prefix, ranks in ranks_by_prefix.items()
        if len(prefix) >= min_length
    ]
    assert sorted(lcp_intervals(strings, min_length)) == sorted(expected)
