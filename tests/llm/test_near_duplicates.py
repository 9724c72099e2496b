"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shopsignal.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from shopsignal.llm.prefix_index import choose_matches
from shopsignal.llm.shared_tokens import count_shared_tokens
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    find_component_roots,
    generate_random_text,
)


def brute_force_clusters(
    texts: list, threshold_percent: int, shingle_words: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_words])
                for i in range(max(1, len(words) - shingle_words + 1))
            }
            - {()}
        )
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    roots = find_component_roots(list(range(len(shingle_sets))), edges)
    return [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("block_tokens", [100_000, 500])
def test_clusters_match_brute_force_for_groups_chains_and_near_misses(
    spark, block_tokens
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "X",
        "Two Words",
        "two\twords ",
        "two words more",
        "É",
        "é",
    ]
    for _ in range(6):
        original = generate_random_text(rng, rng.randint(60, 200))
        texts += [
            replace_random_words(rng, original, rng.randint(0, 6)) for _ in range(20)
        ]
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 2))
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, texts), block_tokens=block_tokens
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts, 75, 5)


@pytest.mark.parametrize(("percent", "max_matches"), [(75, 64), (60, 1), (100, 3)])
def test_clusters_match_brute_force_for_dense_sets_with_ties(
    spark, percent, max_matches
):
    rng = random.Random(percent)
    words = generate_random_text(rng, 24).split()
    texts = [" ".join(rng.sample(words, rng.randint(1, 14))) for _ in range(400)]
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, texts),
        percent / 100,
        shingle_words=1,
        max_matches=max_matches,
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts, percent, 1)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = [
        "a b c d e f g h",
        "a b c d e f g",
        "other",
        "other",
        "unnamed",
        None,
        "a b c d e f",
    ]
    documents = make_corpus(spark, texts, ids=[5, 3, 7, 7, None, 8, 9]).select(
        "size", "text", "doc_id"
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted((row.doc_id, row.size) for row in deduplicated_df.collect()) == [
        (doc_id, "mine") for doc_id in (3, 7, 8, 9)
    ]


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).collect() == []


def test_prefix_is_extended_only_while_estimated_cost_decreases():
    threshold = Fraction(3, 4)
    assert choose_matches(np.full(100, 10), 100, threshold, 8) == 8
    assert choose_matches(np.array([10] * 29 + [10**6] * 71), 100, threshold, 8) == 4
    assert choose_matches(np.full(10, 10), 100, threshold, 8) == 1


def test_counts_shared_tokens_within_and_across_batches(spark):
    rng = random.Random(1)
    token_sets = [
        [-5, *rng.sample(range(3_000), rng.randint(0, 20))][doc_id % 2 :]
        for doc_id in range(200)
    ]
    token_counts = Counter(token for tokens in token_sets for token in tokens)
    expected = {
        doc_id: sum(token_counts[token] > 1 for token in tokens)
        for doc_id, tokens in enumerate(token_sets)
    }
    df = spark.createDataFrame(
        list(enumerate(token_sets)), "doc_id bigint, tokens array<bigint>"
    )
    assert dict(count_shared_tokens(df, 10).collect()) == {
        doc_id: count for doc_id, count in expected.items() if count
    }
