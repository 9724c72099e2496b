"""Test quality signals against reference counts, and the false rejection bound against exact sums and held-out labels."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsignal.llm.quality_rules import (
    LEVELS,
    POOLED_STRATUM,
    binomial_tail,
    choose_level,
    drop_low_quality,
    evaluate_quality,
    calibrate_quality_cutoffs,
)
from shopsignal.llm.queries import document_quality, read_table
from tests.helpers import get_dataset_path, stored_table
from tests.llm.helpers import EDGE_CASE_TEXTS, make_corpus, generate_random_text

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_computes_edge_case_signals_and_applies_only_base_rules_without_labels(spark):
    rng = random.Random(0)
    repeated_phrase = generate_random_text(rng, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\xa0b\x1cc \x0bd\n\n \n \nx\nx\r\nx\n\x85\n\x85 #$|",
        *(
            " ".join(rng.choices("ab", k=length))
            for length in (7, 8, 9, 19, 20, 40, 80)
        ),
        *(
            f"{repeated_phrase} {generate_random_text(rng, gap_length)} {repeated_phrase}"
            for gap_length in (41, 42)
        ),
        " | ".join(generate_random_text(rng, 50).split()),
    ]
    rows = sorted(
        evaluate_quality(
            make_corpus(spark, texts, lang=[None] * len(texts)),
            make_labels_df(spark, []),
        ).collect()
    )
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in rows] == list(
        map(counted, texts)
    )
    assert all(row.level == 0 and row.kept != row.base_failed for row in rows)


@pytest.mark.parametrize(
    ("failures", "trials"),
    [(0, 0), (0, 59), (3, 10), (10, 10), (80, 2_000), (130, 2_000)],
)
def test_binomial_tail_matches_exact_sum(failures, trials):
    numerator = sum(
        math.comb(trials, count) * 19 ** (trials - count)
        for count in range(failures + 1)
    )
    assert binomial_tail(failures, trials, 0.05) == pytest.approx(
        float(Fraction(numerator, 20**trials)), rel=1e-9
    )


def test_chosen_level_meets_false_rejection_bound_at_requested_confidence():
    # Each level rejects another 0.3% of the good documents, and enough bad ones that a stricter level is always preferred.
    rng = np.random.default_rng(0)
    probabilities = [0, *[0.003] * LEVELS, 1 - 0.003 * LEVELS]
    bad_rejected_counts = 1_000 * np.arange(LEVELS + 2)
    levels = np.array(
        [
            choose_level(
                rng.multinomial(500, probabilities).cumsum(),
                bad_rejected_counts,
                0.05,
                0.1,
            )
            for _ in range(1_000)
        ]
    )
    assert np.mean(0.003 * levels > 0.05) <= 0.1 and levels.mean() > 8


def test_calibrates_cutoffs_per_stratum_and_pools_small_strata(spark):
    rng = random.Random(1)

    def generate_text_with_symbols(n_symbols: int) -> str:
        return " ".join(
            word + "*" * (i < n_symbols)
            for i, word in enumerate(generate_random_text(rng, 50).split())
        )

    # Twenty symbols are normal in code but indicate low quality in other strata.
    doc_specs = [
        ("code", 20, 1, 150),
        ("code", 40, 0, 20),
        ("en", 0, 1, 150),
        ("en", 20, 0, 20),
    ]
    doc_specs += [
        ("fr", 0, 1, 60),
        (None, 0, 1, 60),
        ("fr", 20, 0, 5),
        ("new", 20, None, 3),
    ]
    rows = [
        (lang, generate_text_with_symbols(n_symbols), quality)
        for lang, n_symbols, quality, n_docs in doc_specs
        for _ in range(n_docs)
    ]
    langs, texts, qualities = map(list, zip(*rows))
    documents_df = make_corpus(spark, texts, lang=langs)
    labels_df = make_labels_df(spark, [*enumerate(qualities), (0, 0), (None, 1)])

    cutoffs = {
        row.stratum: row
        for row in calibrate_quality_cutoffs(documents_df, labels_df).collect()
    }
    assert {stratum: row.n_good for stratum, row in cutoffs.items()} == {
        '["code"]': 150,
        '["en"]': 150,
        POOLED_STRATUM: 120,
    }
    assert (
        cutoffs['["en"]'].symbols_per_word < 0.4 <= cutoffs['["code"]'].symbols_per_word
    )
    assert all(row.p_value <= 0.05 / 3 for row in cutoffs.values())

    filtered_df = drop_low_quality(
        documents_df.unionByName(
            make_corpus(spark, [texts[0], "x"], [None, 0], lang=["code"] * 2)
        ),
        labels_df,
    )
    assert filtered_df.columns == documents_df.columns
    good_doc_ids = [doc_id for doc_id, quality in enumerate(qualities) if quality]
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [None, *good_doc_ids]
    )


def test_keeps_good_and_rejects_bad_held_out_documents(spark):
    documents_df, labels_df = (
        read_table(spark, get_dataset_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.xxhash64("doc_id") > 0
    result_df = evaluate_quality(documents_df, labels_df.filter(~is_held_out)).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    pass_rates = dict(
        result_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            make_corpus(spark, [], lang=[]), make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )


def test_query_base_signals_match_reference(spark):
    data_dir = get_dataset_path("sf0.001")
    expected = [
        (row["doc_id"], *counted(row["text"]))
        for row in stored_table(data_dir, "documents").to_pylist()
    ]
    assert sorted(
        document_quality(spark, data_dir).select("doc_id", *BASE_COLUMNS).collect()
    ) == sorted(expected)
