"""Tests for secret scanning accuracy on held-out texts. All keys are synthetic test data."""

import random
import string

import pytest
from pyspark.sql import functions as F

from shopsignal.errors import MissingLabelError
from shopsignal.llm.secret_scan import (
    DICTIONARY,
    SecretClassifier,
    find_candidates,
    build_finding_features,
    scan_secrets,
)
from tests.helpers import get_query_plan
from tests.llm.helpers import EDGE_CASE_TEXTS, make_corpus, generate_random_text

FINDING_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)


def make_docs_with_secret_candidates(spark, seed: int, n_docs: int):
    """Return a corpus with one candidate per document, and the true secrets keyed by document ID."""
    rng = random.Random(seed)
    texts = []
    paths = []
    secrets = {}
    for doc_id in range(n_docs):
        hex_token = "".join(rng.choices("0123456789abcdef", k=rng.choice((32, 40))))
        alnum_token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 44))
        )
        words = rng.sample([word for word in DICTIONARY if len(word) > 4], 4)
        path, template, value, is_secret = rng.choice(
            [
                ("app/.env", 'token = "{}"', hex_token, True),
                (None, "api_key: {}", alnum_token, True),
                ("notes.txt", "use {} there", f"ghp_{alnum_token}", True),
                ("tests/data.py", 'token = "{}"', hex_token, False),
                ("notes.txt", "commit {}", hex_token, False),
                ("app/.env", 'token = "{}"', "_".join(words).upper(), False),
                (None, "new {}()", "".join(map(str.title, words)), False),
            ]
        )
        texts.append(
            f"{generate_random_text(rng, 9)} {template.format(value)} {generate_random_text(rng, 9)}"
        )
        paths.append(path)
        secrets |= {doc_id: value} if is_secret else {}
    return make_corpus(spark, texts, source=paths), secrets


@pytest.fixture(scope="module")
def classifier(spark) -> SecretClassifier:
    documents_df, secrets = make_docs_with_secret_candidates(spark, 0, 900)
    findings_df = find_candidates(documents_df).withColumn(
        "is_secret", F.col("doc_id").isin(list(secrets))
    )
    return SecretClassifier.fit(findings_df, max_rows=800)


def test_classifies_held_out_candidates_accurately_without_python_udfs(
    spark, classifier
):
    documents_df, secrets = make_docs_with_secret_candidates(spark, 1, 600)
    result_df = scan_secrets(documents_df, classifier)
    detected = {(row.doc_id, row.candidate) for row in result_df.collect()}
    assert len(detected ^ set(secrets.items())) <= 0.02 * len(secrets)
    assert not any(
        keyword in get_query_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_candidates_include_offsets_and_context(spark):
    text = "🙂 pwd='not-a-real-one' then AAAAAAAAAAAAAAAAAAAAAA== see https://example.org/a x=short key:12345678"
    rows = sorted(
        find_candidates(
            make_corpus(spark, [text, text], ids=[7, 7], source=["a", "a"])
        ).collect()
    )
    assert [row.candidate for row in rows] == [
        "not-a-real-one",
        "A" * 22 + "==",
        "12345678",
    ]
    assert all(text[row.start : row.end] == row.candidate for row in rows)
    assert (rows[0].before, rows[0].after, rows[2].after) == ("🙂 pwd='", "' then ", "")


def test_value_context_includes_variable_name_that_is_also_a_candidate(spark):
    text = 'export STORAGE_SECRET_ACCESS_KEY="made-up-value"'
    rows = sorted(find_candidates(make_corpus(spark, [text], source=["a"])).collect())
    assert [row.before for row in rows] == [
        "export ",
        'export STORAGE_SECRET_ACCESS_KEY="',
    ]


def test_computes_features_for_single_finding(spark):
    finding_df = spark.createDataFrame(
        [("docs/a.md", 'md5 of token = "', "yourKEY12z", None, None)], FINDING_SCHEMA
    )
    features = build_finding_features()
    assert finding_df.select(*features.values()).first() == pytest.approx(
        (10, 0.3, 0, 0.2, 0.7, 0, 1, 0, 1, 1, 1, 1)
    )


def test_handles_edge_case_rows_and_empty_input(spark, classifier):
    texts = [*EDGE_CASE_TEXTS, 'token = "0f3a9c1d7b2e4f6a8c0d1e3f5a7b9c2d" ' * 3_000]
    documents_df = make_corpus(
        spark, texts, ids=[None] * len(texts), source=[None] * len(texts)
    )
    assert scan_secrets(documents_df, classifier).count() == 3_000
    assert scan_secrets(make_corpus(spark, [], source=[]), classifier).collect() == []


def test_fit_requires_both_classes(spark):
    findings_df = spark.createDataFrame(
        [(None, None, None, None, True), ("a", "b", "c", "d", None)], FINDING_SCHEMA
    )
    with pytest.raises(MissingLabelError):
        SecretClassifier.fit(findings_df)
