"""Tests for PII detection, checked against a regex reference. All names, numbers and passwords are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopsignal.llm.personal_data import find_personal_data, redact_personal_data
from shopsignal.llm.personal_spans import BASE_KINDS, SpanFinder
from shopsignal.llm.queries import personal_data_spans
from tests.helpers import get_dataset_path, get_query_plan, stored_table
from tests.llm.helpers import EDGE_CASE_TEXTS, make_corpus

FINDER = SpanFinder()


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> str:
        return re.sub("[^0-9]", "", candidate)

    def passes_luhn_check(candidate: str) -> bool:
        products = (
            int(digit) * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        )
        return sum(map(int, "".join(map(str, products)))) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and passes_luhn_check(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+- (aé🙂٣07",
                "b.c",
                "1.2",
                ".255",
                "256",
                "4111 1111",
                "+1 555",
                "00000",
            ]
        )
    )
)
def test_base_spans_match_regex_reference(fragments):
    text = "".join(fragments * 2)
    assert [
        span for span in FINDER.find(text) if span.kind in BASE_KINDS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        (
            "to a.b@example.com, 192.0.2.1 or +1 (202) 555-0100.",
            "to <EMAIL>, <IP> or <PHONE>.",
        ),
        (
            "pay 4111-1111-1111-1111 not 4111-1111-1111-1112",
            "pay <CARD> not 4111-1111-1111-1112",
        ),
        ("ask señor.7@example.com", "ask <INTERNATIONAL_EMAIL>"),
        (
            "ask ann [at] example [dot] org or mailto:bo%40example.org",
            "ask <MASKED_EMAIL> or mailto:<MASKED_EMAIL>",
        ),
        ("ftp://ann:made-up@localhost/x", "ftp://<LOGIN>@localhost/x"),
        ("from 2001:db8::8a2e:7334: hello", "from <IPV6>: hello"),
        (
            "Phone: (202) 555-0100, tel:2025550100",
            "Phone: <LOCAL_PHONE>, tel:<LOCAL_PHONE>",
        ),
        (
            "GB82 WEST 1234 5698 7654 32 or BE68 5390 0754 7034 BIC",
            "<IBAN> or <IBAN> BIC",
        ),
        (
            "Account no. 0012345678; SSN 000-12-3456",
            "Account no. <ACCOUNT>; SSN <IDENTITY>",
        ),
        ("at 12B North Example Street, then", "at <ADDRESS>, then"),
    ],
)
def test_redacts_full_span_of_each_pii_kind(text, redacted):
    assert FINDER.redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "hotel 20255501, account of 1984, Wall Street, 12 Main Streets",
        "std::vector at 12:30:45 in https://example.org:8080/a, me@localhost, 1.2.3 and 300.1.1.1",
        "GB83 WEST 1234 5698 7654 33",
        "9" * 200_000,
        "@" * 50_000,
        "a:" * 50_000,
        "1." * 3 + "9" * 9_000,
    ],
    ids=range(7),
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert FINDER.find(text) == []


def test_preserves_rows_and_columns_for_edge_case_input(spark):
    texts = [*EDGE_CASE_TEXTS, "a@example.com", "a@example.com"]
    documents_df = make_corpus(spark, texts, ids=[None] * len(EDGE_CASE_TEXTS) + [1, 1])
    assert sorted(
        len(row.spans) for row in find_personal_data(documents_df).collect()
    ) == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    redacted_df = redact_personal_data(documents_df)
    assert redacted_df.columns == documents_df.columns
    assert {row.text for row in redacted_df.collect()} == {*EDGE_CASE_TEXTS, "<EMAIL>"}
    assert (
        find_personal_data(make_corpus(spark, [])).collect()
        == redact_personal_data(make_corpus(spark, [])).collect()
        == []
    )


def test_query_counts_and_hashes_base_spans_without_shuffle(spark):
    data_dir = get_dataset_path("sf0.01")
    result_df = personal_data_spans(spark, data_dir)
    rows_by_doc_id = {row.doc_id: row for row in result_df.collect()}
    for document in stored_table(data_dir, "documents").to_pylist():
        spans, row = (
            find_reference_spans(document["text"]),
            rows_by_doc_id[document["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            serialized_spans
        ) == bool(row.spans)
    assert "Exchange" not in get_query_plan(result_df)
