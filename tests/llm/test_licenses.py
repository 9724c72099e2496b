"""Tests for patience alignment against brute force, and for license scanning on synthetic texts."""

import random
import textwrap
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopsignal.llm.license_templates import TEMPLATES
from shopsignal.llm.licenses import LicenseScanner, scan_licenses
from shopsignal.llm.patience import align, longest_increasing_subsequence
from shopsignal.llm.queries import document_licenses
from tests.helpers import get_dataset_path, get_query_plan, stored_table
from tests.llm.helpers import EDGE_CASE_TEXTS, make_corpus, generate_random_text

SCANNER = LicenseScanner()
WORD_LISTS = st.lists(st.sampled_from("abcdef"), max_size=14)


def get_license_text(name: str) -> str:
    return next(template.text for template in TEMPLATES if template.name == name)


@given(st.lists(st.integers(0, 20), unique=True, max_size=9))
def test_longest_increasing_subsequence_matches_brute_force(values):
    pairs = list(enumerate(values))
    subsequences = (
        list(candidate)
        for size in range(len(pairs) + 1)
        for candidate in combinations(pairs, size)
    )
    increasing = [
        candidate
        for candidate in subsequences
        if all(prev[1] < curr[1] for prev, curr in pairwise(candidate))
    ]
    assert longest_increasing_subsequence(pairs) in increasing and len(
        longest_increasing_subsequence(pairs)
    ) == len(increasing[-1])


@given(WORD_LISTS, WORD_LISTS)
def test_alignment_is_common_subsequence(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )
    assert len(align(left, left)) == len(left)


def test_aligns_repeated_words_within_gaps():
    assert align("x the y cat z the q".split(), "the cat the".split()) == [
        (1, 0),
        (3, 1),
        (5, 2),
    ]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.name)
def test_uniquely_identifies_each_template_in_code_comment(template):
    rng = random.Random(0)
    comment = "\n".join(
        textwrap.wrap(template.text, 40, initial_indent=" * ", subsequent_indent=" * ")
    )
    text = f"İ {generate_random_text(rng, 300)}\n{comment}\n{generate_random_text(rng, 300)}"
    (finding,) = SCANNER.scan(text)
    assert finding.license == template.name and finding.coverage > 0.95
    assert text[finding.start : finding.end] == comment.strip(" *.")


def test_edited_license_has_lower_coverage_and_each_copy_is_detected():
    edited = (
        TEMPLATES[0]
        .text.replace("free of charge", "for a small sum")
        .replace("merge, publish, ", "")
    )
    findings = SCANNER.scan(
        f"{edited} {TEMPLATES[0].text} All Rights Reserved! Apache Licence v2.0"
    )
    assert [finding.license for finding in findings] == [
        "MIT",
        "MIT",
        "All-Rights-Reserved",
        "Apache-2.0",
    ]
    assert (
        findings[0].matched_words == findings[1].matched_words - 5
        and findings[1].coverage == 1
    )


@pytest.mark.parametrize(
    ("line", "name"),
    [
        ("// SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
        ("/* SPDX-License-Identifier: LGPL-2.1-only */", "LGPL-2.1"),
        ("# spdx-license-identifier: cc-by-nc-sa-4.0", "CC-BY-NC-SA-4.0"),
        ('Released under the BSD 3-Clause "New" License.', "BSD-3-Clause"),
    ],
)
def test_detects_spdx_tags_and_short_names(line, name):
    assert [
        finding.license for finding in SCANNER.scan(f"{line}\nint main() {{}}")
    ] == [name]


@pytest.mark.parametrize("spelling", ["sub license", "sub-license", "sublicence"])
def test_detects_untitled_license_with_spelling_variants(spelling):
    (finding,) = SCANNER.scan(get_license_text("MIT").replace("sublicense", spelling))
    assert finding.license == "MIT" and finding.coverage > 0.98


@pytest.mark.parametrize("name", ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"])
def test_detects_license_with_any_single_word_replaced(name):
    words = get_license_text(name).split()
    for i in range(len(words)):
        # This edit to the license text is synthetic.
        edited = " ".join([*words[:i], "xyz", *words[i + 1 :]])
        assert [finding.license for finding in SCANNER.scan(edited)] == [name]


def test_bsd_2_clause_with_trailing_common_words_does_not_match_bsd_3_clause():
    # The trailing sentence is synthetic.
    text = f"{get_license_text('BSD-2-Clause')} The name of the copyright holder and the names of its contributors follow."
    assert [finding.license for finding in SCANNER.scan(text)] == ["BSD-2-Clause"]


def test_keywords_alone_do_not_match_license():
    assert (
        SCANNER.scan(
            "Er kam mit der Bahn. A gnu needs no license in 3 parks; rights to all seats reserved."
        )
        == []
    )


def test_returns_one_row_per_input_row(spark):
    texts = [*EDGE_CASE_TEXTS, *["All rights reserved. " * 500] * 2]
    rows = scan_licenses(
        make_corpus(spark, texts, ids=[None] * len(EDGE_CASE_TEXTS) + [1, 1])
    ).collect()
    assert sorted(len(row.findings) for row in rows) == [0] * len(EDGE_CASE_TEXTS) + [
        500,
        500,
    ]
    assert scan_licenses(make_corpus(spark, [])).collect() == []


def test_query_detects_license_notices_without_shuffle(spark):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    data_dir = get_dataset_path("sf0.01")
    result = document_licenses(spark, data_dir)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for document in stored_table(data_dir, "documents").to_pylist():
        text, row = document["text"], rows_by_id[document["doc_id"]]
        if names := [name for name, notice in notices.items() if notice in text]:
            assert (row.licenses, row.coverage) == (",".join(names), 1)
        elif "icense" not in text:
            assert (row.license, row.n_findings) == (None, 0)
    assert "Exchange" not in get_query_plan(result)
