"""Detect license text in documents using patience diff alignment, in a single pass without a shuffle."""

import re
from collections import defaultdict
from collections.abc import Container, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from shopsignal.llm.license_templates import TEMPLATES, Template
from shopsignal.llm.patience import align
from shopsignal.llm.texts import select_id_and_text, flat_map_rows

MIN_COVERAGE = 0.75

# A version number such as 2.0 is a single token, even directly after a `v`.
_WORD = re.compile(r"[vV](?=\d)|\d+(?:\.\d+)*|[^\W_]+")
_CANONICAL_WORDS = {"licence": "license", "licenced": "licensed", "v": "version"}


class Finding(NamedTuple):
    """A license match spanning code points `start` to `end`. `coverage` is the fraction of template words aligned."""

    license: str
    coverage: float
    matched_words: int
    start: int
    end: int


_FINDING_TYPE = pa.struct(
    zip(
        Finding._fields, (pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int32())
    )
)
_FINDINGS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id` and its `findings` in text order. Null or empty text has no findings.

    Matching ignores case, punctuation, comment markers and line breaks. Among overlapping findings, the one with
    the most aligned words is kept; ties are broken by highest coverage, then license name, then shortest span.
    """
    if not templates or not 0 < min_coverage <= 1:
        raise ValueError("a scan needs a template, and a coverage in (0, 1]")
    scanner = LicenseScanner(templates, min_coverage)
    return flat_map_rows(
        select_id_and_text(documents),
        lambda doc_id, text: [(doc_id, scanner.scan(text))],
        _FINDINGS_SCHEMA,
    )


class _Wording(NamedTuple):
    """A tokenized template. A match must align at least `needed` words, including one at a position in `seeds`."""

    name: str
    words: list[str]
    keywords: list[str]
    any_of: list[str]
    needed: int
    seeds: list[int]

    @classmethod
    def of(cls, template: Template, min_coverage: float) -> "_Wording":
        """Tokenize a template. Without keywords, seed on the k + 1 longest words, where a match may omit k words."""
        words = _words(template.text)
        keywords = _words(template.keywords)
        min_matched_words = next(
            count
            for count in range(1, len(words) + 1)
            if count / len(words) >= min_coverage
        )
        positions_by_length = sorted(
            range(len(words)), key=lambda pos: -len(words[pos])
        )
        seeds = (
            [words.index(keywords[0])]
            if keywords
            else positions_by_length[: len(words) - min_matched_words + 1]
        )
        return cls(
            template.name,
            words,
            keywords,
            _words(template.any_of),
            min_matched_words,
            seeds,
        )

    def is_told_by(self, candidate_words: Container[str]) -> bool:
        satisfies_any_of = not self.any_of or any(
            word in candidate_words for word in self.any_of
        )
        return satisfies_any_of and all(
            word in candidate_words for word in self.keywords
        )

    def may_match(self, candidate_words: Container[str]) -> bool:
        """Return whether the words meet the keyword and coverage requirements, ignoring word order."""
        return (
            self.is_told_by(candidate_words)
            and sum(word in candidate_words for word in self.words) >= self.needed
        )


class LicenseScanner:
    """Seed-and-extend matcher that aligns each template with the text around every occurrence of its seed words."""

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ):
        self._wordings = [_Wording.of(template, min_coverage) for template in templates]
        self._seeds = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for wording in self._wordings:
            for seed_pos in wording.seeds:
                for spelling in _spelling_variants(wording.words[seed_pos]):
                    self._seeds.add_word(spelling)
        self._seeds.make_automaton()

    def scan(self, text: str) -> list[Finding]:
        selected, covered_mask = [], bytearray(len(text))
        for finding in sorted(self._matches(text), key=_finding_sort_key):
            if not any(covered_mask[finding.start : finding.end]):
                covered_mask[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                selected.append(finding)
        return sorted(selected, key=lambda finding: finding.start)

    def _has_seed(self, text: str) -> bool:
        """Return whether the text contains a seed word. This cheap prefilter avoids tokenizing most texts."""
        padded_text = f" {text.lower()} "
        hits = self._seeds.iter(padded_text)
        return any(
            not (
                padded_text[end_pos - length].isalpha()
                or padded_text[end_pos + 1].isalpha()
            )
            for end_pos, length in hits
        )

    def _matches(self, text: str) -> Iterator[Finding]:
        if not self._has_seed(text):
            return
        tokens = list(_WORD.finditer(text))
        words = [_normalize_word(token[0]) for token in tokens]
        word_positions = defaultdict(list)
        for pos, word in enumerate(words):
            word_positions[word].append(pos)
        for wording in self._wordings:
            if wording.may_match(word_positions):
                for alignment in _find_alignments(words, word_positions, wording):
                    start = tokens[alignment[0][0]].start()
                    end = tokens[alignment[-1][0]].end()
                    yield Finding(
                        wording.name,
                        len(alignment) / len(wording.words),
                        len(alignment),
                        start,
                        end,
                    )


def _finding_sort_key(found: Finding) -> tuple:
    return (
        -found.matched_words,
        -found.coverage,
        found.license,
        found.end - found.start,
        found.start,
    )


def _find_alignments(
    words: list[str], word_positions: dict[str, list[int]], wording: _Wording
) -> Iterator[list[tuple[int, int]]]:
    """Yield alignments that meet the match criteria, skipping seed occurrences aligned by an earlier match."""
    aligned_pairs = set()
    for template_pos in wording.seeds:
        for text_pos in word_positions.get(wording.words[template_pos], ()):
            if (text_pos, template_pos) not in aligned_pairs:
                alignment = _align_around_seed(words, text_pos, wording, template_pos)
                if len(alignment) >= wording.needed and wording.is_told_by(
                    {wording.words[pos] for _, pos in alignment}
                ):
                    aligned_pairs.update(alignment)
                    yield alignment


def _align_around_seed(
    words: list[str], text_pos: int, wording: _Wording, template_pos: int
) -> list[tuple[int, int]]:
    """Align the words on each side of the seed at (`text_pos`, `template_pos`), padding the window to allow edits."""
    template_words = wording.words
    padding = 2 + len(template_words) // 4
    start = max(0, text_pos - template_pos - padding)
    end = text_pos - template_pos + len(template_words) + padding
    if not wording.may_match(set(words[start:end])):
        return []
    left_pairs = align(words[start:text_pos], template_words[:template_pos])
    right_pairs = align(words[text_pos + 1 : end], template_words[template_pos + 1 :])
    return [
        *(
            (start + text_offset, template_offset)
            for text_offset, template_offset in left_pairs
        ),
        (text_pos, template_pos),
        *(
            (text_pos + 1 + text_offset, template_pos + 1 + template_offset)
            for text_offset, template_offset in right_pairs
        ),
    ]


def _words(text: str) -> list[str]:
    return [_normalize_word(word) for word in _WORD.findall(text)]


def _spelling_variants(word: str) -> list[str]:
    return [
        word,
        *(
            spelling
            for spelling, canonical in _CANONICAL_WORDS.items()
            if canonical == word
        ),
    ]


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _CANONICAL_WORDS.get(word, word)
