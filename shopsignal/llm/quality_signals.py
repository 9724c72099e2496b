"""Compute the text statistics used by the quality rules, in a single pass with no shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shopsignal.llm.texts import Words, map_batches, slice_batches, text_column

REPEAT_WINDOW = 8

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_capital_words",
    "n_letterless_words",
    "n_echo_words",
)

_SYMBOLS = "[#*$%&|<>]"


def with_signals(df: DataFrame) -> DataFrame:
    """Replace `text` with the `SIGNALS` columns, which are all 0 for null or blank text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Lines are split on line
    feeds, ignoring blank ones. `n_dup_lines` counts duplicates of an earlier line, `n_repeat_words` counts
    words covered by a repeated 8-gram, and `n_echo_words` counts words equal to the previous word.
    """
    passthrough = df.drop("text")
    schema = pa.schema(
        [
            *to_arrow_schema(passthrough.schema),
            *((name, pa.int64()) for name in SIGNALS),
        ]
    )

    def add_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            signals = _compute_signals(batch["text"])
            yield pa.record_batch(
                [*batch.columns[:-1], *(signals[name] for name in SIGNALS)], schema
            )

    return map_batches(
        df.select(*passthrough.columns, text_column()), add_signals, schema
    )


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray | list[int]]:
    words = Words.split(texts)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    codes_by_text = np.split(words.codes, words.offsets[1:-1])
    return {
        "n_words": words.counts().astype(np.int64),
        "word_chars": words.totals(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.totals(pc.count_substring_regex(words.vocabulary, _SYMBOLS)),
        "n_repeat_words": [
            _count_words_in_repeats(hashes)
            for hashes in words.window_hashes(REPEAT_WINDOW)
        ],
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_capital_words": words.totals(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": words.totals(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
        "n_echo_words": [
            np.count_nonzero(codes[1:] == codes[:-1]) for codes in codes_by_text
        ],
    }


def _count_words_in_repeats(ngram_hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not duplicate_hashes.size:
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())
