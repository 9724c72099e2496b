"""Shared helpers for tokenization operators: locating vocabulary files and caching token ids per word."""

import os
from collections.abc import Callable
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shopsignal.errors import MissingSourceError
from shopsignal.llm.texts import Words, to_list_array

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 128
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
_PROBE_TEXT = (
    f" Two  WORDS,\tthen\r\nÉcole's 12\x0b3 -\x0c- Café{_TRAILING_PUNCTUATION} end.\n\n"
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory` (default: TOKENIZER_DIR). The file is only needed on the driver."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingSourceError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class WordCache:
    """A per-task cache of token ids by word, cleared once it exceeds `capacity` words."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity: int = 1_000_000,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._clear()

    def encode(self, texts: Words) -> pa.ListArray:
        """Return the concatenated token ids of each text's words."""
        if len(self._words) > self._capacity:
            self._clear()
        # Look up cached words in the batch vocabulary, so the hash table is built on the smaller side.
        codes = pc.index_in(self._words, texts.vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(texts.vocabulary), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        if (cache_misses := np.flatnonzero(cache_indices < 0)).size:
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = texts.vocabulary.take(cache_misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        ids_by_word = self._ids.take(cache_indices).take(texts.codes)
        return to_list_array(
            ids_by_word.flatten(), ids_by_word.offsets.to_numpy()[texts.offsets]
        )

    def _clear(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], TOKEN_IDS_TYPE)


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Build a per-task function that encodes texts as token ids, without adding special tokens.

    If the tokenizer has an end-of-word suffix and ignores case and whitespace, token ids are cached per word,
    which gives the same result several times faster. Otherwise, texts are encoded in full.
    """
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.no_padding()
    tokenizer.no_truncation()
    encode_full = partial(_encode_texts, tokenizer)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix or not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return encode_full

    word_ends = np.array(
        [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
    )
    stem_cache = WordCache(partial(_encode_stems, tokenizer, word_ends))
    word_cache = WordCache(
        lambda new_words: stem_cache.encode(
            Words.split(_split_trailing_punctuation(new_words))
        )
    )

    def encode_cached(texts: pa.Array) -> pa.ListArray:
        return word_cache.encode(Words.split(texts))

    return (
        encode_cached
        if encode_cached(pa.array([_PROBE_TEXT]))
        == encode_full(pa.array([_PROBE_TEXT]))
        else encode_full
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    batches = (
        texts[start : start + _TEXTS_PER_CALL].to_pylist()
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    )
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    chunks = [
        pa.array([encoding.ids for encoding in encode(batch)], TOKEN_IDS_TYPE)
        for batch in batches
    ]
    return pa.chunked_array(chunks, TOKEN_IDS_TYPE).combine_chunks()


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and separate trailing punctuation, so that `Word,` becomes `word ,`.

    Only applies to words of Latin-1 letters with optional trailing punctuation. Some other letters, such as
    `İ`, end in a combining mark after normalization, which is tokenized with the punctuation.
    """
    spaced = pc.replace_substring_regex(
        pc.ascii_lower(words), f"[{_TRAILING_PUNCTUATION}]+$", r" \0"
    )
    return pc.if_else(
        pc.match_substring_regex(
            words, f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_TRAILING_PUNCTUATION}]*$"
        ),
        spaced,
        words,
    )


def _encode_stems(
    tokenizer: Tokenizer, word_ends: np.ndarray, stems: pa.Array
) -> pa.ListArray:
    """Encode each stem with the fastest method for its category: arbitrary text, alphabetic, or lowercase a-z."""
    is_alpha = pc.utf8_is_alpha(stems).to_numpy(zero_copy_only=False)
    is_ascii_lower = pc.and_(
        pc.ascii_is_alpha(stems), pc.ascii_is_lower(stems)
    ).to_numpy(zero_copy_only=False)
    categories = is_alpha.astype(np.int8) + is_ascii_lower
    encoded = [
        _encode_texts(tokenizer, stems.filter(categories == 0)),
        _encode_concatenated(tokenizer, word_ends, stems.filter(categories == 1)),
        _encode_by_model(tokenizer, stems.filter(categories == 2)),
    ]
    return pa.concat_arrays(encoded).take(
        np.argsort(np.argsort(categories, kind="stable"))
    )


def _encode_concatenated(
    tokenizer: Tokenizer, word_ends: np.ndarray, stems: pa.Array
) -> pa.ListArray:
    """Encode stems in space-joined batches, then split the ids at end-of-word tokens."""
    texts = pc.binary_join(
        to_list_array(stems, np.r_[0 : len(stems) : _WORDS_PER_TEXT, len(stems)]), " "
    )
    ids = _encode_texts(tokenizer, texts).flatten()
    ends = np.flatnonzero(np.isin(ids.to_numpy(), word_ends)) + 1
    return (
        to_list_array(ids, np.append(0, ends))
        if len(ends) == len(stems)
        else _encode_texts(tokenizer, stems)
    )


def _encode_by_model(tokenizer: Tokenizer, stems: pa.Array) -> pa.ListArray:
    """Encode stems directly with the tokenizer's model.

    Skips normalization and pre-tokenization, which are no-ops for these stems but would dominate the runtime.
    """
    ids, offsets, get_id = [], [0], attrgetter("id")
    for tokens in map(tokenizer.model.tokenize, stems.to_numpy(zero_copy_only=False)):
        ids += map(get_id, tokens)
        offsets.append(len(ids))
    return to_list_array(np.array(ids, np.int32), np.array(offsets))
