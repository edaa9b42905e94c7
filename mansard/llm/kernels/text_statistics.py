"""Language-independent document statistics, computed in a single pass over the characters."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from mansard.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    CHUNK_ROWS,
    to_struct_array,
    distinct,
    concat_ranges,
    find_true_spans,
)
from mansard.llm.kernels.characters import (
    LINE_BREAK,
    SENTENCE_TERMINATORS,
    CodePointBatch,
    SpanHasher,
)

STATISTIC_NAMES = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "letter_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "end_marks_per_word",
    "pauses_per_word",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_line_share",
    "finished_line_share",
)

_SPACE, _LOWER, _UPPER, _DIGIT, _END_MARK, _PAUSE, _SYMBOL = _KINDS = range(7)
_PAUSE_PUNCTUATION = ",;:'\"()-’“”«»、，"
# Count distinct words per fixed-size segment, because the whole-text type-token ratio falls as texts get longer.
_WORDS_PER_SEGMENT = 200
_TEXT_INDEX_BITS = CHUNK_ROWS.bit_length()


def text_statistics(texts: pa.Array) -> pa.Array:
    """Compute ``STATISTIC_NAMES`` for each text. Words are split on whitespace; a zero denominator gives 0."""
    characters = CodePointBatch(texts)
    char_classes = characters.map(_classify_character, np.uint8)
    hasher = SpanHasher(characters.codes)
    class_counts = [
        np.add.reduceat(
            char_classes == char_class, characters.bounds[:-1], dtype=np.int32
        )
        for char_class in _KINDS
    ]
    n_non_whitespace = np.diff(characters.bounds) - class_counts[_SPACE]
    n_letters = class_counts[_LOWER] + class_counts[_UPPER]

    def sum_per_text(
        text_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, values, minlength=len(texts))

    word_starts, word_ends = find_true_spans(char_classes != _SPACE)
    word_text_ids = characters.owners(word_starts)
    word_hashes = hasher(word_starts, word_ends)
    n_words = sum_per_text(word_text_ids)
    top_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(top_frequency, *_count_hashes_per_text(word_text_ids, word_hashes))
    segment_ids = concat_ranges(0, n_words).astype(np.uint64) // _WORDS_PER_SEGMENT
    distinct_word_text_ids, _ = _count_hashes_per_text(
        word_text_ids, word_hashes + segment_ids * GOLDEN_RATIO_64
    )
    has_letter = np.logical_or.reduceat(
        (char_classes == _LOWER) | (char_classes == _UPPER), word_starts
    )
    repeats_previous_word = (word_hashes[1:] == word_hashes[:-1]) & (
        word_text_ids[1:] == word_text_ids[:-1]
    )

    line_starts, line_ends = find_true_spans(characters.codes != LINE_BREAK)
    line_text_ids = characters.owners(line_starts)
    n_lines = sum_per_text(line_text_ids)
    fractions = {
        "n_words": (n_words, 1),
        "mean_word_length": (n_non_whitespace, n_words),
        "words_per_line": (n_words, n_lines),
        "letter_share": (n_letters, n_non_whitespace),
        "upper_share": (class_counts[_UPPER], n_letters),
        "digit_share": (class_counts[_DIGIT], n_non_whitespace),
        "symbol_share": (class_counts[_SYMBOL], n_non_whitespace),
        "end_marks_per_word": (class_counts[_END_MARK], n_words),
        "pauses_per_word": (class_counts[_PAUSE], n_words),
        "short_word_share": (
            sum_per_text(word_text_ids, word_ends - word_starts <= 3),
            n_words,
        ),
        "letterless_word_share": (sum_per_text(word_text_ids, ~has_letter), n_words),
        "distinct_word_share": (sum_per_text(distinct_word_text_ids), n_words),
        "top_word_share": (top_frequency, n_words),
        "stutter_share": (
            sum_per_text(word_text_ids[1:], repeats_previous_word),
            n_words,
        ),
        "distinct_line_share": (
            sum_per_text(
                _count_hashes_per_text(line_text_ids, hasher(line_starts, line_ends))[0]
            ),
            n_lines,
        ),
        "finished_line_share": (
            sum_per_text(line_text_ids, char_classes[line_ends - 1] == _END_MARK),
            n_lines,
        ),
    }
    return to_struct_array(
        **{
            name: fractions[name][0] / np.maximum(fractions[name][1], 1)
            for name in STATISTIC_NAMES
        }
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    if character in SENTENCE_TERMINATORS:
        return _END_MARK
    return _PAUSE if character in _PAUSE_PUNCTUATION else _SYMBOL


def _count_hashes_per_text(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    keys, counts = distinct(
        text_ids.astype(np.uint64) << 64 - _TEXT_INDEX_BITS | hashes >> _TEXT_INDEX_BITS
    )
    return (keys >> 64 - _TEXT_INDEX_BITS).astype(np.int64), counts
