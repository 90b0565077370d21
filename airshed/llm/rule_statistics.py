"""Text statistics for the quality rules, vectorized over an Arrow batch."""

import string

import numpy as np
import pyarrow as pa

from airshed.llm.words import (
    NON_WHITESPACE_MASK,
    Words,
    byte_mask_excluding,
    count_per_segment,
    flatten_to_bytes,
    iter_slices,
    split_words,
)

Counts = dict[str, np.ndarray]

RULE_COUNTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of three that occurs twice or more",
    "n_capitals": "letters A to Z",
    "n_marks": "ASCII punctuation marks and symbols",
    "n_marked_words": "words that end in such a mark",
    "n_letterless_words": "words of nothing but ASCII digits and marks",
    "n_echoes": "words that equal one of the two before them",
}

_UTF8_START_MASK = byte_mask_excluding(bytes(range(0x80, 0xC0)))
_SYMBOL_MASK = ~byte_mask_excluding(b"#*$%&|<>")
_UPPERCASE_MASK = ~byte_mask_excluding(string.ascii_uppercase.encode())
_PUNCTUATION_MASK = ~byte_mask_excluding(string.punctuation.encode())
_LETTER_MASK = byte_mask_excluding((string.punctuation + string.digits).encode())
_NON_NEWLINE_MASK = byte_mask_excluding(b"\n")


def compute_rule_counts(texts: pa.Array) -> Counts:
    """Compute every statistic in ``RULE_COUNTS`` for each full text. A null text has no words."""
    slice_counts = [_count_slice(text_slice) for text_slice in iter_slices(texts)]
    return {
        name: np.concatenate([counts[name] for counts in slice_counts])
        for name in RULE_COUNTS
    }


def compute_rule_ratios(counts: Counts) -> np.ndarray:
    """Return one row of length-normalized features per text. The repeated-word ratio also captures duplicate lines."""

    def normalize_by(denominator: str, *numerators: str) -> list[np.ndarray]:
        return [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator in numerators
        ]

    return np.column_stack(
        normalize_by(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_repeat_words",
            "n_marked_words",
            "n_letterless_words",
            "n_echoes",
        )
        + normalize_by("word_chars", "n_capitals", "n_marks")
    )


def _count_slice(texts: pa.Array) -> Counts:
    words = split_words(texts)
    lines = split_words(texts, _NON_NEWLINE_MASK)
    content, offsets = flatten_to_bytes(words.values)
    word_codes = _factorize_per_text(words)
    line_content, line_offsets = flatten_to_bytes(lines.values)
    has_word = np.logical_or.reduceat(
        NON_WHITESPACE_MASK[line_content], line_offsets[:-1]
    )
    repeats_recent_word = np.zeros(len(word_codes), bool)
    for lag in (1, 2):
        repeats_recent_word[lag:] |= word_codes[lag:] == word_codes[:-lag]

    def count_matching_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return count_per_segment(byte_mask[content], offsets[words.bounds])

    return {
        "n_words": words.counts,
        "word_chars": count_matching_bytes(_UTF8_START_MASK),
        "n_symbols": count_matching_bytes(_SYMBOL_MASK),
        "n_dup_lines": lines.count_where(
            has_word & _is_duplicate(_factorize_per_text(lines))
        ),
        "n_repeat_words": words.count_where(_in_repeated_window(word_codes)),
        "n_capitals": count_matching_bytes(_UPPERCASE_MASK),
        "n_marks": count_matching_bytes(_PUNCTUATION_MASK),
        "n_marked_words": words.count_where(
            _PUNCTUATION_MASK[content[offsets[1:] - 1]]
        ),
        "n_letterless_words": words.count_where(
            ~np.logical_or.reduceat(_LETTER_MASK[content], offsets[:-1])
        ),
        "n_echoes": words.count_where(repeats_recent_word),
    }


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_per_text(words: Words) -> np.ndarray:
    """Encode words as integer codes shared only by equal words in the same text."""
    return _factorize(words.owners * len(words.values) + _factorize(words.values))


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    return codes <= np.maximum.accumulate(np.concatenate([[-1], codes]))[:-1]


def _in_repeated_window(codes: np.ndarray) -> np.ndarray:
    """Flag words in a repeated trigram. A trigram spanning two texts has codes from both, so it never repeats."""
    bigram_codes = _factorize(codes[:-2] * len(codes) + codes[1:-1])
    trigram_codes = _factorize(bigram_codes * len(codes) + codes[2:])
    repeated_starts = np.flatnonzero(np.bincount(trigram_codes)[trigram_codes] > 1)
    is_covered = np.zeros(len(codes), bool)
    for offset in range(3):
        is_covered[repeated_starts + offset] = True
    return is_covered
