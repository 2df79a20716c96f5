"""Language-agnostic document features that distinguish prose from lists, all-caps text, symbol noise and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfgap.llm.ragged import Ragged, run_start_mask
from shelfgap.llm.words import Words, dictionary_encode, split_words

# Byte classes, word patterns and line patterns whose relative frequencies in a text are used as features.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`{|}~[]",
)
WORD_PATTERNS = (
    r"^\pL{1,3}$",
    r"^\PL+$",
    r"^\p{Lu}\p{Ll}",
    r"\p{Lu}{2}",
    r"[.!?]$",
    r"[^\pL\pN]{2}",
)
LINE_PATTERNS = (r"[.!?\"]\s*$",)

_BYTE_TABLE = np.array(
    [[byte in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)], float
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of finite feature values per text. An empty text gives all zeros."""
    text_bytes = Ragged.of_bytes(texts)
    byte_freqs = (
        np.array([np.bincount(row, minlength=256) for row in text_bytes.rows()])
        / _clamped_lengths(text_bytes)[:, None]
    )
    entropy = -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
        axis=1
    )
    words = split_words(texts)
    lines = dictionary_encode(pc.split_pattern(texts, "\n"))
    return np.column_stack(
        (
            np.einsum("tb,bk->tk", byte_freqs, _BYTE_TABLE),
            entropy,
            np.log1p(words.codes.lengths),
            np.log1p(text_bytes.lengths / _clamped_lengths(words.codes)),
            np.log1p(words.codes.lengths / _clamped_lengths(lines.codes)),
            *_pattern_match_ratios(words, WORD_PATTERNS),
            *_pattern_match_ratios(lines, LINE_PATTERNS),
            *_repetition_ratios(words),
            _repetition_ratios(lines)[0],
        )
    )


def _clamped_lengths(lists: Ragged) -> np.ndarray:
    return np.maximum(lists.lengths, 1)


def _pattern_match_ratios(tokens: Words, patterns: tuple[str, ...]) -> list[np.ndarray]:
    masks = (
        pc.match_substring_regex(tokens.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        for pattern in patterns
    )
    return [
        tokens.codes.sums(is_match[tokens.codes.values])
        / _clamped_lengths(tokens.codes)
        for is_match in masks
    ]


def _repetition_ratios(tokens: Words) -> np.ndarray:
    """Return the fractions of a text's words or lines that repeat any earlier one, the mode, and the previous one."""
    codes = tokens.codes
    text_indices = tokens.codes.owners
    keys = text_indices * len(tokens.vocabulary) + codes.values
    is_first = run_start_mask(np.sort(keys))
    run_starts = np.flatnonzero(is_first)
    max_repeats = np.zeros(len(codes.lengths), np.int64)
    np.maximum.at(
        max_repeats, text_indices[run_starts], np.diff(run_starts, append=len(keys)) - 1
    )
    return np.array(
        (codes.sums(~is_first), max_repeats, codes.sums(~run_start_mask(keys)))
    ) / _clamped_lengths(codes)
