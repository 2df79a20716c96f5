"""Vectorized word splitting and dictionary encoding."""

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from shelfgap.llm.ragged import Ragged

TERM_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


class Words(NamedTuple):
    """Dictionary-encoded words of each text: ``codes`` holds indices into ``vocabulary``."""

    codes: Ragged
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    return dictionary_encode(pc.ascii_split_whitespace(texts))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase search terms: runs of letters, marks and digits."""
    words = split_words(texts)
    # The regex is slow, so apply it only once per distinct word.
    terms = dictionary_encode(
        pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), TERM_SEPARATOR)
    )
    per_word = terms.codes.take(words.codes.values)
    return Words(
        Ragged(per_word.values, per_word.offsets[words.codes.offsets]), terms.vocabulary
    )


def dictionary_encode(lists: pa.ListArray) -> Words:
    """Dictionary-encode lists of strings, dropping empty strings from each list."""
    strings = lists.flatten()
    encoded = strings.dictionary_encode()
    codes = Ragged.of_lengths(
        encoded.indices.to_numpy(), lists.value_lengths().to_numpy()
    )
    return Words(
        codes.where(pc.binary_length(strings).to_numpy() > 0), encoded.dictionary
    )
