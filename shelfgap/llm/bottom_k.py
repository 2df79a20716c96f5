"""Word shingling, bottom-k sketches and set similarity search within one tile of documents."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfgap.llm.ragged import Ragged, concat_ranges, run_start_mask
from shelfgap.llm.words import split_words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if their shingle Jaccard similarity is at least ``percent / 100``.

    ``miss_chance`` bounds the sketches' false negative probability for a pair exactly at the threshold. It drops
    sharply for more similar pairs, and is zero for a pair with fewer than ``sketch_size`` shingles in total.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-7

    @cached_property
    def least_matches(self) -> int:
        """Minimum number of values in a full union sketch that both documents must share (a binomial quantile)."""
        n, p = self.sketch_size, self.percent / 100
        pmf = (
            math.comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            for matches in range(n)
        )
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(pmf)))

    def matches_needed(self, sketch_length):
        """Return the minimum matches for a sketch length. Short sketches are exact, so the threshold applies as is."""
        return np.minimum(-(-self.percent * sketch_length // 100), self.least_matches)


class Shingles:
    """Word shingles for a batch of texts. Short texts are padded to one shingle; texts without words have none."""

    def __init__(self, texts: pa.Array, width: int):
        words = split_words(pc.ascii_lower(texts))
        counts = words.codes.lengths
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        codes = np.insert(
            words.codes.values,
            np.repeat(words.codes.offsets[1:], padding),
            len(vocabulary),
        )
        padded = Ragged.of_lengths(codes, counts + padding)
        shingle_counts = np.maximum(counts + padding - width + 1, 0)
        self.width = width
        self.codes = np.append(codes, np.zeros(width, codes.dtype))
        self.starts = Ragged.of_lengths(
            concat_ranges(padded.offsets[:-1], shingle_counts), shingle_counts
        )
        self.word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*vocabulary, b""]), np.uint64
        )

    def hashed_sets(self) -> Ragged:
        """Return each text's distinct 64-bit shingle hashes, ascending. The first k form its bottom-k sketch."""
        word_hashes = self.word_hashes[self.codes]
        hashes = np.zeros(len(word_hashes) - self.width, np.uint64)
        for offset in range(self.width):
            hashes ^= word_hashes[offset : offset + len(hashes)]
            hashes *= _MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return _deduplicate_lists(
            Ragged(hashes.view(np.int64)[self.starts.values], self.starts.offsets)
        )

    def exact_sets(self) -> Ragged:
        """Return each text's distinct shingles as collision-free, dictionary-encoded integer IDs."""
        ngrams = np.lib.stride_tricks.sliding_window_view(self.codes, self.width)[
            self.starts.values
        ]
        packed = Ragged(
            ngrams.ravel(), np.arange(len(ngrams) + 1) * self.width
        ).to_binary_array()
        return _deduplicate_lists(
            Ragged(
                packed.dictionary_encode().indices.to_numpy().copy(),
                self.starts.offsets,
            )
        )


def find_spanning_edges(
    texts: pa.Array, components: np.ndarray, sides: np.ndarray, config: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return verified edges that form a spanning forest of the similarity graph over the known ``components``.

    If ``sides`` has two distinct values, only cross-side pairs are compared. There are fewer edges than texts.
    """
    shingles = Shingles(texts, config.shingle_words)
    sketches = shingles.hashed_sets().heads(config.sketch_size)
    shingle_sets = shingles.exact_sets()
    sketches = Ragged(
        np.unique(sketches.values, return_inverse=True)[1], sketches.offsets
    )
    inverted_index = Ragged.of_lengths(
        sketches.owners[np.argsort(sketches.values)], np.bincount(sketches.values)
    )
    components = components.copy()
    sizes = shingle_sets.lengths
    min_matches = config.matches_needed(sketches.lengths)
    is_probe = sides == sides[0]
    is_eligible = is_probe.copy() if is_probe.all() else ~is_probe
    in_probe = np.zeros(shingle_sets.values.max() + 1, bool)

    edges = []
    for probe in np.flatnonzero(is_probe):
        is_eligible[probe] = False
        is_candidate = is_eligible & (components != components[probe])
        is_candidate &= 100 * np.minimum(
            sizes, sizes[probe]
        ) >= config.percent * np.maximum(sizes, sizes[probe])
        if not is_candidate.any():
            continue
        sketch_overlaps = np.bincount(
            inverted_index.take(sketches.row(probe)).values, minlength=len(texts)
        )
        candidates = np.flatnonzero(
            is_candidate & (sketch_overlaps >= min_matches[probe])
        )
        candidates = candidates[
            _passes_jaccard_estimate(
                sketches.row(probe), sketches.take(candidates), config
            )
        ]

        in_probe[shingle_sets.row(probe)] = True
        candidate_sets = shingle_sets.take(candidates)
        overlaps = candidate_sets.sums(in_probe[candidate_sets.values])
        in_probe[shingle_sets.row(probe)] = False
        candidates = candidates[
            100 * overlaps
            >= config.percent * (sizes[probe] + sizes[candidates] - overlaps)
        ]

        matched_components, first_indices = np.unique(
            components[candidates], return_index=True
        )
        edges += [(probe, candidate) for candidate in candidates[first_indices]]
        components[np.isin(components, matched_components)] = components[probe]
    return edges


def _passes_jaccard_estimate(
    sketch: np.ndarray, candidates: Ragged, config: SimilarityConfig
) -> np.ndarray:
    """Check whether enough of the k smallest values in each pair's union appear in both sketches."""
    probe_rank = np.searchsorted(sketch, candidates.values)
    is_shared = sketch.take(probe_rank, mode="clip") == candidates.values
    # A value's rank in the union is the count of smaller probe values plus smaller values unique to the candidate.
    unshared_before = np.cumsum(~is_shared) - ~is_shared
    union_rank = (
        probe_rank
        + unshared_before
        - np.repeat(unshared_before[candidates.offsets[:-1]], candidates.lengths)
    )
    union_length = np.minimum(
        len(sketch) + candidates.sums(~is_shared), config.sketch_size
    )
    return candidates.sums(
        is_shared & (union_rank < config.sketch_size)
    ) >= config.matches_needed(union_length)


def _deduplicate_lists(lists: Ragged) -> Ragged:
    for row in lists.rows():
        row.sort()
    is_first = run_start_mask(lists.values)
    is_first[lists.offsets[:-1][lists.lengths > 0]] = True
    return lists.where(is_first)
