"""Select the sparse set of positions whose suffixes must be sorted to find all repeated fixed-length windows.

Each window uses its minimum-hash n-gram as its anchor (winnowing; Schleimer, Wilkerson and Aiken, 2003).
Identical windows select the same n-gram at the same offset, so comparing only anchors that share an n-gram misses no
duplicates. Adjacent windows usually select the same position and are grouped into a single run.
"""

from typing import NamedTuple

import numpy as np

from shelfgap.llm.ragged import Ragged, run_start_mask

MAX_GRAM_LENGTH = 64
# Number of windows processed per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
_MULTIPLIERS = np.random.default_rng(0).integers(1 << 32, size=8, dtype=np.uint32) | 1


class AnchorRuns(NamedTuple):
    """Runs of ``windows`` consecutive windows that begin at ``start`` and share the anchor at byte ``start + lead``.

    In periodic text, ``echo`` counts the subsequent windows that repeat the run and aren't listed as separate runs.
    """

    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    echo: np.ndarray


def gram_length(window_size: int) -> int:
    """Return the anchor n-gram length: a power of two no larger than half the window size."""
    return min(MAX_GRAM_LENGTH, 1 << ((window_size // 2).bit_length() - 1))


def hash_grams(data: np.ndarray, positions: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash the n-gram at each position. Collisions only add more suffixes to the same sort."""
    if not len(positions):
        return np.zeros(0, np.int64)
    multipliers = np.random.default_rng(gram_size).integers(
        1 << 64, size=gram_size, dtype=np.uint64
    )
    grams = np.lib.stride_tricks.sliding_window_view(data, gram_size)[positions]
    return np.einsum("pg,g->p", grams, multipliers).view(np.int64)


def find_anchor_runs(texts: Ragged, window_size: int) -> AnchorRuns:
    """Return runs covering every window of every text exactly once. Offsets are from the start of the first text."""
    data, offsets = texts
    boundaries = np.sort(np.concatenate((offsets, offsets - window_size + 1)))
    run_chunks = [np.zeros((len(AnchorRuns._fields), 0), np.int64)]
    for base in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        minimizers = _window_minimizers(
            data[base : base + _CHUNK_SIZE + window_size - 1], window_size
        )
        is_start = run_start_mask(minimizers)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, (base, base + len(minimizers))))
            ]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        run_lengths = np.diff(starts, append=len(minimizers))
        minimizers = minimizers[starts]
        runs = np.array(
            (
                starts + base,
                run_lengths,
                (minimizers & 0xFFFFFFFF) - starts,
                minimizers >> 32,
            )
        )
        is_within_text = (
            runs[0] + window_size <= offsets[np.searchsorted(offsets, runs[0], "right")]
        )
        run_chunks.append(
            _collapse_periodic_runs(data, runs[:, is_within_text], window_size)
        )
    return AnchorRuns(*np.hstack(run_chunks))


def _window_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's leftmost minimum-hash n-gram, packed as hash (high 32 bits) and position (low 32 bits)."""
    gram_size = gram_length(window_size)
    hashes = data.astype(np.uint32)
    for level in range(gram_size.bit_length() - 1):
        hashes = hashes[: -(1 << level)] * _MULTIPLIERS[level] + hashes[1 << level :]
    hashes ^= hashes >> 15
    hashes *= _MULTIPLIERS[-1]
    minimizers = (hashes.astype(np.int64) << 32) | np.arange(len(hashes))
    span = 1
    grams_per_window = window_size - gram_size + 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    return minimizers


def _collapse_periodic_runs(
    data: np.ndarray, runs: np.ndarray, window_size: int
) -> np.ndarray:
    """Collapse byte-identical runs in periodic text (one per period) into the first, counting the omitted windows."""
    starts, run_lengths, anchor_offsets, _ = runs
    matches_next = (runs[1:, :-1] == runs[1:, 1:]).all(axis=0) & (
        np.diff(starts) == run_lengths[:-1]
    )
    repeated_windows = np.zeros_like(starts)
    keep_mask = np.ones(len(starts), bool)
    for first, last in np.flatnonzero(
        np.diff(matches_next, prepend=False, append=False)
    ).reshape(-1, 2):
        period = run_lengths[first]
        segment = data[starts[first] : starts[last] + period + window_size - 1]
        match_length = np.append(segment[period:] != segment[:-period], True).argmax()
        num_repeats = max(0, (match_length - window_size + 1) // period)
        repeated_windows[first], keep_mask[first + 1 : first + 1 + num_repeats] = (
            num_repeats * period,
            False,
        )
    return np.array((starts, run_lengths, anchor_offsets, repeated_windows))[
        :, keep_mask
    ]
