"""Maximum inner product search over a list of vectors, reading only as many dimensions as each pair needs.

After a random rotation, the first d of D dimensions hold a Beta(d/2, (D-d)/2) fraction of the squared distance
between any two unit vectors (cf. Gao and Long, 2023). Dimensions are read in column blocks. After each block, a
pair is pruned if its partial distance rejects the hypothesis that it beats the query's k-th best score.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Number of vectors scanned between threshold updates.
STRIP_VECTORS = 128
_SCORE_BATCH_SIZE = 4096
# Allows for the rounding error of storing unit vectors as float32.
_TOLERANCE = 1e-5


class Vectors(NamedTuple):
    """Vector ids, original vectors, and rotated unit vectors stored as one matrix per column block."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]


class Hits(NamedTuple):
    """Search results as parallel arrays of query index, vector id and score."""

    query: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Rotation:
    """A random rotation, its block end offsets, and an upper quantile of the cumulative distance fraction at each."""

    matrix: np.ndarray
    block_ends: list[int]
    shares: list[float]

    @classmethod
    def draw(
        cls, dimensions: int, block_dimensions: int, significance: float, seed: int
    ) -> "Rotation":
        """Sample a rotation. Each test wrongly prunes a vector with probability at most ``significance``."""
        rng = np.random.default_rng(seed)
        ends = list(range(block_dimensions, dimensions, block_dimensions))
        samples = (
            rng.beta(end / 2, (dimensions - end) / 2, round(100 / significance))
            for end in ends
        )
        quantiles = [float(np.quantile(sample, 1 - significance)) for sample in samples]
        return cls(
            np.linalg.qr(rng.normal(size=(dimensions, dimensions))).Q,
            [*ends, dimensions],
            [*quantiles, 1.0],
        )

    def directions(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors / norms(vectors)[:, None]) @ self.matrix).astype(np.float32)

    def column_blocks(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        return [
            np.ascontiguousarray(block)
            for block in np.split(unit_vectors, self.block_ends[:-1], axis=1)
        ]


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of non-zero vectors, rescaling to avoid overflow and underflow."""
    scale = np.abs(vectors).max(axis=1)
    return scale * np.linalg.norm(vectors / scale[:, None], axis=1)


def scan_top_k(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    max_fractions: list[float],
    k: int,
) -> tuple[Hits, int]:
    """Return up to ``k`` top candidates per query that meet its minimum score, and the number of fully scored pairs.

    Candidates with the query's own id are excluded. Scores are inner products of the original vectors.
    """
    min_scores = min_scores.copy()
    query_norms = norms(queries.originals)
    candidate_norms = norms(candidates.originals)
    top_k, n_scored = Hits(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), 0
    for start in range(0, len(candidates.ids), STRIP_VECTORS):
        chunk = slice(start, start + STRIP_VECTORS)
        # A candidate meets the minimum score if the squared distance between the unit vectors is within this bound.
        max_sq_dists = (
            2
            + _TOLERANCE
            - 2 * (min_scores / query_norms)[:, None] / candidate_norms[chunk]
        )
        query_idx, candidate_idx = _prune_candidates(
            queries.blocks,
            [block[chunk] for block in candidates.blocks],
            max_sq_dists,
            max_fractions,
        )
        candidate_idx += start
        n_scored += len(query_idx)

        scores = np.empty(len(query_idx))
        for batch in (
            slice(i, i + _SCORE_BATCH_SIZE)
            for i in range(0, len(query_idx), _SCORE_BATCH_SIZE)
        ):
            scores[batch] = (
                queries.originals[query_idx[batch]]
                * candidates.originals[candidate_idx[batch]]
            ).sum(axis=1)
        is_hit = (scores >= min_scores[query_idx]) & (
            queries.ids[query_idx] != candidates.ids[candidate_idx]
        )
        new_hits = (
            query_idx[is_hit],
            candidates.ids[candidate_idx[is_hit]],
            scores[is_hit],
        )

        top_k = Hits(*map(np.append, top_k, new_hits))
        order = np.lexsort((top_k.ids, -top_k.scores, top_k.query))
        rank = np.arange(len(order)) - np.searchsorted(
            top_k.query[order], top_k.query[order]
        )
        min_scores[top_k.query[order[rank == k - 1]]] = top_k.scores[
            order[rank == k - 1]
        ]
        top_k = Hits(*(column[order[rank < k]] for column in top_k))
    return top_k, n_scored


def _prune_candidates(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    max_sq_dists: np.ndarray,
    max_fractions: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that pass every block's test. One matrix product covers all pairs for the first block."""
    sq_norm_sums = np.add.outer(
        (queries[0] ** 2).sum(axis=1), (candidates[0] ** 2).sum(axis=1)
    )
    partial_sq_dists = sq_norm_sums - 2 * queries[0] @ candidates[0].T
    query_idx, candidate_idx = np.nonzero(
        partial_sq_dists <= max_fractions[0] * max_sq_dists + _TOLERANCE
    )
    partial_sq_dists = partial_sq_dists[query_idx, candidate_idx]
    max_sq_dists = max_sq_dists[query_idx, candidate_idx]
    for query_block, candidate_block, max_fraction in zip(
        queries[1:], candidates[1:], max_fractions[1:]
    ):
        diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
            candidate_idx, axis=0
        )
        partial_sq_dists += np.einsum("pd,pd->p", diffs, diffs)
        passed = np.flatnonzero(
            partial_sq_dists <= max_fraction * max_sq_dists + _TOLERANCE
        )
        query_idx = query_idx[passed]
        candidate_idx = candidate_idx[passed]
        partial_sq_dists = partial_sq_dists[passed]
        max_sq_dists = max_sq_dists[passed]
    return query_idx, candidate_idx
