"""Exact top-k retrieval from one shard of an inverted index, using block-max WAND (Ding and Suel, 2011).

Cursors advance by a window of documents rather than a single document, so every step is vectorized.
Using the current k-th best score as the threshold, each window is processed in three steps:

1. Pivot selection. Long posting lists whose max scores sum to only a fraction of the threshold lag behind, unread.
   A document in the other lists is a pivot if its partial score plus those max scores reaches the threshold.
2. Block-max check. A pivot is pruned unless it also reaches the threshold using the max scores of its own blocks.
3. Deep move. The lagging lists skip to the remaining pivots, whose full scores raise the threshold. Pivots with the
   highest upper bounds are scored first, so the rest are checked against the raised threshold.

Impacts are integers, so sums are exact in any order and pruning cannot affect results or tie-breaking.
"""

import numpy as np

from shelfgap.llm.ragged import Ragged, concat_ranges

BLOCK_DOCUMENTS = 32
# The first window is small because it only initializes the threshold. Later windows grow by WINDOW_GROWTH.
FIRST_WINDOW = 256
WINDOW_GROWTH = 64
# Posting lists covering at least this fraction of the documents are stored densely, so a skip is a single lookup.
LONG_LIST_SHARE = 1 / 8
# Fraction of the threshold that lagging lists may contribute. Higher values skip more postings but yield more pivots.
LAGGING_SHARE = 0.7
# Number of pivots to score first, as a multiple of k.
PROMISING = 3


class ShardSearcher:
    """Top-k searcher for one index shard.

    ``postings`` holds each term's document indices in ascending order; ``impacts`` holds a positive score per posting.
    """

    def __init__(self, postings: Ragged, impacts: np.ndarray, doc_ids: np.ndarray):
        self.postings = postings
        self.impacts = impacts
        self.doc_ids = doc_ids
        self.list_maxima = np.maximum.reduceat(impacts, postings.offsets[:-1])

        dense_terms = np.flatnonzero(postings.lengths >= LONG_LIST_SHARE * len(doc_ids))
        self.dense_row = np.full(len(self.list_maxima), -1)
        self.dense_row[dense_terms] = np.arange(len(dense_terms))
        num_blocks = -(-len(doc_ids) // BLOCK_DOCUMENTS)
        self.dense = np.zeros((len(dense_terms), num_blocks * BLOCK_DOCUMENTS))
        for row, term in zip(self.dense, dense_terms):
            row[postings.row(term)] = Ragged(impacts, postings.offsets).row(term)
        self.block_maxima = self.dense.reshape(
            len(dense_terms), num_blocks, BLOCK_DOCUMENTS
        ).max(axis=2)

        self.borders = [0, FIRST_WINDOW]
        while self.borders[-1] < len(doc_ids):
            self.borders.append(self.borders[-1] * WINDOW_GROWTH)
        self.cursors = np.array(
            [
                postings.offsets[:-1] + postings.sums(postings.values < end)
                for end in self.borders
            ]
        )
        self.fully_scored = 0

    def search(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents matching any term, breaking ties by lowest id.

        ``terms`` must be distinct.
        """
        terms = terms[np.lexsort((self.list_maxima[terms], self.dense_row[terms] < 0))]
        dense_rows = self.dense_row[terms[self.dense_row[terms] >= 0]]
        lag_bounds = np.concatenate(
            ([0], np.cumsum(self.list_maxima[terms[: len(dense_rows)]]))
        )
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        threshold = 1.0

        for window in range(len(self.borders) - 1):
            num_lagging = np.searchsorted(lag_bounds, LAGGING_SHARE * threshold) - 1
            partial_scores = self._accumulate(
                *self.cursors[window : window + 2, terms[num_lagging:]]
            )
            pivots = np.flatnonzero(
                partial_scores >= threshold - lag_bounds[num_lagging]
            )

            block_bounds = self.block_maxima[dense_rows[:num_lagging]].sum(axis=0)
            upper_bounds = (
                partial_scores[pivots] + block_bounds[pivots // BLOCK_DOCUMENTS]
            )

            pivot_order = np.argsort(-upper_bounds)
            for batch in (pivot_order[: PROMISING * k], pivot_order[PROMISING * k :]):
                docs = pivots[batch[upper_bounds[batch] >= threshold]]
                full_scores = partial_scores[docs] + self.dense[
                    dense_rows[:num_lagging, None], docs
                ].sum(axis=0)
                self.fully_scored += len(docs)
                ids = np.append(ids, self.doc_ids[docs])
                scores = np.append(scores, full_scores)
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(top_k) == k:
                    threshold = scores[-1]
        return ids, scores

    def _accumulate(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        indices = concat_ranges(starts, stops - starts)
        return np.bincount(self.postings.values[indices], self.impacts[indices])
