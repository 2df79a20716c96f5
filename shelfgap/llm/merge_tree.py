"""BPE merges using a segment tree: repeatedly merge the leftmost lowest-rank pair until no merge applies.

Each leaf stores the rank and position of the pair starting at one symbol, and each internal node stores the minimum
of its children. The root therefore identifies the next merge, which updates three leaves and their ancestors.
"""

import numpy as np

from shelfgap.llm.ragged import Ragged

# Minimum number of similar-length words for their trees to be updated together with vectorized operations.
FOREST_WORDS = 24

_NO_MERGE = 1 << 62
_TOMBSTONE = -1


class MergeTable:
    """A vocabulary's merge rules, built from ``(left, right, merged)`` token id rows in rank order."""

    def __init__(self, rows: list[tuple[int, int, int]]):
        self._ranks = {
            (left << 32) + right: rank for rank, (left, right, _) in enumerate(rows)
        }
        self._merged = np.array([merged for _, _, merged in rows], np.int64)
        self._sorted_pairs, self._sorted_ranks = np.transpose(
            [*sorted(self._ranks.items()), (_NO_MERGE, 0)]
        ).copy()

    def apply(self, words: Ragged) -> Ragged:
        """Merge each word's symbols and return the resulting token ids."""
        symbols = words.values.astype(np.int64)
        lengths = words.lengths
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            word_idx = np.flatnonzero(depths == depth)
            columns = np.arange((1 << depth) + 1)
            is_filled = columns < lengths[word_idx, None]
            positions = (words.offsets[word_idx, None] + columns)[is_filled]
            # One row per word, with a slot for each leaf and at least one trailing tombstone as padding.
            rows = np.full(is_filled.shape, _TOMBSTONE)
            rows[is_filled] = symbols[positions]
            merged = (
                self._merge_forest(rows)
                if len(rows) >= FOREST_WORDS
                else [*map(self._merge_word, rows.tolist())]
            )
            symbols[positions] = np.asarray(merged)[is_filled]
        return Ragged(symbols.astype(np.int32), words.offsets).where(
            symbols != _TOMBSTONE
        )

    def _merge_word(self, symbols: list[int]) -> list[int]:
        n_leaves = len(symbols) - 1
        prev_pos = list(range(-1, n_leaves))
        next_pos = list(range(1, n_leaves + 1))

        def get_priority(pos: int) -> int:
            rank = self._ranks.get((symbols[pos] << 32) + symbols[next_pos[pos]])
            return _NO_MERGE if rank is None else rank * n_leaves + pos

        tree = [_NO_MERGE] * n_leaves + [*map(get_priority, range(n_leaves))]
        for node in range(n_leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] != _NO_MERGE:
            rank, left = divmod(tree[1], n_leaves)
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged.item(rank), _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed_pos in (right, left, max(prev_pos[left], 0)):
                node = n_leaves + changed_pos
                min_priority = get_priority(changed_pos)
                while node and tree[node] != min_priority:
                    tree[node] = min_priority
                    node, min_priority = node >> 1, min(min_priority, tree[node ^ 1])
        return symbols

    def _merge_forest(self, rows: np.ndarray) -> np.ndarray:
        symbols, (n_words, width) = rows.ravel(), rows.shape
        n_leaves = width - 1
        positions = np.arange(len(symbols))
        prev_pos = positions - (positions % width > 0)
        next_pos = positions + 1

        def get_priority(pos: np.ndarray) -> np.ndarray:
            pairs = (symbols[pos] << 32) + symbols[next_pos[pos]]
            pair_idx = np.searchsorted(self._sorted_pairs, pairs)
            can_merge = self._sorted_pairs[pair_idx] == pairs
            return np.where(
                can_merge, self._sorted_ranks[pair_idx] * len(symbols) + pos, _NO_MERGE
            )

        # Build all trees bottom-up, one level at a time.
        forest = [get_priority(positions[positions % width < n_leaves])]
        while len(forest[-1]) > n_words:
            forest.append(np.minimum(forest[-1][0::2], forest[-1][1::2]))

        while len(roots := forest[-1][forest[-1] != _NO_MERGE]):
            rank, left = np.divmod(roots, len(symbols))
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[rank], _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed_pos = np.concatenate((right, left, prev_pos[left]))
            node = changed_pos - changed_pos // width
            min_priority = get_priority(changed_pos)
            for level in forest[:-1]:
                level[node] = min_priority
                node, min_priority = node >> 1, np.minimum(
                    min_priority, level[node ^ 1]
                )
            forest[-1][node] = min_priority
        return rows
