"""Brute-force reference implementations of the operators."""

from collections.abc import Iterable, Mapping

TokenSets = Mapping[int, frozenset[str]]


def score_pairs(
    left: TokenSets,
    right: TokenSets,
    threshold: float,
    weights: Mapping[str, int] | None = None,
) -> list[tuple]:
    """Return ``(id, partner_id, shared, score)`` for overlapping sets whose Jaccard similarity meets the threshold."""
    pairs = []
    for left_id, left_set in left.items():
        for right_id, right_set in right.items():
            overlap, union = (
                sum((weights or {}).get(t, 1) for t in tokens)
                for tokens in (left_set & right_set, left_set | right_set)
            )
            if overlap and overlap / union >= threshold:
                pairs.append((left_id, right_id, overlap, overlap / union))
    return pairs


def rank_best_partners(pairs: Iterable[tuple], top_k: int) -> list[tuple]:
    """Return the ``top_k`` highest-scoring pairs per ID, with their rank."""
    pairs_by_id: dict[int, list] = {}
    for pair in sorted(pairs, key=lambda pair: (-pair[3], pair[1])):
        pairs_by_id.setdefault(pair[0], []).append(pair)
    return [
        (*pair, rank)
        for candidates in pairs_by_id.values()
        for rank, pair in enumerate(candidates[:top_k], 1)
    ]


def components(edges: Iterable[tuple]) -> list[list]:
    """Return the connected components, sorted."""
    groups: list[set] = []
    for edge in edges:
        endpoints = set(edge[:2])
        overlapping = [group for group in groups if group & endpoints]
        groups = [group for group in groups if not group & endpoints] + [
            endpoints.union(*overlapping)
        ]
    return sorted(map(sorted, groups))


def match_greedily(pairs: Iterable[tuple]) -> list[tuple]:
    """Greedily select one-to-one matches from ``(id, partner_id, score)`` pairs in descending score order."""
    matches: list[tuple] = []
    for pair in sorted(pairs, key=lambda pair: (-pair[2], pair[0], pair[1])):
        if all(pair[0] != matched[0] and pair[1] != matched[1] for matched in matches):
            matches.append(pair)
    return matches
