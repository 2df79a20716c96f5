"""Exact Jaccard similarity search and joins over token sets.

Inputs are ``(id, tokens)`` rows: a unique id and a sorted array of distinct tokens that contain no spaces.

Joining two catalogues on their tokens is quadratic, because words such as "inch" occur in a third
of all titles. Pairs are therefore found by one of two strategies, depending on the tokens they share:

1. A rare token. Few sets contain it, so using it as a join key yields a bounded number of pairs per token.
2. Only common tokens. Sorted by ascending frequency, these form the pair's path. Sets are first grouped by
   single-token paths. If one side of a path is small, the sides are compared using prefix and positional filtering
   (Xiao et al., 2008). If both are large, no pairs are generated: among candidates that share no further tokens, the
   smallest set is the best match, and the other candidates are regrouped by paths that are one token longer.

The two sides of a path are compared in ``tiles``, which return only the qualifying pairs. Nearest-neighbour search
keeps only the indexed sets that can be a top match on that path. If there are too many qualifying pairs to
enumerate, ``outlines`` represents them as groups.

Each row is therefore compared with a bounded number of others. Longer paths are indexed only where many queries still
need them, and only while they can improve on those queries' current best scores. The ``Tuning`` settings only shift
work between the strategies; they never affect results.
"""

from shelfgap.operators.similarity.encoding import Tuning
from shelfgap.operators.similarity.nearest import SetIndex
from shelfgap.operators.similarity.outlines import similar_groups
from shelfgap.operators.similarity.pairs import similar_pairs, similarity_clusters

__all__ = [
    "SetIndex",
    "Tuning",
    "similar_groups",
    "similar_pairs",
    "similarity_clusters",
]
