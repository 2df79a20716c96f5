"""Exact nearest-neighbour search by Jaccard similarity."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.columns import union_by_name
from shelfgap.operators.dedupe import top_per_key
from shelfgap.operators.joins import join_lookup
from shelfgap.operators.similarity import candidates
from shelfgap.operators.similarity.encoding import (
    DIGEST_COLUMN,
    Tuning,
    Vocabulary,
    deduplicate_sets,
    with_digest,
)
from shelfgap.workspace import run_in_parallel, materialize, materialize_with_stats

# Tiles compare pairs without emitting a row for each, so they can handle far more rows per prefix than a join.
TILED_TUNING = Tuning(direct_rows=1 << 16)


class SetIndex:
    """An index over a catalogue of token sets for top-k similarity search.

    Args:
        sets: Rows ``(id, tokens)`` to index.
        threshold: Minimum score for a match. At 0, any set that shares a token qualifies.
        keep: Maximum number of matches per query.
        weights: Rows ``(token, weight)`` with integer weights from 1 to 255; other tokens default to 1.
        exact_from: Search exhaustively only for matches with at least this score. Lower-scoring matches are
            still returned, with their exact score, if the search encounters them.
        tuning: Thresholds that control how work is split between strategies.
    """

    def __init__(
        self,
        sets: DataFrame,
        threshold: float,
        keep: int = 1,
        weights: DataFrame | None = None,
        exact_from: float = 0.0,
        tuning: Tuning = TILED_TUNING,
    ):
        self._threshold = threshold
        self._floor = max(threshold, exact_from)
        self._keep = keep
        self._sets = materialize(deduplicate_sets(sets, keep))
        self._vocabulary = Vocabulary(self._sets, tuning, weights)
        self._tables: list[DataFrame] = []
        self._is_stored = False

    def materialized(self) -> "SetIndex":
        """Eagerly materialize the lookup tables, so a small batch of queries only shuffles the prefixes it probes."""
        postings, holders = self._lookup_tables()
        self._tables, self._is_stored = [materialize(postings), holders], True
        return self

    def nearest(
        self, queries: DataFrame, good_enough: float | None = None, mutual: bool = False
    ) -> DataFrame:
        """Add ``partner_id``, ``shared``, ``score`` and ``rank`` to the rows ``(id, tokens, ...)``.

        Each query yields one row per match, ranked by score and then lowest id, or a single row with nulls if it
        is unmatched. With ``good_enough``, a query's search may stop early at any match that reaches that score.
        With ``mutual``, only mutual nearest neighbours under the same ranking count as matches.
        """
        vocabulary = self._vocabulary
        (postings, holders), (queries, sets) = run_in_parallel(
            queries.sparkSession,
            self._lookup_tables,
            lambda: self._encode(queries, mutual),
        )
        can_broadcast = self._is_stored and candidates.is_broadcastable(sets)

        pairs = candidates.find_pairs_by_rare_tokens(
            candidates.with_min_score(sets, self._threshold),
            postings,
            vocabulary,
            can_broadcast,
        )
        if mutual:
            pairs = materialize(pairs)
            top_pairs = materialize_with_stats(
                self._search_paths(sets, holders, pairs, good_enough)
            )
            return join_lookup(
                queries, self._chosen_back(top_pairs, sets, pairs), ["id"], "left"
            )

        top_pairs = self._search_paths(sets, holders, pairs, good_enough)
        matches = top_pairs.join(
            with_digest(sets).select("id", DIGEST_COLUMN), "id"
        ).drop("id")
        return join_lookup(with_digest(queries), matches, [DIGEST_COLUMN], "left").drop(
            DIGEST_COLUMN
        )

    @cached_property
    def _encoded(self) -> DataFrame:
        return candidates.with_min_score(
            self._vocabulary.encode(self._sets), self._floor
        )

    def _lookup_tables(self) -> list[DataFrame]:
        if not self._tables:
            postings = candidates.truncated_posting_lists(
                self._encoded, self._vocabulary, seeds=self._keep + 1
            )
            self._tables = [postings, self._holders(self._encoded)]
        return self._tables

    def _holders(self, sets: DataFrame) -> DataFrame:
        return materialize(
            candidates.select_top_suffix_candidates(
                candidates.explode_prefix_tokens(sets, self._vocabulary), self._keep
            )
        )

    def _encode(self, queries: DataFrame, mutual: bool) -> tuple[DataFrame, DataFrame]:
        """Return the materialized queries and their encoded sets.

        A mutual search also ranks the queries, so their original ids are preserved to break ties.
        """
        queries = materialize(queries)
        sets = materialize(deduplicate_sets(queries, self._keep if mutual else 1))
        return queries, self._vocabulary.encode(sets, renumber=not mutual)

    def _search_paths(
        self,
        sets: DataFrame,
        holders: DataFrame,
        pairs: DataFrame,
        good_enough: float | None = None,
    ) -> DataFrame:
        """Return each set's top matches among the existing ``pairs`` and those that share only common tokens."""
        pairs, pending = self._raise_floors(
            candidates.with_min_score(sets, self._floor), pairs, good_enough
        )
        probes = materialize(
            candidates.trim_to_suffixes(
                candidates.explode_prefix_tokens(pending, self._vocabulary)
            )
        )
        sparse, hot = candidates.Paths(
            probes, holders, self._vocabulary, self._keep
        ).split()
        pairs = union_by_name([pairs, sparse.pairs()])
        while hot:
            pairs = union_by_name([pairs, hot.smallest_holders(self._keep).pairs()])
            pairs, pending = self._raise_floors(hot.probes, pairs, good_enough)
            sparse, hot = replace(hot, probes=pending).longer().split()
            pairs = union_by_name([pairs, sparse.pairs()])
        return self._best(pairs)

    def _chosen_back(
        self, top_pairs: DataFrame, queries: DataFrame, rare_pairs: DataFrame
    ) -> DataFrame:
        """Filter ``top_pairs`` to mutual matches with a reverse search from their partners over all encoded queries.

        Scores are symmetric, so ``rare_pairs`` is reused in both directions. Only the prefix search is rerun.
        """
        partners = self._encoded.join(
            materialize(_swap_pair_ids(top_pairs).select("id").distinct()),
            "id",
            "left_semi",
        )
        holders = self._holders(candidates.with_min_score(queries, self._floor))
        reverse_pairs = self._search_paths(
            partners,
            holders,
            union_by_name(map(_swap_pair_ids, (rare_pairs, top_pairs))),
        )
        return top_pairs.join(
            _swap_pair_ids(reverse_pairs), ["id", "partner_id"], "left_semi"
        )

    def _raise_floors(
        self, sets: DataFrame, pairs: DataFrame, good_enough: float | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the top pairs so far and the sets still to search, with each minimum score raised to the k-th best."""
        top_pairs = materialize(self._best(pairs))
        kth_scores = top_pairs.where(F.col("rank") == self._keep).select("id", "score")
        pending = sets.join(kth_scores, "id", "left")
        if good_enough is not None:
            pending = pending.where(F.zeroifnull("score") < good_enough)
        return top_pairs.drop("rank"), pending.withColumn(
            "floor", F.greatest("score", "floor")
        ).drop("score")

    def _best(self, pairs: DataFrame) -> DataFrame:
        if self._keep > 1:
            pairs = pairs.groupBy("id", "partner_id").agg(
                *(F.max(name).alias(name) for name in ("shared", "score"))
            )
        return top_per_key(pairs, ["id"], [F.desc("score"), "partner_id"], self._keep)


def _swap_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.col("partner_id").alias("id"),
        F.col("id").alias("partner_id"),
        "shared",
        "score",
    )
