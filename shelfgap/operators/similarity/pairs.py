"""Threshold similarity join, and clustering of the resulting pairs."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.columns import union_by_name
from shelfgap.operators.components import connected_components
from shelfgap.operators.joins import join_lookup
from shelfgap.operators.similarity import candidates
from shelfgap.operators.similarity.candidates import Paths
from shelfgap.operators.similarity.encoding import Tuning, Vocabulary, deduplicate_sets
from shelfgap.workspace import run_in_parallel, materialize


def similar_pairs(
    left: DataFrame, right: DataFrame, threshold: float, tuning: Tuning = Tuning()
) -> DataFrame:
    """Return every pair of left and right rows that scores at least ``threshold``, which must be positive.

    The result has the left columns, the right columns prefixed with ``partner_``, and ``score``.
    """
    vocabulary = Vocabulary(deduplicate_sets(right), tuning)
    queries, sets = run_in_parallel(
        left.sparkSession,
        lambda: _encode(left, vocabulary, threshold),
        lambda: _encode(right, vocabulary, threshold),
    )
    pair_dfs = [
        candidates.find_pairs_by_rare_tokens(
            queries, candidates.truncated_posting_lists(sets, vocabulary), vocabulary
        ),
        *_find_pairs_by_prefix(queries, sets, vocabulary, Paths.ending_pairs),
    ]
    pairs = union_by_name(pair_dfs).groupBy("id", "partner_id").agg(F.max("score"))
    return (
        pairs.toDF("set_id", "partner_set_id", "score")
        .join(_with_set_id(left, queries), "set_id")
        .join(
            candidates.prefix_partner_columns(_with_set_id(right, sets)),
            "partner_set_id",
        )
        .drop("set_id", "partner_set_id")
    )


def similarity_clusters(
    df: DataFrame, threshold: float, tuning: Tuning = Tuning()
) -> DataFrame:
    """Add ``cluster``, the id of each row's connected component in the graph of pairs scoring at least ``threshold``.

    If two sets meet the threshold on some shared tokens, both also meet it with the smallest set containing those
    tokens. Linking only to that set yields the same components without enumerating every pair in a cluster.
    """
    df = materialize(df)
    vocabulary = Vocabulary(deduplicate_sets(df), tuning)
    sets = _encode(df, vocabulary, threshold)
    representatives = candidates.select_representatives(sets, keep=1)
    pair_dfs = [
        candidates.find_pairs_by_rare_tokens(
            sets, candidates.truncated_posting_lists(sets, vocabulary), vocabulary
        ),
        *_find_pairs_by_prefix(
            sets,
            representatives,
            vocabulary,
            lambda hot: hot.smallest_holders(1).pairs(),
        ),
    ]
    nodes = F.col("id"), F.col("partner_id")
    edges = (
        union_by_name(pair_dfs)
        .where(nodes[0] != nodes[1])
        .select(F.least(*nodes), F.greatest(*nodes))
        .distinct()
    )

    labels = sets.join(
        connected_components(edges), F.col("id") == F.col("node"), "left"
    )
    labels = labels.select("tokens", F.coalesce("component", "id").alias("cluster"))
    return join_lookup(df, labels, ["tokens"], "left").withColumn(
        "cluster", F.coalesce("cluster", "id")
    )


def _encode(df: DataFrame, vocabulary: Vocabulary, threshold: float) -> DataFrame:
    return candidates.with_min_score(
        vocabulary.encode(materialize(deduplicate_sets(df))), threshold
    )


def _with_set_id(df: DataFrame, sets: DataFrame) -> DataFrame:
    return join_lookup(
        df, sets.select("tokens", F.col("id").alias("set_id")), ["tokens"]
    ).drop("tokens")


def _find_pairs_by_prefix(
    queries: DataFrame,
    sets: DataFrame,
    vocabulary: Vocabulary,
    find_hot_pairs: Callable[[Paths], DataFrame],
) -> Iterator[DataFrame]:
    """Yield each pair matched on common tokens once. ``find_hot_pairs`` returns those that share only a hot prefix."""
    sparse, hot = Paths(
        *(
            candidates.explode_prefix_tokens(side, vocabulary)
            for side in (queries, sets)
        ),
        vocabulary
    ).split()
    yield sparse.pairs(once=True)
    while hot:
        yield find_hot_pairs(hot)
        sparse, hot = hot.longer().split()
        yield sparse.pairs(once=True)
