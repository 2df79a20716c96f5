"""Threshold similarity join that returns pairs of groups instead of enumerating every pair of sets.

Most similar titles match only on words shared by thousands of titles, so the pair count grows quadratically with the
catalogue. A set's signature consists of its size and its common tokens. Sets with the same signature form a group, and
two groups are scored on their common tokens alone. Pairs that also share a rare token score higher; each rare token
yields a bounded number of them per set, and they are emitted as pairs of singleton groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.titles import jaccard_from_sizes
from shelfgap.operators.columns import union_by_name
from shelfgap.operators.joins import join_lookup
from shelfgap.operators.similarity.candidates import prefix_partner_columns
from shelfgap.operators.similarity.nearest import TILED_TUNING
from shelfgap.operators.similarity.pairs import similar_pairs
from shelfgap.workspace import run_in_parallel, materialize_with_stats

# A token is rare if it appears in at most this many sets on at least one side.
MAX_RARE_TOKEN_FREQUENCY = 256

# Set on every signature hash so that it cannot collide with the id of a singleton group.
SIGN_BIT = -(1 << 63)


def similar_groups(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    rare_holders: int = MAX_RARE_TOKEN_FREQUENCY,
) -> tuple[DataFrame, DataFrame]:
    """Return pairs ``(group, partner_group, score)`` and members ``(id, group)`` for two inputs with disjoint ids.

    A left and a right set meet the threshold if and only if they belong to paired groups, and their score is the
    maximum over those pairs. ``rare_holders`` only shifts work between signature groups and singleton groups.
    """
    sets = _build_signatures(left, right, rare_holders)
    signature_pairs, rare_pairs = run_in_parallel(
        sets.sparkSession,
        lambda: materialize_with_stats(_find_pairs_by_signature(sets, threshold)),
        lambda: materialize_with_stats(_find_pairs_by_rare_token(sets, threshold)),
    )
    members = sets.select("id", F.explode(F.array("group", "own_group")).alias("group"))
    return union_by_name([signature_pairs, rare_pairs]), members


def _build_signatures(
    left: DataFrame, right: DataFrame, rare_holders: int
) -> DataFrame:
    """Split each set's tokens into ``rare`` and ``common``, and assign its signature and singleton groups.

    Tokens that appear on only one side are dropped.
    """
    sides = ((left, True), (right, False))
    sets = union_by_name(
        [
            df.select("id", "tokens", F.lit(is_left).alias("is_left"))
            for df, is_left in sides
        ]
    )
    terms = sets.select("id", "is_left", F.size("tokens").alias("size"), "tokens")
    terms = terms.select("id", "is_left", "size", F.explode("tokens").alias("token"))
    min_frequency = F.least(F.count_if("is_left"), F.count_if(~F.col("is_left")))
    shared_tokens = materialize_with_stats(
        terms.groupBy("token").agg(min_frequency.alias("holders")).where("holders > 0")
    )
    is_rare = F.col("holders") <= rare_holders
    token = F.col("token")
    sets = join_lookup(terms, shared_tokens, ["token"]).groupBy("id", "is_left", "size")
    sets = sets.agg(
        F.collect_list(F.when(is_rare, token)).alias("rare"),
        F.sort_array(F.collect_list(F.when(~is_rare, token))).alias("common"),
    )
    group_id = F.xxhash64("is_left", "size", "common").bitwiseOR(SIGN_BIT)
    return materialize_with_stats(
        sets.withColumns(
            {"group": group_id, "own_group": F.monotonically_increasing_id()}
        )
    )


def _find_pairs_by_signature(sets: DataFrame, threshold: float) -> DataFrame:
    signatures = sets.where(F.size("common") / F.col("size") >= threshold)
    signatures = signatures.select(
        F.col("group").alias("id"), "is_left", "size", "common"
    ).distinct()
    # Pad each signature to its set size. Padding tokens contain a space, so they cannot collide with real tokens.
    padding = F.expr(
        "transform(array_repeat(id, size - size(common)), (id, n) -> concat_ws(' ', id, n))"
    )
    signatures = signatures.select(
        "id", "is_left", F.sort_array(F.concat("common", padding)).alias("tokens")
    )
    pairs = similar_pairs(
        *_split_sides(materialize_with_stats(signatures)), threshold, TILED_TUNING
    )
    return pairs.select(
        F.col("id").alias("group"), F.col("partner_id").alias("partner_group"), "score"
    )


def _find_pairs_by_rare_token(sets: DataFrame, threshold: float) -> DataFrame:
    bitmap = F.expr(
        "aggregate(concat(rare, common), 0L, (bits, token) -> bits | 1L << pmod(hash(token), 64))"
    )
    sets = sets.withColumns(
        {
            "bits": bitmap,
            "usable": F.size("rare") + F.size("common"),
            "group": F.col("own_group"),
        }
    )
    terms = sets.select(
        "is_left",
        "group",
        "size",
        "usable",
        "bits",
        "common",
        F.explode("rare").alias("token"),
    )
    left, right = _split_sides(terms)
    sizes = F.col("size"), F.col("partner_size")
    # Bitmap filter: each bit set on only one side implies a token that the pair does not share.
    max_overlap = F.expr(
        "shiftright(usable + partner_usable - bit_count(bits ^ partner_bits), 1)"
    )
    pairs = join_lookup(
        left.hint("merge"), prefix_partner_columns(right, "token"), ["token"]
    )
    pairs = pairs.where(jaccard_from_sizes(max_overlap, *sizes) >= threshold).groupBy(
        "group", "partner_group", *sizes
    )
    overlap = F.count("*") + F.max(
        F.size(F.array_intersect("common", "partner_common"))
    )
    pairs = pairs.agg(jaccard_from_sizes(overlap, *sizes).alias("score"))
    return pairs.where(F.col("score") >= threshold).select(
        "group", "partner_group", "score"
    )


def _split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where("is_left").drop("is_left"), df.where("NOT is_left").drop("is_left")
