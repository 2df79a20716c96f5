"""The two ways of pairing encoded sets: by the short lists of rare tokens, and by paths of common tokens.

Queries carry the score to reach in the column ``floor``. Each way gives rows ``(id, partner_id, shared,
score)``. Paths look only at common tokens, so they may understate a pair's overlap, but never overstate it.
With ``broadcast``, which ``are_few`` must have allowed, the queries go to the short lists, which aren't shuffled.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.titles import jaccard_from_sizes
from shelfgap.operators.columns import compute_once, union_by_name
from shelfgap.operators.dedupe import top_per_key
from shelfgap.operators.joins import ROW_BYTES, fits_broadcast, join_lookup
from shelfgap.operators.similarity import tiles
from shelfgap.operators.similarity.encoding import (
    BITMAP_COLUMNS,
    MAX_WEIGHT,
    Vocabulary,
    set_tasks,
)
from shelfgap.workspace import run_in_parallel, materialize, task_count_for_rows

# Of sets that share the same tokens with a query, the smallest scores highest; ties go to the lowest id.
SMALLEST_FIRST = ("size", "id")


def prefix_partner_columns(rows: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix all columns but the join keys, to tell the indexed side of a pair from the query side."""
    return rows.toDF(
        *(name if name in join_keys else f"partner_{name}" for name in rows.columns)
    )


def with_min_score(sets: DataFrame, floor: float) -> DataFrame:
    """Give all sets the same score to reach."""
    return sets.withColumn("floor", F.lit(floor))


def scored(pairs: DataFrame) -> DataFrame:
    """The pairs whose ``shared`` weight gives a score that reaches their floor."""
    score = _score(F.col("shared"))
    return pairs.where(score >= F.col("floor")).select(
        "id", "partner_id", "shared", score.alias("score")
    )


def select_representatives(sets: DataFrame, keep: int) -> DataFrame:
    """Of sets with the same common tokens, the only ones that can win by common tokens alone."""
    return top_per_key(sets, ["common"], SMALLEST_FIRST, keep).drop("rank")


def truncated_posting_lists(
    sets: DataFrame, vocabulary: Vocabulary, seeds: int = 0
) -> DataFrame:
    """All holders of each rare token, and ``seeds`` holders of each common one.

    The latter give sets without a rare token their first partners, whose scores prune the rest of the search.
    """
    terms = _explode_blocking_tokens(sets)
    is_rare = F.col("rare_weight") > 0
    smallest = top_per_key(
        terms.where(~is_rare),
        ["token"],
        SMALLEST_FIRST,
        min(seeds, vocabulary.tuning.rare_holders),
    )
    holders = union_by_name([terms.where(is_rare), smallest.drop("rank")])
    return prefix_partner_columns(
        holders.select("token", "id", "size", "codes"), "token"
    )


def find_pairs_by_rare_tokens(
    queries: DataFrame,
    lists: DataFrame,
    vocabulary: Vocabulary,
    broadcast: bool = False,
) -> DataFrame:
    """All pairs that share a rare token and reach the floor, with their true scores.

    A pair meets once per rare token that it shares, so those are counted rather than carried along and
    intersected. A title that lists thousands of codes thus costs no more than its length.
    """
    probes = _explode_blocking_tokens(queries)
    pairs = join_lookup(F.broadcast(probes) if broadcast else probes, lists, ["token"])
    pairs = pairs.where(_score(F.least("size", "partner_size")) >= F.col("floor"))
    pair = ("id", "partner_id", "size", "partner_size", "floor")
    pairs = pairs.select(
        *pair, "rare_weight", _common_token_overlap(vocabulary).alias("common_weight")
    )
    shared = F.sum("rare_weight") + F.max("common_weight")
    return scored(
        pairs.repartition(set_tasks(queries), "id")
        .groupBy(*pair)
        .agg(shared.alias("shared"))
    )


def explode_prefix_tokens(sets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """A row for each common token of a set that could be the rarest which it shares with a partner."""
    start = ("common.code AS codes", "0L AS path", "0 AS passed", "0L AS matched")
    return _extend_prefixes(
        sets.selectExpr("id", "size", "floor", "common_size", *BITMAP_COLUMNS, *start),
        vocabulary,
    )


def trim_to_suffixes(steps: DataFrame, *extra: str) -> DataFrame:
    """The rows on paths with only the tokens that lie ahead. A pair that shares an earlier one meets on its path."""
    ahead = ("slice(codes, passed + 1, size(codes)) AS codes", "0 AS passed")
    return steps.selectExpr("id", "size", "floor", "path", "matched", *extra, *ahead)


def select_top_suffix_candidates(steps: DataFrame, keep: int) -> DataFrame:
    """Of a path's holders with the same tokens ahead, the only ones that can win on it, as ``remainders``."""
    return top_per_key(
        trim_to_suffixes(steps), ["path", "codes"], SMALLEST_FIRST, keep
    ).drop("rank")


@dataclass(frozen=True)
class Paths:
    """Queries (``probes``) and indexed sets (``holders``) on paths of one length.

    A row's ``path`` is a hash of the path's tokens and ``matched`` their weight. It has ``passed`` so many of its
    common tokens, ``bits_ahead`` is a bitmap of the others, and ``reach`` is the most that it can share on this path.

    With ``keep``, only so many best partners of each probe are wanted, and both sides are ``remainders``.
    """

    probes: DataFrame
    holders: DataFrame
    vocabulary: Vocabulary
    keep: int | None = None

    def split(self) -> tuple["Paths", "Paths | None"]:
        """The paths with a small side, and the crowded ones if there are any."""
        limit = self.vocabulary.tuning.direct_rows
        if self.vocabulary.most_holders <= limit:
            return self, None
        is_many = F.col("count") > limit
        probed = self.probes.groupBy("path").agg(
            F.count("*").alias("count"), F.min("floor").alias("floor")
        )
        busy = materialize(probed.where(is_many).drop("count"))
        if busy.isEmpty():
            return self, None
        crowds = materialize(
            self.holders.groupBy("path")
            .count()
            .where(is_many)
            .drop("count")
            .join(busy, "path")
        )
        if crowds.isEmpty():
            return self, None
        # From here on, a holder has to reach the least floor among the probes of its path.
        sides = (
            join_lookup(self.probes, crowds, ["path"], "left_semi"),
            join_lookup(self.holders.drop("floor"), crowds, ["path"]),
        )
        crowded = run_in_parallel(
            crowds.sparkSession, *(partial(materialize, side) for side in sides)
        )
        sparse = (
            join_lookup(side, crowds, ["path"], "left_anti")
            for side in (self.probes, self.holders)
        )
        return Paths(*sparse, self.vocabulary, self.keep), Paths(
            *crowded, self.vocabulary, self.keep
        )

    def longer(self) -> "Paths":
        """The same sets on the paths that continue these by one token."""
        probes, holders = (
            _extend_prefixes(side, self.vocabulary)
            for side in (self.probes, self.holders)
        )
        if self.keep:
            sides = trim_to_suffixes(probes), select_top_suffix_candidates(
                holders, self.keep
            )
            probes, holders = run_in_parallel(
                probes.sparkSession, *(partial(materialize, side) for side in sides)
            )
        return replace(self, probes=probes, holders=holders)

    def smallest_holders(self, keep: int) -> "Paths":
        """Only the holders that can win without sharing more than the path."""
        return replace(
            self,
            holders=top_per_key(self.holders, ["path"], SMALLEST_FIRST, keep).drop(
                "rank"
            ),
        )

    def pairs(self, once: bool = False) -> DataFrame:
        """The pairs on each path that reach the floor; with ``once``, only on the path of their rarest tokens."""
        if self.keep:
            return scored(tiles.find_top_k_pairs(self.probes, self.holders, self.keep))
        if once:
            sides = (
                trim_to_suffixes(side, "slice(codes, 1, passed) AS behind")
                for side in (self.probes, self.holders)
            )
            shared_before = self.vocabulary.weigh(
                F.array_intersect("behind", "partner_behind")
            )
            return scored(
                tiles.find_threshold_pairs(*sides).where(
                    shared_before == F.col("matched")
                )
            )
        # Size estimates ignore how many rows a set explodes into; the hint keeps them from causing a broadcast.
        pairs = self._meet(self.probes.hint("merge"), ["path"])
        return scored(
            compute_once(pairs, shared=_common_token_overlap(self.vocabulary))
        )

    def ending_pairs(self) -> DataFrame:
        """The pairs that share just the path and reach the floor. Sizes are in the join key, so no weaker ones meet."""
        matched, floor = F.col("matched"), F.col("floor")
        largest_partner = F.floor(matched / floor + 1e-6) + matched - F.col("size")
        probes = self.probes.where(matched / F.col("size") >= floor)
        probes = probes.withColumn(
            "partner_size", F.explode(F.sequence(matched, largest_partner))
        )
        pairs = self._meet(probes.hint("merge"), ["path", "partner_size"])
        return scored(
            pairs.where(_common_token_overlap(self.vocabulary) == matched).withColumn(
                "shared", matched
            )
        )

    def _meet(self, probes: DataFrame, keys: list[str]) -> DataFrame:
        # Every bit that only one side has stands for a unit of weight that the two don't share.
        unshared = " + ".join(
            f"bit_count({word} ^ partner_{word})" for word in BITMAP_COLUMNS
        )
        overall = f"shiftright(common_size + partner_common_size - ({unshared}), 1)"
        on_path = "shiftright(reach + partner_reach - bit_count(bits_ahead ^ partner_bits_ahead), 1)"
        most = F.expr(f"least(reach, partner_reach, {overall}, {on_path})")
        return join_lookup(
            probes, prefix_partner_columns(self.holders, "path"), keys
        ).where(_score(most) >= F.col("floor"))


def is_broadcastable(queries: DataFrame) -> bool:
    """Whether all the rows that these sets first explode into are small enough to broadcast."""
    row_bytes = 2 * ROW_BYTES + 8 * F.size("common").cast("long")
    terms = F.size("tokens") * row_bytes + F.octet_length(F.array_join("tokens", ""))
    return queries.agg(fits_broadcast(terms)).first()[0]


def _explode_blocking_tokens(sets: DataFrame) -> DataFrame:
    """One row for each rare token of a set, and one for the rarest of its common tokens."""
    leading = F.inline(F.concat("rare", F.slice("common", 1, 1)))
    terms = sets.withColumn("codes", F.col("common.code")).select(
        "id", "size", "floor", "codes", leading
    )
    return terms.withColumn(
        "rare_weight",
        F.col("code").bitwiseAND(MAX_WEIGHT) * F.isnull("holders").cast("int"),
    )


def _extend_prefixes(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    passed = F.col("passed")
    count = F.size("codes")
    code = F.expr("element_at(codes, passed)")
    ahead = "slice(codes, passed + 1, size(codes))"
    rest = vocabulary.weigh(F.expr(ahead)) if vocabulary.weighted else count - passed
    return (
        rows.where(passed < count)
        .withColumn("passed", F.explode(F.sequence(passed + 1, count)))
        .withColumns(
            {
                "path": F.xxhash64("path", code),
                "matched": F.col("matched") + code.bitwiseAND(MAX_WEIGHT),
            }
        )
        .withColumn("reach", F.col("matched") + rest)
        .where(F.col("reach") / F.col("size") >= F.col("floor"))
        .withColumn(
            "bits_ahead",
            F.expr(
                f"aggregate({ahead}, 0L, (bits, code) -> bits | 1L << int(code >>> 58))"
            ),
        )
    )


def _common_token_overlap(vocabulary: Vocabulary) -> Column:
    return vocabulary.weigh(F.array_intersect("codes", "partner_codes"))


def _score(shared: Column) -> Column:
    return jaccard_from_sizes(shared, F.col("size"), F.col("partner_size"))
