"""Encode token sets as rare and common tokens, based on document frequency in the indexed catalogue."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.dedupe import top_per_key
from shelfgap.operators.joins import fits_broadcast, join_lookup, estimate_row_bytes
from shelfgap.workspace import materialize, task_count_for_rows

# Columns that store a set's bitmap, one 64-bit word each.
BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]

# Common tokens are intersected by code: the token's hash, with its weight stored in the lowest byte.
MAX_WEIGHT = 0xFF

# Number of sets whose tokens, prefixes and candidates a single task holds at a time.
SETS_PER_TASK = 25_000

# Column that stores a set's 128-bit digest.
DIGEST_COLUMN = "_digest"


@dataclass(frozen=True)
class Tuning:
    """Thresholds that control how a search splits work between strategies.

    Attributes:
        rare_holders: A token is rare if it appears in at most this many distinct indexed sets.
        direct_rows: Sets that share a prefix are paired directly if either side has at most this many rows.
    """

    rare_holders: int = 32
    direct_rows: int = 4096


def deduplicate_sets(sets: DataFrame, keep: int = 1) -> DataFrame:
    """Deduplicate rows by their tokens, retaining the ``keep`` lowest ids."""
    serialized = _serialize_tokens(sets.select("tokens", "id"))
    if keep == 1:
        return _deserialize_tokens(
            serialized.groupBy("tokens").agg(F.min("id").alias("id"))
        )
    return _deserialize_tokens(
        top_per_key(serialized, ["tokens"], ["id"], keep).drop("rank")
    )


def with_digest(sets: DataFrame) -> DataFrame:
    """Add ``DIGEST_COLUMN``, a join key that matches identical sets without shuffling their tokens."""
    return sets.withColumn(DIGEST_COLUMN, F.unhex(F.md5(F.to_json("tokens"))))


def set_tasks(sets: DataFrame) -> int:
    """Return the number of tasks needed to process these materialized sets."""
    return task_count_for_rows(sets.sparkSession, sets.count(), SETS_PER_TASK)


class Vocabulary:
    """Lookup of a catalogue's common tokens and optional token weights."""

    def __init__(
        self, sets: DataFrame, tuning: Tuning, weights: DataFrame | None = None
    ):
        terms = sets.select(F.explode("tokens").alias("token"))
        common = (
            terms.groupBy("token")
            .agg(F.count("*").alias("holders"))
            .where(F.col("holders") > tuning.rare_holders)
        )
        self.tuning = tuning
        self.weighted = weights is not None
        tokens = materialize(
            common.join(weights, "token", "full") if self.weighted else common
        )
        stats = tokens.agg(
            F.zeroifnull(F.max("holders")), fits_broadcast(estimate_row_bytes("token"))
        )
        self.most_holders, can_broadcast = stats.first()
        self._tokens = F.broadcast(tokens) if can_broadcast else tokens

    def encode(self, sets: DataFrame, renumber: bool = False) -> DataFrame:
        """Encode materialized sets for the similarity search, dropping empty sets.

        ``size`` is the total weight of a set's tokens and ``common_size`` is the weight of its common tokens.
        ``common`` lists the common tokens rarest first, ``BITMAP_COLUMNS`` hold up to one bit per unit of their
        weight, and ``rare`` lists the remaining tokens. ``renumber`` replaces the ids, which may be long strings,
        with numeric surrogate keys.
        """
        sets = _deserialize_tokens(
            _serialize_tokens(sets).repartition(set_tasks(sets), "id")
        )
        terms = join_lookup(
            sets.select("id", F.explode("tokens").alias("token")),
            self._tokens,
            ["token"],
            "left",
        )
        terms = terms.withColumn(
            "weight", F.coalesce("weight", F.lit(1)) if self.weighted else F.lit(1)
        )
        terms = terms.withColumns(
            {
                "code": F.xxhash64("token").bitwiseAND(~MAX_WEIGHT) + F.col("weight"),
                "bits": F.expr(
                    "shiftleft(shiftleft(1L, least(weight, 62)) - 1, pmod(hash(token), 64))"
                ),
                "word": F.pmod(
                    F.shiftright(F.hash("token"), 6), F.lit(len(BITMAP_COLUMNS))
                ),
            }
        )
        is_common = F.isnotnull("holders")
        term = F.struct("holders", "token", "code")
        encoded = terms.groupBy("id").agg(
            F.sum("weight").alias("size"),
            F.sort_array(F.collect_list("token")).alias("tokens"),
            F.collect_list(F.when(~is_common, term)).alias("rare"),
            F.sort_array(F.collect_list(F.when(is_common, term))).alias("common"),
            F.sum(F.when(is_common, F.col("weight"))).alias("common_size"),
            *(
                F.expr(
                    f"bit_or(if(holders IS NOT NULL AND word = {word}, bits, 0))"
                ).alias(name)
                for word, name in enumerate(BITMAP_COLUMNS)
            ),
        )
        if renumber:
            encoded = encoded.withColumn(
                "id", F.when(F.isnotnull("id"), F.monotonically_increasing_id())
            )
        return materialize(encoded)

    def weigh(self, codes: Column) -> Column:
        """Return the total weight of an array of token codes."""
        if not self.weighted:
            return F.size(codes).cast("long")
        return F.aggregate(
            codes,
            F.lit(0).cast("long"),
            lambda acc, code: acc + code.bitwiseAND(MAX_WEIGHT),
        )


def _serialize_tokens(sets: DataFrame) -> DataFrame:
    """Serialize tokens to JSON to reduce shuffle size.

    JSON takes less than half the space of an array, which pads each token and stores its offset.
    """
    return sets.withColumn("tokens", F.to_json("tokens"))


def _deserialize_tokens(texts: DataFrame) -> DataFrame:
    return texts.withColumn("tokens", F.from_json("tokens", "array<string>"))
