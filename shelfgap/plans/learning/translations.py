"""Learn Arabic-to-English term translations from confirmed matches, to extend the hand-written list."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.titles import (
    arabic_terms,
    jaccard,
    normalize_title,
    tokenize,
    tokenize_normalized,
)
from shelfgap.operators.columns import all_not_null
from shelfgap.operators.dedupe import top_per_key
from shelfgap.operators.joins import join_lookup
from shelfgap.plans.learning.cross_fit import cross_fit
from shelfgap.plans.matching.catalogs import STRONG_MATCH_THRESHOLD
from shelfgap.plans.matching.scoring import read_reviews, score_pairs
from shelfgap.sources.stored import StoredTable
from shelfgap.workspace import new_scratch_dir, materialize

# Minimum support (distinct title pairs) and Dice coefficient for a suggested translation.
MIN_PAIRS = 2
MIN_DICE = 0.3


def get_confirmed_pairs(reviews: DataFrame) -> DataFrame:
    """Return the distinct title pairs labelled as the same product by majority vote."""
    votes = reviews.where(all_not_null("ksa_title", "us_title")).groupBy(
        "ksa_title", "us_title"
    )
    votes = votes.agg(F.avg(F.col("same_product").cast("int")).alias("approval"))
    return votes.where(F.col("approval") > 0.5).drop("approval")


def suggest_translations(pairs: DataFrame) -> DataFrame:
    """Suggest the highest-scoring English translation for each untranslated Arabic term.

    In a confirmed pair, the candidates are the US title's words that are missing from the Saudi title. Each term and
    candidate are scored by their Dice coefficient: twice the co-occurrence count over the sum of their own counts.
    """
    normalized = normalize_title(F.col("ksa_title"))
    us_only_tokens = F.array_except(
        tokenize(F.col("us_title")), tokenize_normalized(normalized)
    )
    unmatched_tokens = pairs.select(
        F.array_intersect(
            arabic_terms(F.col("ksa_title")), arabic_terms(normalized)
        ).alias("terms"),
        F.filter(us_only_tokens, lambda token: token.rlike(r"\A[a-z]+\z")).alias(
            "words"
        ),
    )
    unmatched_tokens = materialize(unmatched_tokens).where(F.size("terms") > 0)

    terms = unmatched_tokens.withColumn("term", F.explode("terms"))
    candidate_word = F.explode("words").alias("translation")
    term_counts = terms.groupBy("term").agg(F.count("*").alias("term_pairs"))
    word_counts = (
        unmatched_tokens.select(candidate_word)
        .groupBy("translation")
        .agg(F.count("*").alias("word_pairs"))
    )
    cooccurrences = (
        terms.select("term", candidate_word)
        .groupBy("term", "translation")
        .agg(F.count("*").alias("pairs"))
    )

    candidates = join_lookup(
        cooccurrences.where(F.col("pairs") >= MIN_PAIRS), term_counts, ["term"]
    )
    dice = 2 * F.col("pairs") / (F.col("term_pairs") + F.col("word_pairs"))
    scored = (
        join_lookup(candidates, word_counts, ["translation"])
        .withColumn("dice", dice)
        .where(dice >= MIN_DICE)
    )
    best_translations = top_per_key(
        scored, ["term"], [F.desc("dice"), "translation"], 1
    )
    return best_translations.select(
        "term", "translation", "pairs", "term_pairs", "dice"
    )


@dataclass(frozen=True)
class Glossary:
    """Learned translations, applied on top of the hand-written ones."""

    entries: DataFrame

    @classmethod
    def train(cls, reviews: DataFrame) -> "Glossary":
        """Learn a glossary from the confirmed pairs in ``reviews``."""
        return cls(materialize(suggest_translations(get_confirmed_pairs(reviews))))

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add each pair's baseline ``score`` and its ``new_score`` with the learned translations applied."""
        terms = reviews.select(
            "review_id", F.explode(arabic_terms(F.col("ksa_title"))).alias("term")
        )
        translations = join_lookup(terms, self.entries, ["term"]).groupBy("review_id")
        pairs = score_pairs(reviews).join(
            translations.agg(F.collect_set("translation").alias("words")),
            "review_id",
            "left",
        )
        new_score = jaccard(
            F.array_union("ksa_tokens", F.coalesce("words", "ksa_tokens")),
            F.col("us_tokens"),
        )
        return pairs.select(*reviews.columns, "score", new_score.alias("new_score"))

    def save(self, location: str) -> None:
        """Overwrite the table at ``location`` with the glossary entries."""
        StoredTable(self.entries.sparkSession, location).replace(self.entries)


def measure_gain(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Save a glossary under ``output_dir`` and report its effect on out-of-fold match scores, grouped by label."""
    rescored = cross_fit(
        reviews, Glossary.train, ["ksa_title"], f"{output_dir}/glossary"
    )
    return rescored.groupBy("same_product").agg(
        F.count("*").alias("pairs"),
        F.count_if(F.col("new_score") > F.col("score")).alias("raised_pairs"),
        F.avg("score").alias("avg_score_before"),
        F.avg("new_score").alias("avg_score_after"),
        F.count_if(F.col("score") >= STRONG_MATCH_THRESHOLD).alias("strong_before"),
        F.count_if(F.col("new_score") >= STRONG_MATCH_THRESHOLD).alias("strong_after"),
    )


def learned_term_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suggested additions to the translation list, with their support counts and Dice coefficients."""
    return suggest_translations(get_confirmed_pairs(read_reviews(spark, data_dir)))


def learned_translation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the suggested translations, which should raise scores more for true matches than for non-matches."""
    return measure_gain(
        read_reviews(spark, data_dir), new_scratch_dir(spark, "translations")
    )
