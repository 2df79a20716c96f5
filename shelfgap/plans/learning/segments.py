"""Discover product segments among the listings that the category rules classify as Other.

Titles are translated to English and clustered on all their words. Cluster profiles are stored as tables rather than
fixed-length vectors, so the vocabulary size is unbounded and the number of segments is determined by the data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.labels import OTHER, rule_based_category
from shelfgap.functions.titles import ARABIC_TERM, normalize_title, title_words
from shelfgap.operators.columns import all_not_null
from shelfgap.operators.dedupe import last_per_key, top_per_key
from shelfgap.operators.joins import fits_broadcast, join_lookup, estimate_row_bytes
from shelfgap.operators.ordered import add_ordered_id
from shelfgap.plans.lake.listings import read_listings, with_prices
from shelfgap.plans.learning.match_decision import TOKEN_PATTERNS
from shelfgap.plans.learning.translations import suggest_translations
from shelfgap.reporting import check_convergence
from shelfgap.workspace import materialize, materialize_with_stats, task_count_for_rows

# A segment is pruned if the cosine similarity between its profile and a larger segment's reaches this threshold.
SIMILARITY_THRESHOLD = 0.25
# A word enters a segment's profile only if the segment has at least this fraction of the titles containing it.
MIN_WORD_SHARE = 0.01
# Convergence tolerance: stop once an iteration reassigns at most this fraction of the titles.
SETTLED = 0.03
MOST_PASSES = 20

# Titles scored per task. The join can fan out each word to as many as 100 segments.
TITLES_PER_TASK = 20_000

NUM_KEYWORDS = 5

# Segment id for titles that share no word with any other title.
UNASSIGNED_SEGMENT_ID = 0


def build_listing_glossary(listings: DataFrame) -> DataFrame:
    """Learn translations from Arabic and English titles that share an ASIN or their first model code."""
    titles = listings.where(all_not_null("title")).select("asin", "title").distinct()
    model_code = F.nullif(
        F.regexp_extract(F.lower("title"), TOKEN_PATTERNS["codes"], 1), F.lit("")
    )
    keyed_titles = titles.select(
        "title",
        F.explode(F.array_compact(F.array("asin", model_code))).alias("product"),
    )
    is_arabic = F.col("title").rlike(ARABIC_TERM)
    longest_title = F.max_by("title", F.struct(F.length("title"), "title"))
    english_titles = (
        keyed_titles.where(~is_arabic)
        .groupBy("product")
        .agg(longest_title.alias("us_title"))
    )
    pairs = join_lookup(keyed_titles.where(is_arabic), english_titles, ["product"])
    return suggest_translations(
        pairs.select(F.col("title").alias("ksa_title"), "us_title").distinct()
    )


def get_uncategorized_titles(listings: DataFrame) -> DataFrame:
    """Return distinct uncategorized titles with their listing count, geometric mean price and translated words."""
    titles = with_prices(
        listings.where(all_not_null("title")).where(
            rule_based_category(F.col("title")) == OTHER
        )
    ).groupBy("title")
    titles = titles.agg(
        F.count("*").alias("listings"),
        F.exp(F.avg(F.log("price_sar"))).alias("price_sar"),
    )
    titles = materialize(titles.withColumn("id", F.monotonically_increasing_id()))
    terms = titles.select(
        "id",
        F.explode_outer(title_words(normalize_title(F.col("title")))).alias("term"),
    )
    translated = join_lookup(
        terms, build_listing_glossary(listings), ["term"], "left"
    ).groupBy("id")
    words = translated.agg(
        F.collect_set(F.coalesce("translation", "term")).alias("words")
    )
    return materialize(titles.join(words, "id"))


def assign_segments(titles: DataFrame) -> DataFrame:
    """Cluster the titles and add a ``segment_id``, numbered by descending segment size.

    Each title's segment is initialized from its median-frequency word, which tends to name the product type rather
    than a colour or a specific model, so even small groups start with their own segment. Each iteration then prunes
    segments that are similar to a larger one and reassigns every title to the nearest remaining segment.
    """
    terms = titles.select("id", F.explode("words").alias("word"))
    shared_words = (
        terms.groupBy("word")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    words_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "word")))
    members = (
        join_lookup(terms, shared_words, ["word"])
        .groupBy("id")
        .agg(words_by_frequency.alias("terms"))
    )
    members = materialize_with_stats(
        members.withColumn("segment", F.expr("terms[int(size(terms) / 2)].word"))
    )

    num_titles, iteration = members.count(), 0
    while iteration < MOST_PASSES:
        assignments = members.join(
            _nearest_segments(members, num_titles), "id", "left"
        ).withColumn("before", F.col("segment"))
        members = materialize_with_stats(
            assignments.withColumn("segment", F.coalesce("nearest", "segment")).drop(
                "nearest"
            )
        )
        if (
            members.where(F.col("segment") != F.col("before")).count()
            <= SETTLED * num_titles
        ):
            break
        iteration += 1
    check_convergence("segmentation", iteration, MOST_PASSES)

    segment_ids = add_ordered_id(
        members.groupBy("segment").count(), [F.desc("count"), "segment"], "place"
    )
    assigned = join_lookup(members, segment_ids, ["segment"]).select(
        "id", (F.col("place") + 1).alias("segment_id")
    )
    return materialize(
        titles.join(assigned, "id", "left").fillna(
            {"segment_id": UNASSIGNED_SEGMENT_ID}
        )
    )


def _nearest_segments(members: DataFrame, titles: int) -> DataFrame:
    """Find each title's ``nearest`` segment by cosine similarity, excluding segments similar to a larger one."""
    terms = members.select("id", "segment", F.inline("terms"))
    word_counts = terms.groupBy("segment", "word", "holders").count()
    segment_sizes = members.groupBy("segment").agg(F.count("*").alias("size"))
    # Weight each word by its in-segment frequency minus its overall frequency. A single occurrence counts as noise.
    profiles = materialize(
        join_lookup(
            word_counts.where(F.col("count") >= MIN_WORD_SHARE * F.col("holders")),
            segment_sizes,
            ["segment"],
        )
        .withColumn(
            "weight",
            (F.col("count") - 1) / F.col("size") - F.col("holders") / max(titles, 1),
        )
        .where(F.col("weight") > 0)
    )
    norms = profiles.groupBy("segment").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    profiles = join_lookup(profiles, norms, ["segment"]).select(
        "word",
        F.struct("size", "segment").alias("rank"),
        (F.col("weight") / F.col("length")).alias("weight"),
    )
    redundant_segments = (
        profiles.join(profiles.toDF("word", "other_rank", "other_weight"), "word")
        .where(F.col("other_rank") > F.col("rank"))
        .groupBy("rank", "other_rank")
        .agg(F.sum(F.col("weight") * F.col("other_weight")).alias("cosine"))
        .where(F.col("cosine") >= SIMILARITY_THRESHOLD)
    )
    active_profiles = materialize(
        profiles.join(redundant_segments, "rank", "left_anti").select(
            "word", "rank.segment", "weight"
        )
    )
    is_broadcastable = active_profiles.agg(
        fits_broadcast(estimate_row_bytes("word", "segment"))
    ).first()[0]
    words = members.select("id", "terms.word").repartition(
        task_count_for_rows(members.sparkSession, titles, TITLES_PER_TASK), "id"
    )
    words = words.withColumn("word", F.explode("word"))
    scores = join_lookup(
        words,
        active_profiles.hint("broadcast" if is_broadcastable else "merge"),
        ["word"],
    )
    scores = scores.groupBy("id", "segment").agg(
        F.round(F.sum("weight"), 9).alias("score")
    )
    return last_per_key(scores, ["id"], ["score", "segment"]).select(
        "id", F.col("segment").alias("nearest")
    )


def describe_segments(members: DataFrame) -> DataFrame:
    """Summarize each segment: size, median price, top title and keywords (frequent in it, rare elsewhere)."""
    word_counts = (
        members.select("segment_id", F.explode("words").alias("word"))
        .groupBy("segment_id", "word")
        .count()
    )
    word_totals = word_counts.groupBy("word").agg(F.sum("count").alias("overall"))
    distinctiveness = F.col("count") / F.col("overall") * F.col("count")
    keywords = (
        top_per_key(
            word_counts.join(word_totals, "word"),
            ["segment_id"],
            [distinctiveness.desc(), "word"],
            NUM_KEYWORDS,
        )
        .groupBy("segment_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "keywords"
            )
        )
    )
    segment_stats = members.groupBy("segment_id").agg(
        F.count("*").alias("titles"),
        F.sum("listings").alias("listings"),
        F.round(F.percentile_approx("price_sar", 0.5), 2).alias("typical_price_sar"),
        F.max_by("title", F.struct("listings", "title")).alias("top_title"),
    )
    return segment_stats.join(keywords, "segment_id", "left").withColumn(
        "keywords", F.concat_ws(" ", "keywords")
    )


def learned_product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster uncategorized listings and summarize each segment so that a category rule can be written for it."""
    return describe_segments(
        assign_segments(get_uncategorized_titles(read_listings(spark, data_dir)))
    )
