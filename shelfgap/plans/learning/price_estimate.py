"""Estimate a fair price from the title, to impute missing prices and detect outliers."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.titles import title_words
from shelfgap.operators.columns import all_not_null
from shelfgap.operators.joins import join_lookup
from shelfgap.plans.learning.cross_fit import cross_fit
from shelfgap.plans.matching.catalogs import read_products
from shelfgap.reporting import check_convergence, write_report
from shelfgap.workspace import new_scratch_dir, materialize, materialize_with_stats

# The L2 penalty, summed over all examples. Roughly equivalent to one extra title in which the word had no effect.
REGULARIZATION_STRENGTH = 5.0
MOST_PASSES = 300

# Vocabulary size of the coefficient vector, which the solver keeps on the driver. Rarer words' weights go in a DataFrame.
VECTOR_WORDS = 1 << 14
# Convergence tolerance for the rare-word weights, as the mean absolute update per iteration.
SETTLED = 0.002

# Log prices are clipped to plus or minus this limit so that every estimate is finite and positive.
LOG_PRICE_LIMIT = 700.0


@dataclass(frozen=True)
class PriceModel:
    """A ridge regression of log price on the market and all title words, each with a multiplicative effect on price.

    Uses Huber loss so that a misparsed price such as 0.1299 can't skew a word's weight.

    Attributes:
        stages: The fitted regression pipeline for the most frequent words.
        rare_words: ``(word, weight)`` rows for all other words, fitted to the residuals of ``stages``.
    """

    stages: PipelineModel
    rare_words: DataFrame

    @classmethod
    def train(cls, products: DataFrame) -> "PriceModel":
        """Train on the ``(market, title, listed_price)`` rows that have a non-null price."""
        priced_df = _with_words(products.where(all_not_null("listed_price")))
        examples = materialize(
            priced_df.select("words", F.log("listed_price").alias("label"))
        )
        num_examples = examples.count()
        if not num_examples:
            # Use one dummy example so the fit is defined even if no row has a price.
            examples = products.sparkSession.range(1).select(
                F.lit([""]).alias("words"), F.lit(0.0).alias("label")
            )
        regression = LinearRegression(
            loss="huber",
            regParam=REGULARIZATION_STRENGTH / max(num_examples, 1),
            standardization=False,
            maxIter=MOST_PASSES,
            tol=1e-4,
        )
        vectorizer = CountVectorizer(
            inputCol="words", outputCol="features", vocabSize=VECTOR_WORDS, binary=True
        )
        stages = Pipeline(
            stages=[
                vectorizer.setMinDF(_get_min_document_frequency(examples)),
                regression,
            ]
        ).fit(examples)
        check_convergence(
            "price model", stages.stages[-1].summary.totalIterations, MOST_PASSES
        )
        return cls(stages, _fit_rare_words(stages, examples))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``estimated_price``, in the market's currency, to ``(market, title)`` rows."""
        titles = _with_words(rows.select("market", "title").distinct())
        terms = join_lookup(
            _explode_rare_words(self.stages, titles),
            self.rare_words.hint("merge"),
            ["word"],
        )
        rare_effects = terms.groupBy("market", "title").agg(
            F.sum("weight").alias("rare_effect")
        )
        enriched_df = join_lookup(
            rows, rare_effects.hint("merge"), ["market", "title"], "left"
        )
        predictions = self.stages.transform(_with_words(enriched_df))
        log_price = F.col("prediction") + F.zeroifnull("rare_effect")
        log_price = F.least(
            F.greatest(log_price, F.lit(-LOG_PRICE_LIMIT)), F.lit(LOG_PRICE_LIMIT)
        )
        return predictions.select(
            *rows.columns, F.exp(log_price).alias("estimated_price")
        )

    def save(self, location: str) -> None:
        """Save the model to ``location``, which must not already exist."""
        self.stages.save(location)
        self.rare_words.write.parquet(f"{location}/rare_words")

    @classmethod
    def load(cls, location: str) -> "PriceModel":
        """Load a saved model from ``location``."""
        return cls(
            PipelineModel.load(location),
            SparkSession.active().read.parquet(f"{location}/rare_words"),
        )


def _get_min_document_frequency(examples: DataFrame) -> int:
    """Return the vocabulary's minimum document frequency, chosen so that equally frequent words are treated alike."""
    word_counts = (
        examples.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    top_counts = (
        word_counts.select("count").orderBy(F.desc("count")).limit(VECTOR_WORDS + 1)
    )
    num_words, min_count, max_count = top_counts.agg(
        F.count("*"), F.min("count"), F.max("count")
    ).first()
    return min(min_count + 1, max_count) if num_words > VECTOR_WORDS else 1


def _explode_rare_words(stages: PipelineModel, rows: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per out-of-vocabulary ``word``."""
    vocabulary = rows.sparkSession.createDataFrame(
        pa.table({"word": pa.array(stages.stages[0].vocabulary, pa.string())})
    )
    terms = rows.withColumn("word", F.explode("words")).drop("words")
    return join_lookup(terms, F.broadcast(vocabulary), ["word"], "left_anti")


def _fit_rare_words(stages: PipelineModel, examples: DataFrame) -> DataFrame:
    """Fit rare-word weights by iteratively reweighted least squares, using the main regression's loss and penalty.

    All weights are updated simultaneously. Each example's error is split among its rare words to prevent overshooting.
    """
    regression = stages.stages[-1]
    l2_penalty = REGULARIZATION_STRENGTH * regression.scale
    huber_threshold = regression.getEpsilon() * regression.scale
    residual = (F.col("label") - F.col("prediction")).alias("residual")
    residuals_df = stages.transform(examples).select(
        F.monotonically_increasing_id().alias("example"), residual, "words"
    )
    terms = materialize(_explode_rare_words(stages, residuals_df))
    weighted_terms = terms.withColumn("weight", F.lit(0.0))
    if terms.isEmpty():
        return weighted_terms.select("word", "weight")

    example_window = Window.partitionBy("example")
    error_columns = {
        "error": F.col("residual") - F.sum("weight").over(example_window),
        "shares": F.count("*").over(example_window),
    }
    huber_weight = huber_threshold / F.greatest(F.abs("error"), F.lit(huber_threshold))
    word_weight = F.max("weight")
    step = (F.sum(huber_weight * F.col("error")) - l2_penalty * word_weight) / (
        F.sum(huber_weight * F.col("shares")) + l2_penalty
    )
    iterations = 0
    while iterations < MOST_PASSES:
        weights_df = (
            weighted_terms.withColumns(error_columns)
            .groupBy("word")
            .agg((word_weight + step).alias("weight"), step.alias("step"))
        )
        weights_df = materialize_with_stats(weights_df)
        if weights_df.agg(F.avg(F.abs("step"))).first()[0] < SETTLED:
            break
        weighted_terms = join_lookup(terms, weights_df.hint("merge"), ["word"])
        iterations += 1
    check_convergence("price model of rare words", iterations, MOST_PASSES)
    return weights_df.drop("step")


def _with_words(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "words",
        F.array_append(
            title_words(F.col("title")), F.concat(F.lit("market="), "market")
        ),
    )


def learn_prices(products: DataFrame, out: str) -> DataFrame:
    """Save a model under ``out`` and return an out-of-fold price estimate for every product."""
    listed_price = F.when(F.col("price") > 0, F.col("price"))
    df = products.select(
        F.col("id").alias("row_id"),
        "market",
        "title",
        listed_price.alias("listed_price"),
    )
    estimates = cross_fit(df, PriceModel.train, ["row_id"], f"{out}/model")
    abs_log_error = F.abs(F.log(F.col("estimated_price") / F.col("listed_price")))
    metrics = estimates.agg(
        F.percentile_approx(abs_log_error, 0.5).alias("median_log_error")
    )
    write_report("Held-out prices", metrics, f"{out}/held_out")
    return estimates.drop("title")


def learned_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed and estimated price for each catalogue row."""
    return learn_prices(
        read_products(spark, data_dir), new_scratch_dir(spark, "price-model")
    )
