"""Train a device category classifier on titles, using the search keywords that returned them as labels."""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.titles import title_words
from shelfgap.operators.columns import all_not_null
from shelfgap.operators.joins import join_lookup
from shelfgap.plans.learning.cross_fit import cross_fit
from shelfgap.reporting import write_report
from shelfgap.sources.tables import read_table
from shelfgap.workspace import new_scratch_dir, materialize

# Hash buckets per distinct word, enough to keep collisions rare.
FEATURES_PER_WORD = 16
HASH_SPACE_SIZE = 2**31 - 1

SMOOTHING = 0.1

CLASS_COLUMNS = ("market", "device_category")


def estimate_num_features(df: DataFrame) -> int:
    """Estimate the number of hash features needed, scaling with the size of the title vocabulary."""
    words = df.select(F.explode(title_words(F.col("title"))).alias("word"))
    return min(
        FEATURES_PER_WORD
        * max(1, words.agg(F.approx_count_distinct("word")).first()[0]),
        HASH_SPACE_SIZE,
    )


def build_label_index(devices: DataFrame) -> DataFrame:
    """Assign a zero-based ``label`` to each distinct market and category pair."""
    classes = sorted(devices.select(*CLASS_COLUMNS).distinct().collect())
    columns = {
        name: pa.array([row[name] for row in classes], pa.string())
        for name in CLASS_COLUMNS
    }
    labels = pa.array(range(len(classes)), pa.int32())
    return devices.sparkSession.createDataFrame(pa.table({**columns, "label": labels}))


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes over title words in any script. Training only requires counts and is robust to label noise.

    The model is stored as two DataFrames, so no single process has to hold the vocabulary in memory.

    Attributes:
        classes: Per class, the log ``prior``, the log likelihood of an ``unseen`` word, and the ``hash_space`` size.
        words: Per market and hashed word, a ``gains`` map from observed label to log-likelihood gain over an unseen word.
    """

    classes: DataFrame
    words: DataFrame

    @classmethod
    def train(
        cls, devices: DataFrame, classes: DataFrame, features: int
    ) -> "CategoryModel":
        """Train on the distinct ``(market, title, device_category)`` rows."""
        examples = (
            devices.join(F.broadcast(classes), list(CLASS_COLUMNS))
            .select("label", "title")
            .distinct()
        )
        examples = materialize(
            _featurize(examples, features).select("label", "features")
        )

        term_counts = (
            examples.select("label", F.explode("features").alias("feature"))
            .groupBy("label", "feature")
            .count()
        )
        gains = F.map_from_entries(
            F.collect_list(F.struct("label", F.log1p(F.col("count") / SMOOTHING)))
        )
        words = (
            term_counts.join(F.broadcast(classes), "label")
            .groupBy("market", "feature")
            .agg(gains.alias("gains"))
        )

        class_totals = examples.groupBy("label").agg(
            F.count("*").alias("titles"), F.sum(F.size("features")).alias("terms")
        )
        classes = classes.join(class_totals, "label", "left").select(
            *classes.columns,
            # Add-one smoothing lets a class be predicted even if it is absent from the training data.
            F.log(F.zeroifnull("titles") + 1 + SMOOTHING).alias("prior"),
            F.log(SMOOTHING / (F.zeroifnull("terms") + SMOOTHING * features)).alias(
                "unseen"
            ),
            F.lit(features).alias("hash_space"),
        )
        return cls(materialize(classes.coalesce(1)), materialize(words))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_category``, the most likely category in the row's market, to ``(market, title)`` rows."""
        classes = self.classes.collect()
        if not classes:
            return rows.withColumn("predicted_category", F.lit(None).cast("string"))
        titles = _featurize(
            rows.select("market", "title").distinct(), classes[0].hash_space
        )
        terms = titles.select(
            "market", "title", F.explode_outer("features").alias("feature")
        )

        def score_class(class_row: Row) -> Column:
            gain = F.zeroifnull(
                F.sum(F.try_element_at("gains", F.lit(class_row.label)))
            )
            # Round so that floating-point summation order doesn't affect tie-breaking.
            score = F.round(
                class_row.prior + class_row.unseen * F.count("feature") + gain, 9
            )
            scored_category = F.struct(
                score.alias("score"),
                F.lit(class_row.device_category).cast("string").alias("category"),
            )
            return F.when(F.col("market") == class_row.market, scored_category)

        predicted_category = F.array_max(F.array(*map(score_class, classes)))[
            "category"
        ].alias("predicted_category")
        terms_by_title = join_lookup(
            terms, self.words.hint("merge"), ["market", "feature"], "left"
        ).groupBy("market", "title")
        return join_lookup(
            rows,
            terms_by_title.agg(predicted_category).hint("merge"),
            ["market", "title"],
            "left",
        )

    def save(self, location: str) -> None:
        """Save the model to ``location``, which must not already exist."""
        self.classes.write.parquet(f"{location}/classes")
        self.words.write.parquet(f"{location}/words")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "CategoryModel":
        """Load a saved model from ``location``."""
        return cls(
            spark.read.parquet(f"{location}/classes"),
            spark.read.parquet(f"{location}/words"),
        )


def _featurize(df: DataFrame, features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=features, binary=True
    )
    hashed_df = hashing_tf.transform(
        df.withColumn("words", title_words(F.col("title")))
    )
    return hashed_df.select(
        *df.columns, F.unwrap_udt("hashed")["indices"].alias("features")
    )


def learn_categories(devices: DataFrame, out: str) -> DataFrame:
    """Save a model under ``out`` and return out-of-fold predictions for rows with a title. Folds are split by title."""
    titled_df = devices.where(all_not_null("title")).select(
        "row_id", *CLASS_COLUMNS, "title"
    )
    train_fn = partial(
        CategoryModel.train,
        classes=build_label_index(titled_df),
        features=estimate_num_features(titled_df),
    )
    predictions = cross_fit(titled_df, train_fn, ["title"], f"{out}/model")
    is_correct = F.col("predicted_category") == F.col("device_category")
    accuracy = predictions.groupBy("market").agg(
        F.avg(is_correct.cast("int")).alias("accuracy")
    )
    write_report("Held-out titles", accuracy, f"{out}/held_out")
    return predictions.drop("title")


def learned_device_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each search result from its title."""
    return learn_categories(
        read_table(spark, data_dir, "device_products"),
        new_scratch_dir(spark, "category-model"),
    )
