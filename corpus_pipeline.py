"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, updating ``n_chars`` where the text changed. Null and empty texts, duplicate rows and
empty tables are handled as documented in ``shelfgap.llm`` and each operator; rows without a ``doc_id`` are dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.llm import quality
from shelfgap.llm.line_dedup import remove_repeated_lines
from shelfgap.llm.near_duplicates import drop_near_duplicates
from shelfgap.llm.queries import packing_plan, read_documents, read_training_labels
from shelfgap.llm.secret_scan import redact_secrets
from shelfgap.workspace import new_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels`` in ``sf_dir``. Keep all if there are no labels."""
    model = quality.fit_quality_model(
        quality.document_statistics(docs), read_training_labels(spark, sf_dir)
    )
    return quality.filter_by_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but one. Documents left empty are retained."""
    return remove_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts without words never match, so they are retained."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. Documents without credentials are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk. An empty text counts as one token."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, materializing each stage in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
