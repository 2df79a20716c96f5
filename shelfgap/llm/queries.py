"""Predefined queries that each apply one operator to a full standard table and report digests of its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.llm import (
    bm25,
    bpe,
    line_dedup,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_passages,
    secret_scan,
    token_counts,
)
from shelfgap.llm.corpus import (
    select_keyed_texts,
    select_exact_columns,
    select_texts,
    join_findings,
)
from shelfgap.llm.tokenizing import tokenizer_path
from shelfgap.sources.tables import read_table, spread
from shelfgap.workspace import materialize

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned across all cores even if it is a single small file."""
    return spread(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of each document whose id is divisible by 100."""
    docs = select_texts(read_documents(spark, data_dir))
    return bm25.search(
        materialize(bm25.build_index(docs)), docs.where(F.col("doc_id") % 100 == 0)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of strong findings, all ``spans``, and the linked finding count per document."""
    findings_df = secret_scan.find_secrets(read_documents(spark, data_dir))
    strong_spans = F.filter("spans", lambda span: ~span["is_weak"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *(count_spans(rule.name) for rule in secret_scan.STRONG_RULES),
        F.sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(strong_spans)).cast("long").alias("n_linked"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is the group's retained document."""
    return near_duplicates.near_duplicate_groups(read_documents(spark, data_dir))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes and spans removed as 400-byte repeats, and a digest of the remaining text, per document."""
    cleaned_df = repeated_passages.remove_repeated_passages(
        read_documents(spark, data_dir)
    )
    return cleaned_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quality ``score`` for every document, using a model trained without the ``held_out`` third."""
    statistics = materialize(
        quality.document_statistics(read_documents(spark, data_dir))
    )
    model = quality.fit_quality_model(statistics, read_training_labels(spark, data_dir))
    score = model.score(F.col("statistics"))
    scored_df = statistics.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding held-out documents."""
    return select_exact_columns(
        read_table(spark, data_dir, "labels"), "doc_id", "quality"
    ).where(~_is_held_out())


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = select_exact_columns(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    index = neighbours.build_vector_index(vectors)
    return neighbours.nearest_neighbours(
        index, vectors.where(F.col("vec_id") % 20 == 0)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode_documents(
        docs, tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of every document piece when packed into 2,048-token training sequences."""
    return packing_plan(read_documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Split and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = packing.split_into_pieces(docs, tokenizer_path(BYTE_TOKENIZER))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and its distribution across lines."""
    sections_df = token_counts.line_sections(read_documents(spark, data_dir))
    return token_counts.count_tokens(sections_df, tokenizer_path(BYTE_TOKENIZER))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line count, number of duplicate lines dropped, and a digest of the remaining text."""
    docs = read_documents(spark, data_dir)
    text = F.col("text")
    keep_bitmap = F.col("keep")
    joined_df = join_findings(
        select_keyed_texts(docs), line_dedup.build_keep_bitmaps(docs)
    )
    return joined_df.withColumn(
        "n_lines", F.size(line_dedup.split_lines(text)).cast("long")
    ).select(
        "doc_id",
        "n_lines",
        F.zeroifnull(F.col("n_lines") - line_dedup.kept_count(keep_bitmap)).alias(
            "n_dropped"
        ),
        F.sha2(F.coalesce(line_dedup.kept_text(text, keep_bitmap), text), 256).alias(
            "kept_sha256"
        ),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
