import random
import zlib

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.llm.test_packing import expected_chunks, validate_and_count_sequences
from tests.llm.test_quality import LABELS, generate_labelled_rows


def write_tables(spark, output_dir, rows, labels):
    docs_df = make_documents_df(spark, rows)
    renamed_df = docs_df.toDF(
        *(
            f"{name}_{i}" if name != name.lower() else name
            for i, name in enumerate(docs_df.columns)
        )
    )
    renamed_df.write.parquet(str(output_dir / "documents.parquet"))
    spark.createDataFrame(labels, LABELS).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, byte_tokenizer):
    rng = random.Random(24)
    rows = generate_labelled_rows(25, 300)
    bodies = [generate_prose(rng, 100).replace("\n", " ") for _ in range(5)]
    footer = "\nSan dor kalo miru tebel figu."
    # The hex string is a fake credential.
    injected = [
        bodies[0] + footer,
        bodies[1] + footer,
        bodies[2] + footer,
        bodies[3],
        bodies[3] + " Ka.",
        f"{bodies[4]} {'ab' * 8} lo.",
    ]
    cleaned = {
        400: bodies[0],
        401: bodies[1],
        402: bodies[2] + footer,
        403: bodies[3],
        405: f"{bodies[4]} [REDACTED] lo.",
    }
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in rows]
    input_dir = write_tables(
        spark, tmp_path, [*rows, *enumerate(injected, 400)], labels
    )

    packed_rows = corpus_pipeline.run(spark, input_dir).collect()
    expected = expected_chunks(
        [*(row for row in rows if row[0] % 4), *cleaned.items()], byte_tokenizer, 2048
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert validate_and_count_sequences(packed_rows, 2048) < len(packed_rows) / 4


def test_unlabelled_edge_cases_produce_one_row_per_doc_id(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, EDGE_CASE_ROWS, [])
    )
    assert sorted(row.doc_id for row in packed_df.collect()) == [
        -7,
        9001,
        9002,
        9003,
        9004,
        9005,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
