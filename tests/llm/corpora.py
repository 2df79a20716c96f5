"""Small corpora for the tests. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, plus two that differ from an input column only by case.
CONFLICTING_COLUMN_NAMES = (
    "text_hash keep spans score statistics label count start length ids piece offset component_id kept terms rank "
    "_extra_0 a.b TEXT Doc_Id"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n "),
    (None, "A row without an identifier, which is long enough to matter."),
    (9004, "The very same row, which the table holds twice over."),
    (9004, "The very same row, which the table holds twice over."),
    (9005, "One identifier."),
    (9005, "One identifier with\nanother text."),
    (-7, "Ünïcödé 😀 ΟΔΟΣ İstanbul 漢字\u00a0مرحبا e\u0301 \x00"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame in up to three partitions, with ``n_chars`` and the conflicting extra columns."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    extra_cols = (
        F.lit(name if i % 2 else None).cast("string").alias(name)
        for i, name in enumerate(CONFLICTING_COLUMN_NAMES)
    )
    return df.select("*", F.length("text").cast("long").alias("n_chars"), *extra_cols)


def normalize_rows(
    rows: Iterable[tuple[int | None, str | None]],
) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words with a skewed distribution: a few are frequent and most are rare."""
    syllables = "ka lo mi ru te san bel dor fi gu né ö".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate about ``num_words`` words, split into sentences and lines."""
    sentences = (
        " ".join(words(rng, rng.randint(4, 12))).capitalize()
        for _ in range(max(1, num_words // 8))
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_documents(
    result_df: DataFrame,
    input_df: DataFrame,
    expected: Iterable[tuple[int, str | None]],
) -> None:
    """Assert that the result has the input schema, the expected texts and lengths, and unchanged extra columns."""
    extra_values = [
        name if i % 2 else None for i, name in enumerate(CONFLICTING_COLUMN_NAMES)
    ]
    expected_rows = [
        (doc_id, text, None if text is None else len(text), *extra_values)
        for doc_id, text in expected
    ]
    assert result_df.dtypes == input_df.dtypes
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )
