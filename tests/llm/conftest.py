import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfgap.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from shelfgap.llm.tokenizing import tokenizer_path
from shelfgap.sources.tables import read_table
from tests.llm.corpora import make_documents_df


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def standard_texts(spark: SparkSession, data_dir: str) -> dict[int, str]:
    return dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])
