"""Test skew handling when duplicates of one row dominate a corpus. All texts and credentials are synthetic."""

import pytest
from pyspark.sql import functions as F

from shelfgap.llm.line_dedup import remove_repeated_lines
from shelfgap.llm.repeated_passages import remove_repeated_passages
from shelfgap.llm.secret_scan import redact_secrets

NUM_ROWS = 9000
SHARED_LINE = " ".join(f"word{number}" for number in range(70))


@pytest.mark.parametrize(
    "operator", [remove_repeated_lines, remove_repeated_passages, redact_secrets]
)
def test_heavily_duplicated_row_triggers_aqe_skew_join(spark, configure, operator):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    doc_id = F.when(F.col("id") < 40, F.col("id")).otherwise(0)
    text = F.format_string(f"{SHARED_LINE}\nkey %016x", doc_id)
    cleaned_df = operator(
        spark.range(0, NUM_ROWS, 1, 8).select(
            doc_id.alias("doc_id"), text.alias("text")
        )
    )

    assert len(cleaned_df.collect()) == NUM_ROWS
    assert "skew=true" in cleaned_df._jdf.queryExecution().executedPlan().toString()
