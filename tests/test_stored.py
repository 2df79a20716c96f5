from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfgap.operators.dedupe import last_per_key
from shelfgap.sources.exports import export
from shelfgap.sources.filesystem import SourceNotFoundError
from shelfgap.sources.stored import (
    MAX_PUSHDOWN_KEYS,
    GrowingTable,
    KeyedTable,
    StoredTable,
)
from shelfgap.sources.tables import spread
from shelfgap.workspace import new_scratch_dir, get_checkpoint_dir
from tests.builders import read_exported_rows, make_df
from tests.compare import assert_same_rows


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(SourceNotFoundError, match="No table"):
        StoredTable(spark, f"{tmp_path}/nothing").read()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(
            spark.range(100).where(
                F.assert_true(F.col("id") < 99, "stopped on purpose").isNull()
            )
        )
    assert StoredTable(spark, str(tmp_path)).read().count() == 3

    snapshot_df = table.read()
    assert table.replace(spark.range(5).toDF("other")).read().columns == ["other"]
    assert snapshot_df.count() == 3
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "00000001-full",
        "00000002-full",
    ]


def test_labeled_append_is_idempotent_and_evolves_schema(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).append(
        make_df(spark, [(1,)], "a int"), "first"
    )
    for _ in range(2):
        table.append(make_df(spark, [(2, "x")], "a int, b string"), "second")
    assert_same_rows(table.read().collect(), [(1, None), (2, "x")])


def test_growing_table_compacts_in_tiers_and_skips_duplicate_batches(spark, tmp_path):
    table = GrowingTable(spark, str(tmp_path), fan_in=2)
    folder_counts = []
    for batch_id in (0, 1, 2, 3, 4, 5, 1):
        folder_counts.append(
            len(
                table.append(
                    make_df(spark, [(batch_id,)], "a int"), f"feed-{batch_id}"
                ).folders()
            )
        )
    assert folder_counts == [1, 1, 2, 1, 2, 2, 2]
    assert all("-feed-" in folder for folder in table.folders())
    assert sorted([*table.folders(), *table.superseded_folders()]) == sorted(
        map(str, tmp_path.iterdir())
    )

    table.append(make_df(spark, [(6, "x")], "a int, b string")).append(
        make_df(spark, [(7,)], "a int"), "feed-7"
    )
    [folder] = table.folders()
    assert "feed" not in Path(folder).name, "it holds another writer's rows too"
    expected = [(batch_id, "x" if batch_id == 6 else None) for batch_id in range(8)]
    assert_same_rows(StoredTable(spark, str(tmp_path)).read().collect(), expected)


def test_interrupted_compaction_is_retried_without_data_loss(spark, tmp_path):
    location = f"{tmp_path}/log"
    StoredTable(spark, location).append(spark.range(2), "first").append(
        spark.range(3), "second"
    )
    table = GrowingTable(spark, location, fan_in=2)
    Path(location, "00000003-since00000001").mkdir()
    assert (len(table.folders()), table.read().count()) == (2, 5)
    table.append(spark.range(3), "second")
    assert (len(table.folders()), table.read().count()) == (1, 5)


def test_spread_repartitions_only_inputs_with_few_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr("shelfgap.sources.tables.TASK_BYTES", 100)
    single_file_df, multi_file_df = (
        StoredTable(spark, f"{tmp_path}/{n}").replace(spark.range(0, 999, 1, n)).read()
        for n in (1, 4)
    )
    assert spread(single_file_df).select(F.spark_partition_id()).distinct().count() == 4
    assert spread(multi_file_df) is multi_file_df
    monkeypatch.setattr("shelfgap.sources.tables.ROW_GROUP_BYTES", 1000)
    assert spread(single_file_df) is single_file_df


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        partial(last_per_key, keys=["key"], order=["seen"]),
        ["key"],
        max_parts=2,
    )
    for batch_id, rows in enumerate(
        [[("a", 2), ("b", 1)], [("a", 1)], [("b", 3)], [("c", 1)]]
    ):
        table.upsert(make_df(spark, rows, "key string, seen int"), f"batch{batch_id}")
    table.upsert(make_df(spark, [("a", 9)], "key string, seen int"), "batch1")
    assert len(table.folders()) == 2
    assert_same_rows(table.read().collect(), [("a", 2), ("b", 3), ("c", 1)])
    assert_same_rows(
        table.lookup(make_df(spark, [("b",), ("z",)], "key string")).collect(),
        [("b", 3)],
    )


def test_lookup_pushes_down_keys_to_skip_parquet_pages(spark, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(spark, str(tmp_path), lambda df: df, ["key"])
    table.replace(spark.range(400_000).select(F.col("id").cast("string").alias("key")))
    result_df = table.lookup(
        make_df(spark, [("7",), ("123456",), ("none",)], "key string")
    )
    assert sorted(result_df.collect()) == [("123456",), ("7",)]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000
    for num_keys in (MAX_PUSHDOWN_KEYS, MAX_PUSHDOWN_KEYS + 1):
        assert (
            table.lookup(
                spark.range(num_keys).select(F.col("id").cast("string").alias("key"))
            ).count()
            == num_keys
        )


def test_catalog_table_stays_readable_during_republish(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, f"{tmp_path}/it's here")
    original_sql = spark.sql
    row_counts = []
    table.publish(spark.range(2), "republished")

    def run_sql_and_record_count(statement):
        result = original_sql(statement)
        row_counts.append(spark.table("republished").count())
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_record_count)
    assert table.publish(spark.range(3), "republished").count() == 3
    assert row_counts and set(row_counts) <= {2, 3}


def test_publish_replaces_catalog_table_without_deleting_files(spark, tmp_path):
    spark.range(2).write.saveAsTable("published")
    for column in ("first", "second"):
        StoredTable(spark, str(tmp_path)).publish(
            spark.range(4).toDF(column), "published"
        )
        assert (spark.table("published").columns, spark.table("published").count()) == (
            [column],
            4,
        )
    [replaced_table] = spark.catalog.listTables(pattern="published_replaced_*")
    assert spark.table(replaced_table.name).count() == 2


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        "line\nbreak",
        "crlf\r\nbreak",
        "lone\rreturn",
        "  padded ",
        "back\\",
        "#1",
        "جوال 😀",
    ]
    table = export(make_df(spark, zip(texts), "text string").coalesce(1), str(tmp_path))
    assert [row["text"] for row in read_exported_rows(spark, tmp_path)] == texts
    assert [row.text for row in table.read().collect()] == texts


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_dir(session, "lake").startswith("hdfs:///shared/lake-")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_cluster_session({}))
