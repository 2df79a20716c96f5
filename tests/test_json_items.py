"""Test JSON item parsing. The malformed documents are synthetic."""

import sys

from pyspark.sql import functions as F

from shelfgap.sources import json_items
from shelfgap.sources.json_items import (
    explode_items,
    enforce_column_limit,
    parse_documents,
)
from tests.builders import make_df


def parse(spark, bodies, **options):
    return parse_documents(
        make_df(spark, enumerate(bodies), "file int, body string"), **options
    )


def parse_cells(spark, body, **options):
    [item] = explode_items(parse(spark, [body], **options)).collect()
    return {key: cell and tuple(cell) for key, cell in item.cells.items()}


def test_file_status(spark):
    expected = {
        "": "invalid",
        " \n": "invalid",
        '[{"a": 1}': "invalid",
        '[{"a": 1}] trailing': "invalid",
        '[{"a": NaN}]': "invalid",
        "[{'a': 1}]": "invalid",
        "[" * 100_000: "invalid",
        "null": "no_list",
        '{"shopping": {"a": 1}}': "no_list",
        '{"Shopping": [{}]}': "no_list",
        '[1, null, [{}], "{}"]': "empty",
        '{"shopping": []}': "empty",
        '{"shopping": [{}]}': "ok",
    }
    documents = parse(spark, expected, envelope="shopping").orderBy("file").collect()
    assert (
        dict(zip(expected, (document.file_status for document in documents)))
        == expected
    )


def test_item_numbering_includes_skipped_elements(spark):
    [document] = parse(spark, ['[7, {"a": 1}, null, {}]']).collect()
    assert [item.item_no for item in document["items"]] == [2, 4]
    assert document.skipped_elements == 2


def test_values_preserve_source_text(spark):
    body = """[{"a": 1299.50, "b": 1e3, "c": 123456789012345678901234,
                "d": [1.0, "é\\"", {"x": null}], "e": null, "A": true}]"""
    assert parse_cells(spark, body) == {
        "a": ("number", "1299.50"),
        "b": ("number", "1e3"),
        "c": ("number", "123456789012345678901234"),
        "d": ("list", '[1.0,"é\\"",{"x":null}]'),
        "e": None,
        "A": ("boolean", "true"),
    }


def test_flattening_is_recursive_and_drops_empty_objects(spark):
    body = '[{"a": {"b": {"c": {"d": ""}}, "empty": {}, "none": null}}]'
    assert parse_cells(spark, body, flatten=True) == {
        "a.b.c.d": ("string", ""),
        "a.none": None,
    }


def test_unpaired_surrogate_is_replaced(spark):
    cells = parse_cells(spark, '[{"a": "x\\ud83d", "b": "\\ud83d\\ude00"}]')
    assert cells == {"a": ("string", "x\ufffd"), "b": ("string", "😀")}


def test_parsing_keeps_python_memory_bounded(spark, monkeypatch):
    parse_document = json_items._document

    def parse_with_allocation_count(*args):
        status, _, items = parse_document(*args)
        return status, sys.getallocatedblocks(), items

    monkeypatch.setattr(json_items, "_document", parse_with_allocation_count)
    body = "[" + ",".join(['{"title": "Smart TV", "price": 1299.50}'] * 100) + "]"
    parsed_df = parse_documents(
        spark.range(0, 1000, numPartitions=1).withColumn("body", F.lit(body))
    )
    item_count, allocation_growth = parsed_df.agg(
        F.sum(F.size("items")), F.max("skipped_elements") - F.min("skipped_elements")
    ).first()
    assert item_count == 100_000 and allocation_growth < 300_000


def test_column_limit_rejects_only_the_file_with_too_many_keys(spark, monkeypatch):
    monkeypatch.setattr(json_items, "MAX_COLUMNS", 3)
    bodies = ['[{"x": 1, "y": 2}]', '[{"x": 1, "id1": 2}, {"id2": 3}]', '[{"z": 1}]']
    documents_df, keys = enforce_column_limit(parse(spark, bodies), "file")
    assert [row.key for row in keys] == ["x", "y", "z"]
    assert [
        (row.file_status, len(row["items"])) for row in sorted(documents_df.collect())
    ] == [
        ("ok", 1),
        ("too_many_keys", 0),
        ("ok", 1),
    ]
