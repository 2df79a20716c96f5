"""Parse JSON documents into items and cells without a predefined schema.

This is the only parser that runs in Python. Spark's built-in JSON functions reformat numbers (``1299.50``
becomes ``1299.5``, ``1e3`` becomes ``1000.0``) and accept trailing garbage, whereas raw layers must
preserve values verbatim and detect malformed files. Type casting and all later steps run in Spark.
"""

import json
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Items with more distinct keys than this would produce an impractically wide table.
MAX_COLUMNS = 10_000

# Target number of characters to parse at a time. The parsed Python objects use about 20x as much memory.
CHUNK_CHARACTERS = 1 << 18

_CELL_TYPE = pa.struct([("kind", pa.string()), ("text", pa.string())])
_ITEM_TYPE = pa.struct(
    [("item_no", pa.int32()), ("cells", pa.map_(pa.string(), _CELL_TYPE))]
)
_DOCUMENT_TYPE = pa.struct(
    [
        ("file_status", pa.string()),
        ("skipped_elements", pa.int64()),
        ("items", pa.list_(_ITEM_TYPE)),
    ]
)


class _RawNumber(str):
    """A JSON number preserved as its source text."""


_JSON_TYPE_NAMES = {
    str: "string",
    _RawNumber: "number",
    bool: "boolean",
    list: "list",
    dict: "object",
}


def parse_documents(
    files: DataFrame,
    envelope: str | None = None,
    keys: Sequence[str] | None = None,
    flatten: bool = False,
) -> DataFrame:
    """Parse each file's ``body``, replacing it with ``file_status``, ``skipped_elements`` and ``items``.

    Items are the objects in the document's list; each has its 1-based position as ``item_no`` and a
    map of ``cells``. A cell is the value's JSON ``kind`` and ``text``, or null for a JSON null.
    ``file_status`` is ``unread`` (null body), ``invalid``, ``no_list``, ``empty`` (a list without objects) or ``ok``.

    Args:
        files: DataFrame with a ``body`` column.
        envelope: The key that holds the item list when the top-level value is an object.
        keys: Read only these keys of each item.
        flatten: Flatten nested objects into cells with dot-separated names.
    """

    @F.arrow_udf(from_arrow_type(_DOCUMENT_TYPE))
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            for chunk in _iter_chunks(bodies):
                yield _to_arrow(
                    [_document(body, envelope, keys, flatten) for body in chunk]
                )

    # Wrapping the UDF in a generator prevents downstream filters from evaluating it a second time.
    return files.select(
        *(name for name in files.columns if name != "body"),
        F.inline(F.array(parse("body"))),
    )


def explode_items(documents: DataFrame) -> DataFrame:
    """Return one row per item, with ``item_no``, ``cells`` and the columns that identify its file."""
    return documents.select("*", F.inline("items")).drop(
        *(field.name for field in _DOCUMENT_TYPE)
    )


def cell_text(key: str, *kinds: str) -> Column:
    """Return the text of an item's value for ``key``. If ``kinds`` are given, other JSON types yield null."""
    cell = F.col("cells")[F.lit(key)]
    return F.when(cell["kind"].isin(*kinds), cell["text"]) if kinds else cell["text"]


def enforce_column_limit(
    documents: DataFrame, file_col: str, per: Sequence[str] = ()
) -> tuple[DataFrame, list[Row]]:
    """Return the documents and the keys to use as column names, as sorted rows of the ``per`` columns and ``key``.

    If there are more than ``MAX_COLUMNS`` keys, those found in the most files are kept. A document with any other
    key has its items cleared and its status set to ``too_many_keys``. ``file_col`` identifies each document.
    """
    document_keys = F.array_distinct(
        F.flatten(F.transform("items", lambda item: F.map_keys(item["cells"])))
    )
    file_keys = documents.select(
        file_col, *per, document_keys.alias("keys")
    ).withColumn("width", F.size("keys"))
    file_keys = file_keys.select(
        file_col, *per, "width", F.explode("keys").alias("key")
    )
    keys = file_keys.select(*per, "key").distinct().take(MAX_COLUMNS + 1)
    if len(keys) <= MAX_COLUMNS:
        return documents, sorted(keys)

    key_stats = file_keys.groupBy(*per, "key").agg(
        F.count("*").alias("files"), F.min("width").alias("narrowest")
    )
    top_keys = key_stats.orderBy(F.desc("files"), "narrowest", *per, "key").limit(
        MAX_COLUMNS
    )
    rejected_files = (
        file_keys.join(F.broadcast(top_keys), [*per, "key"], "left_anti")
        .groupBy(file_col)
        .count()
    )
    is_accepted = F.isnull("count")
    status = F.when(is_accepted, F.col("file_status")).otherwise("too_many_keys")
    flagged = documents.join(rejected_files, file_col, "left").withColumns(
        {
            "file_status": status,
            "items": F.when(is_accepted, F.col("items")).otherwise(F.array()),
        }
    )
    return enforce_column_limit(flagged.select(*documents.columns), file_col, per)


def _iter_chunks(bodies: pa.Array) -> Iterator[list[str | None]]:
    chunk, char_count = [], 0
    for body in bodies:
        chunk.append(body.as_py())
        char_count += len(chunk[-1] or "")
        if char_count >= CHUNK_CHARACTERS:
            yield chunk
            chunk, char_count = [], 0
    if chunk:
        yield chunk


def _to_arrow(documents: list[tuple]) -> pa.Array:
    try:
        return pa.array(documents, _DOCUMENT_TYPE)
    except UnicodeEncodeError:
        return pa.array(_replace_lone_surrogates(documents), _DOCUMENT_TYPE)


def _document(
    body: str | None, envelope: str | None, keys: Sequence[str] | None, flatten: bool
) -> tuple:
    if body is None:
        return "unread", 0, []
    try:
        elements = json.loads(
            body,
            parse_int=_RawNumber,
            parse_float=_RawNumber,
            parse_constant=_reject_json_constant,
        )
        if isinstance(elements, dict):
            elements = elements.get(envelope)
        if not isinstance(elements, list):
            return "no_list", 0, []
        items = [
            (position, _extract_cells(element, keys, flatten))
            for position, element in enumerate(elements, start=1)
            if isinstance(element, dict)
        ]
    except (ValueError, RecursionError):
        return "invalid", 0, []
    return "ok" if items else "empty", len(elements) - len(items), items


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _extract_cells(
    item: dict, keys: Sequence[str] | None, flatten: bool
) -> list[tuple]:
    if keys is not None:
        item = {key: item[key] for key in keys if key in item}
    if flatten:
        item = dict(_flatten_object(item, ""))
    return [
        (
            key,
            (
                None
                if value is None
                else (
                    _JSON_TYPE_NAMES[type(value)],
                    value if isinstance(value, str) else _to_compact_json(value),
                )
            ),
        )
        for key, value in item.items()
    ]


def _flatten_object(node: dict, prefix: str) -> Iterator[tuple]:
    for key, value in node.items():
        if isinstance(value, dict):
            yield from _flatten_object(value, f"{prefix}{key}.")
        else:
            yield prefix + key, value


def _to_compact_json(value) -> str:
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(member)}"
                for key, member in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _replace_lone_surrogates(value):
    """Replace lone surrogates left by truncated emoji escapes, which can't be encoded as UTF-8."""
    if isinstance(value, (list, tuple)):
        return type(value)(map(_replace_lone_surrogates, value))
    if isinstance(value, str):
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return value
