"""Exact BM25 top-k search over a sharded inverted index.

Shards are built within the input partitions, so no text is shuffled. They store only counts; corpus-wide statistics
are sent with the queries, which makes scores comparable across shards and the merge exact. Queries are broadcast
in blocks of bounded size, and each shard is searched with block-max WAND (see ``wand``).
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.corpus import select_texts
from shelfgap.llm.ragged import Ragged, run_start_mask
from shelfgap.llm.tasks import Batches, map_partitions, map_texts, text_slices
from shelfgap.llm.wand import ShardSearcher
from shelfgap.llm.words import split_terms
from shelfgap.operators.joins import join_lookup
from shelfgap.workspace import new_scratch_dir, materialize

# Text bytes per shard and average query terms per broadcast block. A single text may exceed either.
SHARD_BYTES = 16 << 20
BLOCK_TERMS = 1_000_000
# Number of shard results per query merged in one step.
MERGE_FAN_IN = 256
# Each term's score contribution is rounded up to a multiple of this value.
SCORE_UNIT = 2.0**-28

INDEX_SCHEMA = (
    "doc_ids array<long>, doc_lengths array<long>, terms array<string>, list_lengths array<long>, "
    "postings binary, frequencies binary"
)
_HITS_SCHEMA = "query_id long, shard long, hits array<struct<loss: long, doc_id: long>>"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (``k1``) and document length normalization (``b``)."""

    k1: float = 1.2
    b: float = 0.75


class _QueryBlock(NamedTuple):
    ids: np.ndarray
    terms: Ragged
    vocabulary: pa.Array
    idf: np.ndarray


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build an inverted index with one row per shard. It can be persisted, and extended by a union with another.

    Terms are lowercased runs of letters, marks and digits. Every row is a document, including duplicates. Documents
    with null text or no terms count toward the corpus statistics but never match a query.
    """

    def index_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in text_slices(batch["text"], shard_bytes):
                yield _index_shard(batch[row_slice])

    return map_partitions(select_texts(docs), index_partition, INDEX_SCHEMA)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    weights: Bm25Params = Bm25Params(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` hits per query as ``query_id, rank, doc_id, score``, breaking ties by lowest ``doc_id``.

    ``queries`` uses the document schema. A query is the set of terms across all its rows; queries with no terms in
    the corpus return no rows. A term's IDF is ``ln(1 + (N - df + 0.5) / (df + 0.5))``. The index is scanned several
    times, so it should be a stored or checkpointed table.
    """
    spark = index.sparkSession
    term_count = F.aggregate(
        "doc_lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    num_shards, num_docs, total_terms = index.agg(
        F.count("*"), F.sum(F.size("doc_ids")), F.sum(term_count)
    ).first()
    weighted_df = materialize(_weight_query_terms(index, queries, num_docs or 0))
    num_blocks = max(
        1,
        math.ceil(
            weighted_df.agg(F.zeroifnull(F.sum(F.size("terms")))).first()[0]
            / block_terms
        ),
    )

    # Write each block's results before broadcasting the next, so executors hold one block at a time.
    scratch_dir = new_scratch_dir(spark, "search")
    for block_id in range(num_blocks):
        block = spark.sparkContext.broadcast(
            _collect_query_block(weighted_df, block_id, num_blocks)
        )
        shard_hits_df = _search_shards(
            index, block, k, weights, total_terms / num_docs if total_terms else 1
        )
        _merge(shard_hits_df, num_shards, k).write.parquet(
            f"{scratch_dir}/block={block_id}"
        )
        block.destroy()

    hits_df = spark.read.parquet(scratch_dir).select(
        "query_id", F.posexplode("hits").alias("place", "hit")
    )
    score = -F.col("hit.loss") * SCORE_UNIT
    return hits_df.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.doc_id",
        score.alias("score"),
    )


def _index_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    # Sorting by length gives adjacent documents similar impacts, which keeps block maxima tight. Long documents
    # match the most terms, so putting them first raises the pruning threshold early.
    docs = docs.take(
        pc.array_sort_indices(pc.binary_length(docs["text"]), order="descending")
    )
    terms = split_terms(docs["text"])
    term_doc_keys = terms.codes.values.astype(np.int64) * len(docs) + terms.codes.owners
    term_doc_keys.sort()
    run_starts = np.flatnonzero(run_start_mask(term_doc_keys))
    term_ids, doc_indices = np.divmod(term_doc_keys[run_starts], len(docs))
    list_columns = {
        "doc_ids": docs["doc_id"],
        "doc_lengths": terms.codes.lengths,
        "terms": terms.vocabulary.take(term_ids[run_start_mask(term_ids)]),
        "list_lengths": np.diff(
            np.flatnonzero(run_start_mask(term_ids)), append=len(term_ids)
        ),
    }
    binary_columns = {
        "postings": doc_indices,
        "frequencies": np.diff(run_starts, append=len(term_doc_keys)),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        | {name: [_pack_uints(values)] for name, values in binary_columns.items()}
    )


def _weight_query_terms(
    index: DataFrame, queries: DataFrame, num_docs: int
) -> DataFrame:
    """Return each ``query_id`` with its ``terms`` and their ``idf``, dropping terms absent from the corpus."""

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        codes, vocabulary = split_terms(batch["text"])
        terms = Ragged(vocabulary.take(codes.values), codes.offsets)
        return {"query_id": batch["doc_id"], "terms": terms.to_list_array()}

    query_terms = map_texts(
        select_texts(queries), tokenize_batch, "query_id long, terms array<string>"
    )
    query_terms = query_terms.select(
        "query_id", F.explode(F.array_distinct("terms")).alias("term")
    )
    doc_freqs = index.select(F.inline(F.arrays_zip("terms", "list_lengths"))).toDF(
        "term", "df"
    )
    idf = F.log1p((num_docs - F.sum("df") + 0.5) / (F.sum("df") + 0.5))
    return (
        join_lookup(
            query_terms, doc_freqs.groupBy("term").agg(idf.alias("idf")), ["term"]
        )
        .groupBy("query_id")
        .agg(F.collect_set(F.struct("term", "idf")).alias("terms"))
    )


def _collect_query_block(
    weighted_df: DataFrame, number: int, num_blocks: int
) -> _QueryBlock:
    table = weighted_df.where(
        F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)) == number
    ).toArrow()
    term_lists = table["terms"].combine_chunks()
    encoded = term_lists.flatten().field("term").dictionary_encode()
    codes = Ragged.of_lengths(
        encoded.indices.to_numpy(), term_lists.value_lengths().to_numpy()
    )
    idf = np.zeros(len(encoded.dictionary))
    idf[codes.values] = term_lists.flatten().field("idf").to_numpy()
    return _QueryBlock(table["query_id"].to_numpy(), codes, encoded.dictionary, idf)


def _search_shards(
    index: DataFrame,
    block: Broadcast,
    k: int,
    weights: Bm25Params,
    avg_doc_length: float,
) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch.to_struct_array():
                if len(block.value.ids) and len(shard["terms"]):
                    yield _search_shard(shard, block.value, k, weights, avg_doc_length)

    return map_partitions(index, search_partition, _HITS_SCHEMA)


def _search_shard(
    shard: pa.StructScalar,
    block: _QueryBlock,
    k: int,
    weights: Bm25Params,
    avg_doc_length: float,
) -> pa.RecordBatch:
    doc_ids, doc_lengths, list_lengths = (
        shard[name].values.to_numpy()
        for name in ("doc_ids", "doc_lengths", "list_lengths")
    )
    postings, tf = (
        _unpack_uints(shard[name], list_lengths.sum())
        for name in ("postings", "frequencies")
    )
    shard_term_ids = (
        pc.index_in(block.vocabulary, shard["terms"].values).fill_null(-1).to_numpy()
    )
    idf = np.zeros(len(list_lengths))
    idf[shard_term_ids[shard_term_ids >= 0]] = block.idf[shard_term_ids >= 0]

    length_norms = weights.k1 * (
        1 - weights.b + weights.b * doc_lengths / avg_doc_length
    )
    impacts = (
        np.repeat(idf * (weights.k1 + 1) / SCORE_UNIT, list_lengths)
        * tf
        / (tf + length_norms[postings])
    )
    searcher = ShardSearcher(
        Ragged.of_lengths(postings, list_lengths), np.ceil(impacts), doc_ids
    )
    query_terms = Ragged(shard_term_ids[block.terms.values], block.terms.offsets)
    hit_ids, scores = zip(
        *(
            searcher.search(query, k)
            for query in query_terms.where(query_terms.values >= 0).rows()
        )
    )

    # Loss is the negated score, so an ascending sort by (loss, doc_id) gives the final ranking.
    losses = -np.concatenate(scores).astype(np.int64)
    hits = pa.StructArray.from_arrays(
        [losses, np.concatenate(hit_ids)], ["loss", "doc_id"]
    )
    hits = Ragged.of_lengths(hits, [len(ids) for ids in hit_ids]).to_list_array()
    return pa.record_batch(
        {
            "query_id": block.ids,
            "shard": np.full(len(hit_ids), doc_ids[0]),
            "hits": hits,
        }
    )


def _pack_uints(values: np.ndarray) -> bytes:
    """Serialize non-negative integers using the smallest dtype that fits them all."""
    return values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()


def _unpack_uints(packed: pa.BinaryScalar, count: int) -> np.ndarray:
    buffer = packed.as_buffer()
    return np.frombuffer(buffer, f"u{buffer.size // count}")


def _merge(hits_df: DataFrame, num_shards: int, k: int) -> DataFrame:
    """Merge the top ``k`` hits per query by tree aggregation, so that no step holds the results of all shards."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
    while (num_shards := math.ceil(num_shards / MERGE_FAN_IN)) > 1:
        hits_df = hits_df.groupBy(
            "query_id", F.pmod(F.xxhash64("shard"), F.lit(num_shards)).alias("shard")
        ).agg(top_k)
    return hits_df.groupBy("query_id").agg(top_k)
