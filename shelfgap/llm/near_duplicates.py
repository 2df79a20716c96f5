"""Group near-duplicate documents by the Jaccard similarity of their word shingles, using bottom-k MinHash.

1. Sketch each document in one pass as its k smallest shingle hashes. Keep one representative per identical set.
2. Build an inverted index of sketch values. A pair that passes the similarity estimate shares enough values that
   each document can omit its most frequent ones (prefix filtering), so boilerplate alone produces no candidates.
3. Merge posting lists with the same minimum ``doc_id`` into a neighbourhood. Its task counts overlaps, filters them
   by the union sketch, verifies against the full sets, and returns a spanning forest instead of all pairs.
4. Hash-partition oversized neighbourhoods into blocks twice, which connects large near-duplicate clusters at linear
   cost. Only members that remain outside the largest component, and share enough shingles to possibly match, are
   then compared with every block. Posting lists are never truncated.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.llm.bottom_k import Shingles, SimilarityConfig, find_spanning_edges
from shelfgap.llm.corpus import (
    TEXT_KEY,
    select_keyed_texts,
    restore_schema,
    to_working_schema,
)
from shelfgap.llm.tasks import map_groups, map_texts
from shelfgap.operators.components import connected_components
from shelfgap.operators.dedupe import first_per_key
from shelfgap.operators.joins import join_lookup
from shelfgap.session import rebind_to_session, with_settings
from shelfgap.workspace import materialize

# Upper bounds on the average block size, unless a single document is larger.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 500_000

# Each step is checkpointed, so its shuffle files can be deleted immediately instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle counts as one shingle;
    null text or text without words has none and matches nothing. ``component_id`` is the minimum ``doc_id`` in the
    connected component, and that document is marked ``kept``. Rows with the same ``doc_id`` share its edges.
    """
    texts = rebind_to_session(
        with_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF),
        select_keyed_texts(docs),
    )
    sketches = materialize(_build_sketches(texts, config))
    components = _find_components(texts, sketches, config, block_documents)
    clustered_df = rebind_to_session(
        docs.sparkSession, sketches.join(components, "doc_id", "left")
    )
    component_id = F.coalesce("component_id", "doc_id")
    return clustered_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per ``near_duplicate_groups`` group: the kept document's first row in text order."""
    representatives = near_duplicate_groups(docs, config).where("kept")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked_df = (
        to_working_schema(docs)
        .join(representatives, "doc_id", "left_semi")
        .withColumn("place", row_number)
    )
    return restore_schema(ranked_df.where(F.col("place") == 1), docs)


def _build_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = Shingles(batch["text"], config.shingle_words).hashed_sets()
        return {
            **{name: batch[name] for name in TEXT_KEY},
            "n_shingles": shingle_sets.lengths,
            "set_digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets.rows()), pa.binary()
            ),
            "sketch": shingle_sets.heads(config.sketch_size).to_list_array(),
        }

    schema = "doc_id long, text_hash long, n_shingles long, set_digest binary, sketch array<long>"
    return map_texts(texts, sketch_batch, schema)


def _find_components(
    texts: DataFrame,
    sketches: DataFrame,
    config: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Return ``doc_id, component_id`` for documents with at least one edge."""
    non_empty_df = sketches.where(F.col("n_shingles") > 0)
    representatives = non_empty_df.groupBy("set_digest").agg(
        F.min("doc_id").alias("other")
    )
    duplicate_edges = (
        join_lookup(non_empty_df, representatives, ["set_digest"])
        .select("doc_id", "other")
        .where("doc_id != other")
    )

    load = F.least(
        F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // block_documents)),
        F.lit(BLOCK_SHINGLES),
    )
    members = _candidate_neighbourhoods(
        first_per_key(non_empty_df, ["set_digest"], TEXT_KEY), config
    ).withColumn("load", load)
    members = join_lookup(
        members,
        members.groupBy("hub").agg(_block_count(F.sum("load")).alias("blocks")),
        ["hub"],
    )
    members = materialize(
        members.groupBy(*TEXT_KEY, "n_shingles", "load")
        .agg(F.collect_list(F.struct("hub", "blocks")).alias("hubs"))
        .join(texts, TEXT_KEY)
        .dropDuplicates(TEXT_KEY)
    )
    members = members.select("*", F.inline("hubs")).drop("hubs")

    block_ids = F.array_distinct(
        F.array(*(_assign_block(F.col("blocks"), seed) for seed in range(2)))
    )
    initial_tiles = members.withColumn("tile", F.explode(block_ids)).withColumns(
        {"group": F.col("doc_id"), "side": F.lit(0)}
    )
    edges = materialize(_link_tiles(initial_tiles, config))
    multi_block_members = members.where(F.col("blocks") > 1)
    if not multi_block_members.isEmpty():
        tiles = _remaining_tiles(
            _filter_linkable_members(multi_block_members, config),
            connected_components(edges).toDF("doc_id", "group"),
        )
        edges = edges.union(_link_tiles(tiles, config))

    labels = materialize(connected_components(edges.union(duplicate_edges)))
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return join_lookup(labels, component_ids, ["component"]).select(
        F.col("node").alias("doc_id"), "component_id"
    )


def _candidate_neighbourhoods(
    sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate documents per ``hub``. Every pair that passes the estimate shares at least one hub."""
    postings = sketches.select(
        *TEXT_KEY, "n_shingles", F.explode("sketch").alias("value")
    )
    shared_values = postings.groupBy("value").count().where(F.col("count") > 1)
    frequency_window = Window.partitionBy(*TEXT_KEY).orderBy(F.desc("count"), "value")
    sketch_length = F.least("n_shingles", F.lit(config.sketch_size))
    min_overlap = F.least(
        F.ceil(sketch_length * config.percent / 100), F.lit(config.least_matches)
    )
    # Prefix filter: a passing pair's rarest shared value ranks after at least ``min_overlap - 1`` others in both documents.
    inverted_index = materialize(
        join_lookup(postings, shared_values, ["value"])
        .withColumn("place", F.row_number().over(frequency_window))
        .where(F.col("place") >= min_overlap)
        .select(*postings.columns)
    )
    hubs = (
        inverted_index.groupBy("value")
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return materialize(
        join_lookup(inverted_index, hubs, ["value"])
        .select("hub", *TEXT_KEY, "n_shingles")
        .distinct()
    )


def _filter_linkable_members(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep members whose full shingle set overlaps the union of all other members' sets enough to possibly match."""

    def hash_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = Shingles(batch["text"], config.shingle_words).hashed_sets()
        return {
            **{name: batch[name] for name in TEXT_KEY},
            "shingles": shingle_sets.to_list_array(),
        }

    texts = members.select(*TEXT_KEY, "text").distinct()
    shingle_sets = map_texts(
        texts, hash_shingles, "doc_id long, text_hash long, shingles array<long>"
    )
    shingles = shingle_sets.select(*TEXT_KEY, F.explode("shingles").alias("shingle"))
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), *(F.min(c).alias(c) for c in TEXT_KEY)
    )
    unshared_counts = (
        doc_frequencies.where("holders = 1")
        .groupBy(*TEXT_KEY)
        .agg(F.count("*").alias("private"))
    )
    n_shared = F.col("n_shingles") - F.zeroifnull("private")
    return members.join(unshared_counts, TEXT_KEY, "left").where(
        100 * n_shared >= config.percent * F.col("n_shingles")
    )


def _remaining_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build block pairs (tiles) covering all member pairs in a neighbourhood, except within its largest component."""
    members = materialize(
        members.join(components, "doc_id", "left").withColumn(
            "group", F.coalesce("group", "doc_id")
        )
    )
    component_loads = members.groupBy("hub", "group").agg(F.sum("load").alias("load"))
    block_layouts = component_loads.groupBy("hub").agg(
        F.max_by("group", F.struct("load", "group")).alias("core"),
        _block_count(F.sum("load") - F.max("load")).alias("outer_blocks"),
        _block_count(F.max("load")).alias("core_blocks"),
    )
    in_core = F.col("group") == F.col("core")
    n_outer_blocks = F.col("outer_blocks")
    block_id = F.col("side")
    max_partner_id = (
        F.when(in_core, n_outer_blocks).otherwise(n_outer_blocks + F.col("core_blocks"))
        - 1
    )
    return (
        join_lookup(members, block_layouts.where(n_outer_blocks > 0), ["hub"])
        .withColumn(
            "side",
            F.when(
                in_core, n_outer_blocks + _assign_block(F.col("core_blocks"), 0)
            ).otherwise(_assign_block(n_outer_blocks, 0)),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), max_partner_id)))
        .withColumn(
            "tile",
            F.shiftleft(F.least(block_id, "partner"), 32)
            + F.greatest(block_id, "partner"),
        )
    )


def _link_tiles(df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        doc_ids, component_ids, block_ids = (
            tile[name].to_numpy() for name in ("doc_id", "group", "side")
        )
        index_pairs = find_spanning_edges(
            tile["text"].combine_chunks(), component_ids, block_ids, config
        )
        edges = doc_ids[np.array(index_pairs, np.int64).reshape(-1, 2)]
        return pa.table({"doc_id": edges[:, 0], "other": edges[:, 1]})

    tiles = df.select("hub", "tile", "side", "group", "doc_id", "text")
    return map_groups(
        tiles, ["hub", "tile"], find_tile_edges, "doc_id long, other long"
    )


def _block_count(load: Column) -> Column:
    return F.ceil(load / BLOCK_SHINGLES)


def _assign_block(n_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "hub", *TEXT_KEY), n_blocks)
