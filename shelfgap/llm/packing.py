"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed capacity.

Pieces are hash-partitioned into shards of bounded size, so each shard reflects the corpus's length distribution.
Shards are bin-packed independently using linear grouping, which only requires shuffling lengths, not tokens.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfgap.llm.corpus import select_texts
from shelfgap.llm.linear_grouping import assign_bins
from shelfgap.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from shelfgap.llm.tasks import map_groups, map_texts
from shelfgap.llm.tokenizing import (
    library_id_encoder,
    broadcast_tokenizer,
    get_worker_encoder,
)
from shelfgap.operators.columns import column
from shelfgap.workspace import materialize

SEQUENCE_TOKENS = 2048
# Target number of pieces packed per task. Each shard leaves about one partially filled sequence.
SHARD_PIECES = 50_000

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Only a document's first piece may be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian 32-bit integers). An empty or
    null text yields one piece containing only ``eos_id``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def split_batch(batch: pa.RecordBatch) -> dict:
        tokens = get_worker_encoder(
            library_id_encoder, tokenizer_broadcast.value
        ).encode(batch["text"])
        piece_counts = tokens.lengths // capacity + 1
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            np.repeat(tokens.lengths % capacity + 1, piece_counts)
            + piece_idx * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        token_ids = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype("<u4")
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": Ragged.of_lengths(token_ids, ends - starts).to_binary_array(),
        }

    return map_texts(select_texts(docs), split_batch, PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    num_groups: int = 64,
    small_piece_ratio: float = 0.3,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Bin-pack pieces by ``length`` (1 to ``capacity``), assigning each a ``sequence_id`` and an ``offset`` within it.

    Existing columns with those names are replaced. The remaining columns identify a piece and should be a few
    scalars; the assignment depends only on them, not on input partitioning. Duplicate rows are each packed.
    Pieces longer than ``small_piece_ratio * capacity`` are rounded to ``num_groups`` size classes.
    """
    pieces = pieces.drop("sequence_id", "offset")
    key_cols = pieces.columns
    # Until packing, offset numbers the duplicates of each row and acts as a salt that spreads them across shards.
    counts_df = pieces.groupBy(*map(column, key_cols)).agg(F.count("*").alias("offset"))
    salted_df = materialize(
        counts_df.withColumn("offset", F.explode(F.sequence(F.lit(1), "offset")))
    )
    num_shards = max(1, math.ceil(salted_df.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in key_cols])
        lengths = shard["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"Pieces must have 1 to {capacity} tokens.")
        bins = assign_bins(lengths, capacity, num_groups, small_piece_ratio)
        order = np.argsort(bins, kind="stable")
        offsets = lengths_to_offsets(lengths[order])[:-1]
        return (
            shard.select(key_cols)
            .take(order)
            .append_column(
                "sequence_id",
                [bins[order] * num_shards + shard["sequence_id"][0].as_py()],
            )
            .append_column(
                "offset", [offsets - offsets[run_start_mask(bins[order])][bins[order]]]
            )
        )

    # The shard key doubles as the id of the shard's first sequence.
    sharded_df = salted_df.withColumn(
        "sequence_id", F.pmod(F.xxhash64(F.struct("*")), F.lit(num_shards))
    )
    schema = StructType(
        [
            *pieces.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    return map_groups(sharded_df, ["sequence_id"], pack_shard, schema)


def build_sequences(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build training sequences with ``sequence_id``, ``ids`` (as in ``split_into_pieces``) and ``pieces`` metadata."""
    # Materialize so that the generated row ids stay stable across task retries.
    pieces = materialize(
        split_into_pieces(docs, tokenizer_file, capacity).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    packed_df = pack_pieces(pieces.select("row", "length"), capacity).join(
        pieces.drop("length"), "row"
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
