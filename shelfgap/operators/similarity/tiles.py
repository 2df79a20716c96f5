"""Compare each probe with the indexed sets (``holders``) that share its prefix, in tiles of bounded size.

Both sides have rows ``(id, size, path, matched, codes)``, where ``codes`` are the tokens after the prefix. Probes also
have a minimum score in ``floor``. Large prefix groups are partitioned into a grid of tiles and small ones are packed
into shared tiles, so a task's runtime and memory are independent of token frequency. Only the selected pairs in a
tile are emitted as rows.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.joins import fits_broadcast, join_lookup, estimate_row_bytes
from shelfgap.operators.similarity.encoding import MAX_WEIGHT
from shelfgap.workspace import materialize, distribute_library, task_count_for_rows

# Target row counts: per side of a tile in a large prefix group, per tile shared by small groups, and per task.
TILE_ROWS = 1 << 15
SHARED_TILE_ROWS = 1 << 12
ROWS_PER_TASK = 250_000

# Cell limits for the token-by-set incidence matrix and for the overlap matrix, which should fit in the CPU cache.
MAX_INDEX_CELLS = 1 << 24
MAX_OVERLAP_CELLS = 1 << 18


def find_top_k_pairs(probes: DataFrame, holders: DataFrame, keep: int) -> DataFrame:
    """Return rows ``(id, size, floor, partner_id, partner_size, shared)`` including each probe's top ``keep`` pairs."""

    def search_tile(probes: pa.Table, holders: pa.Table) -> pa.Table:
        return _find_top_k_in_tile(probes, holders, keep)

    *sides, num_tasks = _assign_tiles(probes, holders)
    probe_tiles, holder_tiles = (
        side.repartition(num_tasks, "tile").groupBy("tile") for side in sides
    )
    return probe_tiles.cogroup(holder_tiles).applyInArrow(
        search_tile, _pair_schema(probes, holders)
    )


def find_threshold_pairs(probes: DataFrame, holders: DataFrame) -> DataFrame:
    """Return every pair that meets the minimum score.

    The result has the columns of ``find_top_k_pairs``, plus ``matched`` and each side's consumed codes (``behind``).
    Each tile streams its output in small batches, because near-duplicates can produce a very large number of pairs.
    """

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        yield from _find_pairs_in_tile(
            *(
                table.filter(predicate(table["floor"]))
                for predicate in (pc.is_valid, pc.is_null)
            )
        )

    probe_tiles, holder_tiles, num_tasks = _assign_tiles(probes, holders, "behind")
    combined = probe_tiles.unionByName(
        holder_tiles.withColumnRenamed("id", "partner_id"), allowMissingColumns=True
    )
    schema = f"{_pair_schema(probes, holders)}, matched bigint, behind array<bigint>, partner_behind array<bigint>"
    return (
        combined.repartition(num_tasks, "tile")
        .groupBy("tile")
        .applyInArrow(search_tile, schema)
    )


def _pair_schema(probes: DataFrame, holders: DataFrame) -> str:
    id_type, partner_id_type = (
        side.schema["id"].dataType.simpleString() for side in (probes, holders)
    )
    return f"id {id_type}, size bigint, floor double, partner_id {partner_id_type}, partner_size bigint, shared bigint"


def _assign_tiles(
    probes: DataFrame, holders: DataFrame, *passthrough_cols: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return both sides with each row replicated per assigned ``tile``, and the number of tasks needed."""
    spark = probes.sparkSession
    distribute_library(spark)
    sides = probes.select("path", F.lit(True).alias("asks")).union(
        holders.select("path", F.lit(False))
    )
    prefix_counts = sides.groupBy("path").agg(
        F.count_if("asks").alias("probes"), F.count_if(~F.col("asks")).alias("holders")
    )
    prefix_counts = materialize(prefix_counts.where(F.least("probes", "holders") > 0))
    group_size = F.col("probes") + F.col("holders")
    is_small = group_size <= SHARED_TILE_ROWS
    totals = (
        F.zeroifnull(F.sum(count))
        for count in (group_size, F.when(is_small, group_size))
    )
    total_rows, small_group_rows, can_broadcast = prefix_counts.agg(
        *totals, fits_broadcast(estimate_row_bytes())
    ).first()

    def explode_to_tiles(
        df: DataFrame, side: str, other_side: str, *extra_cols: str
    ) -> DataFrame:
        num_bands, num_other_bands = (
            F.ceil(F.col(name) / TILE_ROWS) for name in (side, other_side)
        )
        df = join_lookup(
            df, F.broadcast(prefix_counts) if can_broadcast else prefix_counts, ["path"]
        )
        df = df.withColumn(f"{side}_band", F.pmod(F.xxhash64("id"), num_bands))
        df = df.withColumn(
            f"{other_side}_band", F.explode(F.sequence(F.lit(0), num_other_bands - 1))
        )
        shared_tile = F.pmod("path", F.lit(small_group_rows // SHARED_TILE_ROWS + 1))
        tile = F.when(is_small, shared_tile).otherwise(
            F.xxhash64("path", "probes_band", "holders_band")
        )
        columns = (
            F.col(name).alias(name)
            for name in ("id", "size", "path", "codes", *passthrough_cols, *extra_cols)
        )
        return df.select(tile.alias("tile"), *columns)

    probe_tiles = explode_to_tiles(probes, "probes", "holders", "matched", "floor")
    holder_tiles = explode_to_tiles(holders, "holders", "probes")
    return (
        probe_tiles,
        holder_tiles,
        task_count_for_rows(spark, total_rows, ROWS_PER_TASK),
    )


def _sort_by_length_desc(probes: pa.Table) -> pa.Table:
    return probes.take(
        np.argsort(-pc.list_value_length(probes["codes"]).to_numpy(), kind="stable")
    )


def _find_pairs_in_tile(
    probes: pa.Table, holders: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield qualifying pairs, scanning indexed sets by size and pruning probes that cannot reach the required overlap."""
    if not len(probes) or not len(holders):
        return
    probes, holders = (
        _sort_by_length_desc(probes).combine_chunks(),
        holders.combine_chunks(),
    )
    size, matched, min_score = (
        probes[name].to_numpy() for name in ("size", "matched", "floor")
    )
    consumed, partner_consumed = (
        side["behind"].cast(pa.list_(pa.int64())) for side in (probes, holders)
    )
    index = _OverlapIndex(probes, holders)
    for partner_size, block in index.blocks():
        min_overlap = np.maximum(
            np.ceil(min_score * (size + partner_size) / (1 + min_score) - 1e-6), 1
        )
        eligible = np.flatnonzero(np.minimum(index.reach, partner_size) >= min_overlap)
        for probe_idx, partner_idx, overlap in index.at_least(
            eligible, matched[eligible], block, min_overlap[eligible]
        ):
            pairs = {
                name: probes[name].take(probe_idx) for name in ("id", "size", "floor")
            }
            pairs |= {
                "partner_id": holders["partner_id"].take(partner_idx),
                "partner_size": np.full(len(probe_idx), partner_size),
            }
            pairs |= {"shared": overlap.astype(np.int64), "matched": matched[probe_idx]}
            pairs |= {
                "behind": consumed.take(probe_idx),
                "partner_behind": partner_consumed.take(partner_idx),
            }
            yield from pa.table(pairs).to_batches()


def _find_top_k_in_tile(probes: pa.Table, holders: pa.Table, keep: int) -> pa.Table:
    """Return each probe's top ``keep`` pairs in a tile.

    Indexed sets are scanned in ascending size order, skipping probes whose results cannot improve at that size.
    """
    holders = holders.sort_by("id", null_placement="at_start")
    probes = _sort_by_length_desc(probes)
    size, matched, min_score = (
        probes[name].to_numpy() for name in ("size", "matched", "floor")
    )
    top_scores = np.full((len(probes), keep), -1.0)
    top_partners, top_overlaps = np.zeros((2, len(probes), keep), np.int64)

    index = _OverlapIndex(probes, holders)
    for partner_size, block in index.blocks():
        max_overlap = np.minimum(index.reach, partner_size)
        eligible = np.flatnonzero(
            max_overlap / (size + partner_size - max_overlap)
            >= np.maximum(min_score, top_scores[:, -1])
        )
        if not len(eligible):
            continue
        partner_idx, overlap = index.largest(eligible, matched[eligible], block, keep)
        score = np.where(
            overlap > 0, overlap / (size[eligible, None] + partner_size - overlap), -1.0
        )
        qualifies = score[:, 0] >= np.maximum(
            min_score[eligible], top_scores[eligible, -1]
        )
        update_idx, top_k = eligible[qualifies], (
            top_scores,
            top_partners,
            top_overlaps,
        )
        merged = [
            np.hstack([current[update_idx], new[qualifies]])
            for current, new in zip(top_k, (score, partner_idx, overlap))
        ]
        rank_order = np.lexsort((merged[1], -merged[0]))[:, :keep]
        for current, values in zip(top_k, merged):
            current[update_idx] = np.take_along_axis(values, rank_order, 1)

    match_idx = np.nonzero(top_scores >= min_score[:, None])
    pairs = {name: probes[name].take(match_idx[0]) for name in ("id", "size", "floor")}
    pairs |= {
        f"partner_{name}": holders[name].take(top_partners[match_idx])
        for name in ("id", "size")
    }
    return pa.table({**pairs, "shared": top_overlaps[match_idx]})


class _OverlapIndex:
    """Computes weighted overlaps between a tile's probes and indexed sets. Probes must be sorted longest first."""

    def __init__(self, probes: pa.Table, holders: pa.Table):
        codes = pc.list_flatten(probes["codes"]).to_numpy()
        self._lengths = pc.list_value_length(probes["codes"]).to_numpy()
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._held = holders["codes"].combine_chunks()
        self._sizes = holders["size"].to_numpy()
        self._paths = probes["path"].to_numpy()
        self._held_paths = holders["path"].to_numpy()
        self._is_shared = len(np.union1d(self._paths, self._held_paths)) > 1
        self._vocabulary = pa.array(
            np.intersect1d(codes, pc.unique(self._held.flatten()).to_numpy())
        )
        self._tokens = self._numbered(pa.array(codes))

        cumulative_weight = np.concatenate([[0], np.cumsum(codes & MAX_WEIGHT)])
        suffix_weight = (
            cumulative_weight[self._starts + self._lengths]
            - cumulative_weight[self._starts]
        )
        self.reach = probes["matched"].to_numpy() + suffix_weight
        self._weights = (codes & MAX_WEIGHT).astype(
            np.min_scalar_type(self.reach.max(initial=0))
        )
        self._is_weighted = self._weights.max(initial=0) > 1

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(size, row indices)`` for the indexed sets in stable size order, chunked to fit ``MAX_INDEX_CELLS``."""
        size_order = np.argsort(self._sizes, kind="stable")
        sizes, starts = np.unique(self._sizes[size_order], return_index=True)
        block_width = max(1, MAX_INDEX_CELLS // (len(self._vocabulary) + 1))
        for size, (start, end) in zip(sizes, pairwise([*starts, len(size_order)])):
            for offset in range(start, end, block_width):
                yield size, size_order[offset : min(offset + block_width, end)]

    def largest(
        self, probes: np.ndarray, matched: np.ndarray, block: np.ndarray, keep: int
    ) -> np.ndarray:
        """Return the indices and overlaps of each probe's top ``keep`` sets in a block; overlap is 0 if none remain."""
        incidence = self._holds(block)
        result = np.empty((2, len(probes), min(keep, len(block))), np.int64)
        batch_size = max(1, MAX_OVERLAP_CELLS // len(block))
        for offset in range(0, len(probes), batch_size):
            batch = slice(offset, offset + batch_size)
            overlap = self._shared(probes[batch], matched[batch], incidence)
            if self._is_shared:
                overlap *= self._paths[probes[batch], None] == self._held_paths[block]
            for rank in range(result.shape[2]):
                best_idx = np.arange(len(overlap)), overlap.argmax(1)
                result[:, batch, rank] = block[best_idx[1]], overlap[best_idx]
                overlap[best_idx] = 0
        return result

    def at_least(
        self,
        probes: np.ndarray,
        matched: np.ndarray,
        block: np.ndarray,
        min_overlap: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of probe indices, partner indices and overlaps for a block's pairs that meet ``min_overlap``."""
        if not len(probes):
            return
        incidence = self._holds(block)
        batch_size = max(1, MAX_OVERLAP_CELLS // len(block))
        for offset in range(0, len(probes), batch_size):
            batch = slice(offset, offset + batch_size)
            overlap = self._shared(probes[batch], matched[batch], incidence)
            flat_idx = np.flatnonzero(
                overlap >= min_overlap[batch, None].astype(overlap.dtype)
            )
            probe_idx = probes[batch][flat_idx // len(block)]
            partner_idx = block[flat_idx % len(block)]
            if (
                same_prefix := self._paths[probe_idx] == self._held_paths[partner_idx]
            ).any():
                yield probe_idx[same_prefix], partner_idx[same_prefix], overlap.take(
                    flat_idx[same_prefix]
                )

    def _holds(self, block: np.ndarray) -> np.ndarray:
        block_codes = self._held.take(block)
        incidence = np.zeros(
            (len(self._vocabulary) + 1, len(block)), self._weights.dtype
        )
        incidence[
            self._numbered(block_codes.flatten()),
            pc.list_parent_indices(block_codes).to_numpy(),
        ] = 1
        incidence[-1] = 0
        return incidence

    def _shared(
        self, probes: np.ndarray, matched: np.ndarray, incidence: np.ndarray
    ) -> np.ndarray:
        overlap = np.empty((len(probes), incidence.shape[1]), incidence.dtype)
        overlap[:] = matched.astype(incidence.dtype)[:, None]
        starts = self._starts[probes]
        lengths = self._lengths[probes]
        for position in range(lengths[0]):
            token_idx = starts[lengths > position] + position
            hits = incidence.take(self._tokens[token_idx], 0)
            if self._is_weighted:
                hits *= self._weights[token_idx, None]
            overlap[: len(token_idx)] += hits
        return overlap

    def _numbered(self, codes: pa.Array) -> np.ndarray:
        """Map codes to indices in the vocabulary shared by both sides; other codes map to one past the last index."""
        return (
            pc.index_in(codes, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
