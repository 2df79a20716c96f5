"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index with early abandoning.

Centroids are trained on a bounded sample, and every vector is indexed. The probe count is tuned by running a
brute-force search on a bounded query sample and checking how the true neighbours' lists rank. Each query scans its
nearest lists first, then uses its k-th best score as a threshold for the remaining lists, where most candidates are
pruned after a few dimensions (see ``dimension_scan``). Large lists and query groups are both split into tiles.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.llm.corpus import select_exact_columns
from shelfgap.llm.dimension_scan import Rotation, Vectors, scan_top_k
from shelfgap.llm.parameters import read_arrays, write_arrays
from shelfgap.llm.ragged import Ragged, matrix_to_list_array, lists_to_matrix
from shelfgap.llm.tasks import Batches, rebatch_by_size, map_partitions
from shelfgap.operators.dedupe import first_per_key, top_per_key
from shelfgap.sources.tables import read_parquet
from shelfgap.workspace import materialize

# Limits on the k-means training sample: maximum vectors, maximum total elements, and minimum vectors per list.
SAMPLE_VECTORS = 65_536
SAMPLE_VALUES = 4 << 20
SAMPLE_PER_LIST = 16
KMEANS_PASSES = 10
# Number of queries searched by brute force to tune the probe count or measure recall.
RECALL_SAMPLE_QUERIES = 256
# Average number of indexed vectors and queries per tile.
TILE_VECTORS = 2048
TILE_QUERIES = 2048
# Batch size for scoring vectors against all centroids.
ROUTED_VECTORS = 512

_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """IVF index. ``rows`` has ``vec_id``, ``embedding``, rotated ``direction`` and the nearest centroid's ``list_id``."""

    rows: DataFrame
    rotation: Rotation
    centroids: np.ndarray
    list_sizes: np.ndarray

    def save(self, location: str) -> None:
        """Save the index to a new location. Parameters are written last, so a partially written index won't load."""
        self.rows.write.parquet(f"{location}/vectors")
        arrays = {
            name: np.asarray(value) for name, value in vars(self.rotation).items()
        }
        arrays |= {"centroids": self.centroids, "list_sizes": self.list_sizes}
        write_arrays(self.rows.sparkSession, f"{location}/parameters", **arrays)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "VectorIndex":
        """Load a saved index from ``location``."""
        arrays = read_arrays(spark, f"{location}/parameters")
        rotation = Rotation(
            arrays["matrix"], arrays["block_ends"].tolist(), arrays["shares"].tolist()
        )
        return cls(
            read_parquet(spark, f"{location}/vectors"),
            rotation,
            arrays["centroids"],
            arrays["list_sizes"],
        )


def build_vector_index(
    vectors: DataFrame,
    block_dimensions: int = 16,
    significance: float = 0.002,
    seed: int = 0,
) -> VectorIndex:
    """Build an IVF index over ``vec_id, embedding`` rows.

    ``significance`` is the probability that a single test prunes a true neighbour. Rows are dropped if the id is
    null, or if the vector is null, zero, has a null or non-finite component, or differs from the most common length.
    Rows are deduplicated by id, keeping the vector that sorts first.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimensions = (
        valid_df.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 1
    )
    valid_df = materialize(_deduplicate_vectors(valid_df, dimensions))
    rotation = Rotation.draw(dimensions, block_dimensions, significance, seed)
    _, sample = _sample_vectors(
        valid_df, min(SAMPLE_VECTORS, SAMPLE_VALUES // dimensions), dimensions, seed
    )
    num_lists = max(
        1, min(math.isqrt(valid_df.count()), len(sample) // SAMPLE_PER_LIST)
    )
    centroids = _spherical_kmeans(
        rotation.directions(sample if len(sample) else np.ones((1, dimensions))),
        num_lists,
    )

    def assign_lists(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, ROUTED_VECTORS):
            directions = rotation.directions(lists_to_matrix(batch["embedding"]))
            list_ids = pa.array((directions @ centroids.T).argmax(axis=1))
            yield batch.append_column(
                "direction", matrix_to_list_array(directions)
            ).append_column("list_id", list_ids)

    schema = (
        "vec_id long, embedding array<double>, direction array<float>, list_id long"
    )
    indexed_df = materialize(map_partitions(valid_df, assign_lists, schema))
    list_sizes = dict(indexed_df.groupBy("list_id").count().collect())
    return VectorIndex(
        indexed_df,
        rotation,
        centroids,
        np.array([list_sizes.get(i, 0) for i in range(num_lists)]),
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 20, target_recall: float = 0.97
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query by inner product, as ``query_id, rank, vec_id, score``.

    ``queries`` are validated and deduplicated like the indexed rows, and never match their own id. Scores are exact,
    in double precision, with ties broken by lowest ``vec_id``. Enough lists are probed to cover ``target_recall`` of
    the true neighbours.
    """
    queries = materialize(
        _deduplicate_vectors(_filter_valid_vectors(queries), index.centroids.shape[1])
    )
    routed_df = materialize(
        _route_queries(
            index, queries, _estimate_probe_count(index, queries, k, target_recall), k
        )
    )
    near_df = routed_df.select(
        "vec_id",
        "embedding",
        F.lit(-math.inf).alias("floor"),
        F.explode("near").alias("list_id"),
    )
    near_hits = materialize(
        _top_k_hits(
            _scan_lists(index, near_df, _tiles_per_list(routed_df, "near"), k), k
        )
    )

    thresholds = near_hits.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("floor")
    )
    far_df = routed_df.join(thresholds, "vec_id").select(
        "vec_id", "embedding", "floor", F.explode("far").alias("list_id")
    )
    hits = near_hits.drop("rank").unionByName(
        _scan_lists(index, far_df, _tiles_per_list(routed_df, "far"), k)
    )
    return _top_k_hits(hits, k).select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: VectorIndex, queries: DataFrame, results: DataFrame, k: int = 20
) -> float:
    """Estimate recall@k of ``results`` by brute force, using a different query sample from probe count tuning."""
    ground_truth = _brute_force_neighbours(
        index,
        _deduplicate_vectors(_filter_valid_vectors(queries), index.centroids.shape[1]),
        k,
        seed=1,
    )
    joined_df = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined_df.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = select_exact_columns(vectors, "vec_id", "embedding").selectExpr(
        "bigint(vec_id)", "cast(embedding as array<double>)"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.where(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _deduplicate_vectors(usable: DataFrame, dimensions: int) -> DataFrame:
    return first_per_key(
        usable.where(F.size("embedding") == dimensions), ["vec_id"], ["embedding"]
    )


def _sample_vectors(
    vectors: DataFrame, count: int, dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``count`` vectors by id hash and return their ids and embedding matrix."""
    sample_key = F.xxhash64(F.lit(seed), "vec_id") / 2.0**64 + 0.5
    oversampled_df = vectors.where(sample_key <= 2 * count / max(vectors.count(), 1))
    table = oversampled_df.orderBy(sample_key).limit(count).toArrow()
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)


def _spherical_kmeans(directions: np.ndarray, count: int) -> np.ndarray:
    centroids = directions[:count].copy()
    for _ in range(KMEANS_PASSES):
        sums = np.zeros_like(centroids)
        for chunk in np.array_split(directions, SAMPLE_PER_LIST):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _brute_force_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, seed: int
) -> DataFrame:
    """Find exact neighbours for a query sample, each with the number of ``probes`` needed to reach its list."""
    query_ids, sample = _sample_vectors(
        queries, RECALL_SAMPLE_QUERIES, index.centroids.shape[1], seed
    )
    probes = (
        _rank_inverted_lists(index.rotation, index.centroids, sample).argsort(axis=1)
        + 1
    )

    def select_top_candidates(batches: Batches) -> Batches:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            vec_ids = batch["vec_id"].to_numpy()
            scores = sample @ lists_to_matrix(batch["embedding"]).T
            # Keep k + 1 candidates, since one may be a self-match.
            cutoff_idx = min(k, len(batch) - 1)
            thresholds = -np.partition(-scores, cutoff_idx, axis=1)[:, [cutoff_idx]]
            is_tied = scores == thresholds
            query_idx, row_idx = np.nonzero(
                (scores > thresholds) | (is_tied & (is_tied.cumsum(axis=1) <= k + 1))
            )
            columns = {
                "query_id": query_ids[query_idx],
                "vec_id": vec_ids[row_idx],
                "score": scores[query_idx, row_idx],
            }
            yield pa.record_batch(
                columns
                | {"probes": probes[query_idx, batch["list_id"].to_numpy()[row_idx]]}
            )

    hits = map_partitions(
        index.rows.drop("direction"),
        select_top_candidates,
        f"{_HITS_SCHEMA}, probes long",
    )
    return _top_k_hits(hits.where("query_id != vec_id"), k)


def _estimate_probe_count(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> int:
    return math.ceil(
        _brute_force_neighbours(index, queries, k, seed=0)
        .agg(F.percentile("probes", recall))
        .first()[0]
        or 1
    )


def _rank_inverted_lists(
    rotation: Rotation, centroids: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    return np.argsort(
        -rotation.directions(vectors) @ centroids.T, axis=1, kind="stable"
    )


def _route_queries(
    index: VectorIndex, queries: DataFrame, probes: int, k: int
) -> DataFrame:
    """Add each query's ``near`` and ``far`` list ids. Near lists cover at least ``k`` other vectors, if available."""
    rotation = index.rotation
    centroids = index.centroids
    list_sizes = index.list_sizes

    def route_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, ROUTED_VECTORS):
            order = _rank_inverted_lists(
                rotation, centroids, lists_to_matrix(batch["embedding"])
            )
            ranks = np.arange(len(list_sizes))
            is_near = (list_sizes[order].cumsum(axis=1) - list_sizes[order] <= k) | (
                ranks < math.isqrt(probes) // 2
            )
            for name, mask in (("near", is_near), ("far", ~is_near & (ranks < probes))):
                mask = mask & (list_sizes[order] > 0)
                batch = batch.append_column(
                    name,
                    Ragged.of_lengths(order[mask], mask.sum(axis=1)).to_list_array(),
                )
            yield batch

    return map_partitions(
        queries,
        route_batches,
        "vec_id long, embedding array<double>, near array<long>, far array<long>",
    )


def _tiles_per_list(routed_df: DataFrame, list_ids_col: str) -> dict[int, int]:
    counts = (
        routed_df.select(F.explode(list_ids_col).alias("list_id"))
        .groupBy("list_id")
        .count()
    )
    return {
        list_id: math.ceil(count / TILE_QUERIES) for list_id, count in counts.collect()
    }


def _scan_lists(
    index: VectorIndex,
    probes_df: DataFrame,
    query_bucket_counts: dict[int, int],
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` hits above its ``floor`` threshold from every tile of the lists it probes."""
    rotation = index.rotation

    def lookup_by_list_id(values: list[int]) -> Column:
        return F.get(
            F.from_json(F.lit(str(values)), "array<int>"), F.col("list_id").cast("int")
        )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        replicas = F.explode(
            F.when(
                num_buckets[replica_col] > 0,
                F.sequence(F.lit(0), num_buckets[replica_col] - 1),
            )
        )
        return df.withColumn(replica_col, replicas).withColumn(
            salt_col, F.pmod(F.hash("vec_id"), num_buckets[salt_col])
        )

    def scan_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(index_table):
            return pa.table(
                {
                    "query_id": np.zeros(0, np.int64),
                    "vec_id": np.zeros(0, np.int64),
                    "score": np.zeros(0),
                }
            )
        query_matrix = lists_to_matrix(query_table["embedding"])
        index_matrix = lists_to_matrix(index_table["embedding"])
        queries = Vectors(
            query_table["vec_id"].to_numpy(),
            query_matrix,
            rotation.column_blocks(rotation.directions(query_matrix)),
        )
        candidates = Vectors(
            index_table["vec_id"].to_numpy(),
            index_matrix,
            rotation.column_blocks(lists_to_matrix(index_table["direction"])),
        )
        hits, _ = scan_top_k(
            queries, query_table["floor"].to_numpy(), candidates, rotation.shares, k
        )
        return pa.table(
            {
                "query_id": queries.ids[hits.query],
                "vec_id": hits.ids,
                "score": hits.scores,
            }
        )

    num_buckets = {
        "query_part": lookup_by_list_id(
            [query_bucket_counts.get(i, 0) for i in range(len(index.list_sizes))]
        ),
        "vector_part": lookup_by_list_id(
            [math.ceil(size / TILE_VECTORS) for size in index.list_sizes]
        ),
    }
    query_groups = salt_and_replicate(probes_df, "query_part", "vector_part").groupBy(
        "list_id", *num_buckets
    )
    index_groups = salt_and_replicate(index.rows, "vector_part", "query_part").groupBy(
        "list_id", *num_buckets
    )
    return query_groups.cogroup(index_groups).applyInArrow(scan_tile, _HITS_SCHEMA)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
