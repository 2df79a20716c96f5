"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.joins import join_lookup
from shelfgap.workspace import materialize

# Number of edges that fit comfortably in a single task's memory.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edge_list: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, identified by a representative node.

    Each iteration merges every node into its lowest-hash neighbour, which shrinks any graph, including long
    chains, by a constant factor. Once at most ``max_task_edges`` edges remain, a single task runs union-find.
    """
    edges = materialize(edge_list.toDF("node", "other"))
    merges: list[DataFrame] = []
    while not merges or edges.count() > max_task_edges:
        merges.append(materialize(_merge_targets(edges, seed=len(merges))))
        edges = materialize(_contract_edges(edges, merges[-1]))

    labels = _label_with_union_find(edges)
    for merge in reversed(merges):
        labelled = join_lookup(
            merge, labels.toDF("target", "component"), ["target"], "left"
        )
        labels = labelled.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("node", "other")
    hashed = [
        F.struct(F.xxhash64(name, F.lit(seed)).alias("hash"), F.col(name).alias("id"))
        for name in endpoints
    ]
    candidates = edges.select(
        F.explode(F.array(*endpoints)).alias("node"), F.least(*hashed).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("target"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    remapped = join_lookup(edges, targets.toDF("node", "one"), ["node"])
    remapped = join_lookup(remapped, targets.toDF("other", "two"), ["other"]).where(
        F.col("one") != F.col("two")
    )
    return remapped.select(
        F.least("one", "two").alias("node"), F.greatest("one", "two").alias("other")
    ).distinct()


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        schema = None
        for batch in batches:
            schema = batch.schema
            for node, neighbour in zip(*batch.to_pydict().values()):
                parent[find_root(node)] = find_root(neighbour)
        if parent:
            yield pa.record_batch(
                [list(parent), [find_root(node) for node in parent]], schema=schema
            )

    return edges.coalesce(1).mapInArrow(union_find, edges.schema)
