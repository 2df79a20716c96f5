"""Greedy one-to-one bipartite matching over groups of interchangeable members.

Scores are defined per pair of groups. Each group always assigns its lowest unassigned id next, which avoids the
cross product of two groups' members. For a large group of duplicates, that could be billions of pairs.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.columns import union_by_name
from shelfgap.operators.components import connected_components
from shelfgap.operators.dedupe import top_per_key
from shelfgap.operators.joins import join_lookup
from shelfgap.operators.ordered import OrderedGroups, running_sum
from shelfgap.workspace import materialize_with_stats, distribute_library

# Per-task limits: the number of pairs, and the member budget per pair.
MAX_PAIRS_PER_TASK = 500_000
MEMBERS_PER_PAIR = 3

# Components with at most this many rows are batched into bundles of roughly this many pairs.
BUNDLE_ROWS = 2_000

ASSIGNMENT_COLUMNS = {"id": "bigint", "partner_id": "bigint", "score": "double"}


def greedy_assignment(
    pairs: DataFrame, members: DataFrame, task_pairs: int = MAX_PAIRS_PER_TASK
) -> DataFrame:
    """Return ``(id, partner_id, score)`` matches chosen greedily by descending score, using each id at most once.

    Ties are broken by lowest ``id``, then ``partner_id``. Two exact steps alternate until no candidate pairs remain.
    First, mutual best pairs are assigned, since no other match can affect them. This repeats while many pairs remain
    and each round resolves a sizable fraction. Chains and ties yield only one such pair per round, so the remaining
    pairs are then split into connected components and processed in parallel. For a component too large for one task,
    each round processes the top ``task_pairs`` pairs, after which the rest usually splits into smaller components.

    Args:
        pairs: Rows of ``(group, partner_group, score)``.
        members: Rows of ``(id, group)`` for both sides. No id or group may appear on both sides. An id may belong
            to several groups, in which case two ids get the highest score among their group pairs.
        task_pairs: Maximum number of pairs per task.
    """
    distribute_library(pairs.sparkSession)
    unassigned, candidates = _filter_assignable(pairs, members.select("id", "group"))
    assignments = []
    while True:
        previous_count = candidates.count()
        assignments.append(
            materialize_with_stats(_mutual_best_pairs(candidates, unassigned))
        )
        unassigned, candidates = _remove_assigned(
            assignments[-1], unassigned, candidates
        )
        remaining = candidates.count()
        if task_pairs < remaining <= 0.75 * previous_count:
            continue
        components = _find_components(
            candidates,
            unassigned,
            task_pairs,
            bundles=remaining // min(BUNDLE_ROWS, task_pairs) + 1,
        )
        pairs, pending_members = (
            join_lookup(df, components, ["group"]) for df in (candidates, unassigned)
        )
        assignments.append(
            _assign_by_component(
                pairs.where("fits"), pending_members.where("fits"), "bundle"
            )
        )
        if components.where("NOT fits").isEmpty():
            return union_by_name(assignments)
        pairs = pairs.where("NOT fits")
        pending_members = pending_members.where("NOT fits")
        assignments.append(
            materialize_with_stats(
                _assign_top_pairs(pairs, pending_members, task_pairs)
            )
        )
        unassigned, candidates = _remove_assigned(
            assignments[-1], pending_members, pairs
        )


def _best_first_order() -> list[Column]:
    return [F.desc("score"), F.asc("id"), F.asc("partner_id")]


def _with_next_members(pairs: DataFrame, unassigned: DataFrame) -> DataFrame:
    """Keep pairs where both groups have unassigned members, adding each group's lowest such id and their count."""
    group_stats = unassigned.groupBy("group").agg(
        F.min("id").alias("id"), F.count("*").alias("size")
    )
    pairs = join_lookup(
        pairs.select("group", "partner_group", "score"), group_stats, ["group"]
    )
    return join_lookup(
        pairs,
        group_stats.toDF("partner_group", "partner_id", "partner_size"),
        ["partner_group"],
    )


def _members_in_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    groups = pairs.select(
        F.explode(F.array("group", "partner_group")).alias("group")
    ).distinct()
    return join_lookup(members, groups, ["group"], "left_semi")


def _filter_assignable(
    pairs: DataFrame, unassigned: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the assignable members and pairs. Members include their group's ``next`` id and ``best`` score."""
    pairs = materialize_with_stats(_with_next_members(pairs, unassigned))
    sides = [
        F.struct(F.col(f"{side}group").alias("group"), F.col(f"{side}id").alias("next"))
        for side in ("", "partner_")
    ]
    groups = (
        pairs.select(F.inline(F.array(*sides)), "score")
        .groupBy("group", "next")
        .agg(F.max("score").alias("best"))
    )
    return materialize_with_stats(join_lookup(unassigned, groups, ["group"])), pairs


def _remove_assigned(
    assignments: DataFrame, unassigned: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    assigned_ids = assignments.select(
        F.explode(F.array("id", "partner_id")).alias("id")
    )
    return _filter_assignable(
        pairs,
        materialize_with_stats(
            unassigned.select("id", "group").join(assigned_ids, "id", "left_anti")
        ),
    )


def _mutual_best_pairs(pairs: DataFrame, unassigned: DataFrame) -> DataFrame:
    endpoints = pairs.select(
        *ASSIGNMENT_COLUMNS, F.explode(F.array("id", "partner_id")).alias("end")
    )
    # An id that isn't next in its group may still get the group's best score. Its sentinel has null ids, so it wins ties.
    sentinels = unassigned.where(F.col("id") != F.col("next")).select(
        F.col("best").alias("score"), F.col("id").alias("end")
    )
    best = top_per_key(
        endpoints.unionByName(sentinels, allowMissingColumns=True),
        ["end"],
        _best_first_order(),
        1,
    )
    return (
        best.where(F.isnotnull("id"))
        .groupBy(*ASSIGNMENT_COLUMNS)
        .count()
        .where(F.col("count") == 2)
        .drop("count")
    )


def _find_components(
    pairs: DataFrame, unassigned: DataFrame, task_pairs: int, bundles: int
) -> DataFrame:
    """Label each group with its ``component``. Groups are connected by pairs and by shared members.

    ``has_all_pairs`` is true if the component's pairs fit in one task, and ``fits`` if its members do too.
    Components in the same ``bundle`` can be processed together.
    """
    shared = unassigned.join(
        unassigned.groupBy("id").agg(F.min("group").alias("first")), "id"
    ).where("group != first")
    edges = pairs.select("group", "partner_group").union(
        shared.select("group", "first")
    )
    labels = materialize_with_stats(
        connected_components(edges).toDF("group", "component")
    )
    labelled = join_lookup(
        union_by_name([pairs.select("group", "score"), unassigned]), labels, ["group"]
    )
    has_all_pairs = F.count("score") <= task_pairs
    fits_in_task = has_all_pairs & (F.count("id") <= task_pairs * MEMBERS_PER_PAIR)
    component_hash = F.xxhash64("component")
    bundle = F.when(
        F.count("*") <= BUNDLE_ROWS, F.pmod(component_hash, F.lit(bundles))
    ).otherwise(component_hash)
    aggs = (
        has_all_pairs.alias("has_all_pairs"),
        fits_in_task.alias("fits"),
        bundle.alias("bundle"),
    )
    return materialize_with_stats(
        join_lookup(labels, labelled.groupBy("component").agg(*aggs), ["component"])
    )


def _assign_top_pairs(
    pairs: DataFrame, unassigned: DataFrame, task_pairs: int
) -> DataFrame:
    """Assign each component's top pairs, using as many of each group's lowest unassigned ids as fit in a task."""

    def add_row_index(
        df: DataFrame, key: str, order: list[str], name: str
    ) -> DataFrame:
        ordered = OrderedGroups([key], order)
        return ordered.before(
            ordered.slice(df), **{name: running_sum(F.lit(1))}
        ).select(*df.columns, name)

    sort_cols = ["loss", "id", "partner_id", "group", "partner_group"]
    ranked_pairs = add_row_index(
        pairs.withColumn("loss", -F.col("score")), "component", sort_cols, "place"
    )
    top_pairs = materialize_with_stats(ranked_pairs.where(F.col("place") < task_pairs))
    queues = add_row_index(
        _members_in_pairs(top_pairs, unassigned), "group", ["id"], "ahead"
    )
    members = add_row_index(queues, "component", ["ahead", "id", "group"], "place")
    return _assign_by_component(
        top_pairs,
        members.where(F.col("place") < task_pairs * MEMBERS_PER_PAIR),
        "component",
    )


def _assign_by_component(pairs: DataFrame, members: DataFrame, key: str) -> DataFrame:
    def assign_cogroup(pairs: pa.Table, members: pa.Table) -> pa.Table:
        pairs = pairs.sort_by(
            [("score", "descending"), ("id", "ascending"), ("partner_id", "ascending")]
        )
        [last_pair] = pairs.slice(len(pairs) - 1).to_pylist()
        queues = defaultdict(list)
        for member, group in _iter_rows(
            members.sort_by([("id", "descending")]), "id", "group"
        ):
            queues[group].append(member)
        sizes = dict(_iter_rows(pairs, "group", "size")) | dict(
            _iter_rows(pairs, "partner_group", "partner_size")
        )
        truncated_sizes = {
            group: len(queues[group])
            for group, size in sizes.items()
            if size > len(queues[group])
        }
        truncated_groups = defaultdict(list)
        for group in truncated_sizes:
            for member in queues[group]:
                truncated_groups[member].append(group)

        # Stop once the next match could involve a pair or member that wasn't sent to this task.
        assignments = []
        for pair in _assign_greedily(
            _iter_rows(pairs, "score", "group", "partner_group"), queues
        ):
            if not last_pair["has_all_pairs"] and _pair_sort_key(pair) > _pair_sort_key(
                last_pair
            ):
                break
            assignments.append(pair)
            affected_groups = [
                *truncated_groups.get(pair["id"], ()),
                *truncated_groups.get(pair["partner_id"], ()),
            ]
            for group in affected_groups:
                truncated_sizes[group] -= 1
            if not all(truncated_sizes[group] for group in affected_groups):
                break
        return pa.Table.from_pylist(assignments)

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ASSIGNMENT_COLUMNS.items()
    )
    members = members.select(
        *(F.col(name).alias(name) for name in (key, "id", "group"))
    )
    return (
        pairs.groupBy(key)
        .cogroup(members.groupBy(key))
        .applyInArrow(assign_cogroup, schema)
    )


def _iter_rows(table: pa.Table, *names: str) -> Iterator[tuple]:
    return zip(*(table[name].to_numpy().tolist() for name in names))


def _pair_sort_key(pair: dict) -> tuple:
    return -pair["score"], pair["id"], pair["partner_id"]


def _assign_greedily(
    pairs: Iterable[tuple], queues: dict[int, list[int]]
) -> Iterator[dict]:
    """For each score, repeatedly match the lowest unassigned id to the lowest unassigned id in its partner groups.

    ``pairs`` holds ``(score, group, partner_group)`` tuples. Each queue is sorted by descending id.
    """
    assigned_ids = set()

    def peek_unassigned(group: int) -> int | None:
        queue = queues[group]
        while queue and queue[-1] in assigned_ids:
            queue.pop()
        return queue[-1] if queue else None

    for score, tied_pairs in groupby(pairs, lambda pair: pair[0]):
        candidates = defaultdict(list)
        for _, group, partner_group in tied_pairs:
            if (
                peek_unassigned(group) is not None
                and (partner_id := peek_unassigned(partner_group)) is not None
            ):
                heappush(candidates[group], (partner_id, partner_group))
        heap = [
            ((peek_unassigned(group), partners[0][0]), group)
            for group, partners in candidates.items()
        ]
        heapify(heap)
        while heap:
            queued_ids, group = heappop(heap)
            current_ids = peek_unassigned(group), _lowest_free_id(
                candidates[group], peek_unassigned
            )
            if current_ids == queued_ids:
                assigned_ids.update(current_ids)
                yield {
                    "id": current_ids[0],
                    "partner_id": current_ids[1],
                    "score": score,
                }
            if None not in current_ids:
                heappush(heap, (current_ids, group))


def _lowest_free_id(
    heap: list[tuple[int, int]], peek_unassigned: Callable[[int], int | None]
) -> int | None:
    """Return the lowest unassigned id in a heap of ``(id, group)``, lazily refreshing stale entries."""
    while heap:
        queued_id, group = heap[0]
        current_id = peek_unassigned(group)
        if current_id == queued_id:
            return queued_id
        heappop(heap)
        if current_id is not None:
            heappush(heap, (current_id, group))
    return None
