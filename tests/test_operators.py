import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.times import hours
from shelfgap.operators.asof import asof_join
from shelfgap.operators.assignment import greedy_assignment
from shelfgap.operators.columns import (
    compute_once,
    normalize_column_names,
    resolve_name_collisions,
)
from shelfgap.operators.components import connected_components
from shelfgap.operators.dedupe import first_per_key, last_per_key
from shelfgap.operators.joins import join_lookup, upsert
from shelfgap.operators.median import exact_median
from shelfgap.operators.ordered import (
    SLICE,
    OrderedGroups,
    add_ordered_id,
    running_max,
    running_min,
    running_sum,
)
from shelfgap.operators.profile import exact_profile
from tests import brute_force
from tests.builders import BASE_TIME, make_df
from tests.compare import assert_same_rows


def capture_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def generate_skewed_keys(rng: random.Random, count: int) -> list[str | None]:
    return rng.choices(["hot", None, *"abcdefghij"], [20, 5, *[1] * 10], k=count)


def test_deduplication_keeps_entire_rows(spark):
    df = make_df(
        spark,
        [("a", 1, "x"), ("a", 2, None), (None, None, "y"), (None, 1, "z")],
        "k string, n int, v string",
    )
    assert_same_rows(
        last_per_key(df, ["k"], ["n"]).collect(), [("a", 2, None), (None, 1, "z")]
    )
    deduped_df = first_per_key(df, ["k"], ["n"], copies=F.count("*"))
    assert_same_rows(deduped_df.collect(), [("a", 1, "x", 2), (None, None, "y", 2)])


def test_deduplication_reduces_rows_before_shuffle(spark, capsys):
    df = spark.range(1000).withColumn("key", F.col("id") % 3)
    assert (
        "Partial"
        in capture_plan(last_per_key(df, ["key"], ["id"]), capsys).split("Exchange")[1]
    )


def test_lookup_join_splits_skewed_partitions(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(0, 20_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 100 == 0, F.col("id"))
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"], "left")
    assert max(row["count"] for row in joined_df.collect()) == 19_800
    assert "skew=true" in capture_plan(joined_df, capsys)


def test_compute_once_prevents_reevaluation_in_filter(spark, capsys):
    df = compute_once(spark.range(5), text=F.sha1(F.col("id").cast("string"))).where(
        F.col("text") > "a"
    )
    assert capture_plan(df, capsys).count("sha1") == 1


def test_upsert_replaces_entire_rows_and_evolves_schema(spark):
    target_df = make_df(
        spark, [("kept", 1, 1), ("changed", 2, 1)], "k string, v int, born int"
    )
    updates_df = make_df(
        spark,
        [("changed", None, 2, "x"), ("new", 4, 2, "y")],
        "k string, v int, born int, added string",
    )
    assert_same_rows(
        upsert(target_df, updates_df, ["k"], preserve=["born"]).collect(),
        [("kept", 1, 1, None), ("changed", None, 1, "x"), ("new", 4, 2, "y")],
    )


def test_column_name_normalization_and_collisions(spark):
    assert normalize_column_names(spark.range(1).toDF(" Product_Title ")).columns == [
        "product_title"
    ]
    with pytest.raises(ValueError, match="clash"):
        normalize_column_names(spark.range(1).select("id", F.col("id").alias("ID ")))
    assert list(
        resolve_name_collisions(["a", "A", "b", "b_", ""], taken=["b"]).values()
    ) == ["a", "A", "b__", "b_", "_"]


@pytest.mark.usefixtures("many_partitions")
def test_running_aggregates_carry_across_slices(spark):
    rng = random.Random(1)
    rows = [
        (key, position, rng.choice([None, *range(-5, 999)]))
        for position, key in enumerate(generate_skewed_keys(rng, 600))
    ]
    groups = OrderedGroups(["key"], ["place"])
    value_col = F.col("value")
    sliced_df = groups.slice(
        make_df(spark, rng.sample(rows, len(rows)), "key string, place int, value int")
    )
    result_df = groups.before(
        sliced_df, total=running_sum(value_col), top=running_max(value_col)
    )
    result_df = groups.after(result_df, low=running_min(value_col))

    expected = []
    for key, position, value in rows:
        preceding, following = (
            [
                other_value
                for other_key, _, other_value in frame
                if other_key == key and other_value is not None
            ]
            for frame in (rows[:position], rows[position + 1 :])
        )
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert_same_rows(result_df.drop(SLICE).collect(), expected)
    assert (
        max(row["count"] for row in sliced_df.groupBy("key", SLICE).count().collect())
        < len(rows) / 4
    )


@pytest.mark.usefixtures("many_partitions")
def test_ordered_ids_follow_sort_order(spark):
    rows = (
        add_ordered_id(spark.range(500), [F.desc("id")], "number")
        .orderBy("number")
        .collect()
    )
    assert [row.id for row in rows] == list(range(499, -1, -1))


@pytest.mark.usefixtures("many_partitions")
def test_exact_median(spark):
    rng = random.Random(2)
    rows = [(key, rng.randint(0, 80) / 4) for key in generate_skewed_keys(rng, 500)]
    rows += [("one", 3.0), ("two", 1.0), ("two", 2.0), ("two", None), ("none", None)]
    groups = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    assert_same_rows(
        exact_median(
            make_df(spark, rows, "key string, value double"), ["key"], "value"
        ).collect(),
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )


@pytest.mark.usefixtures("many_partitions")
def test_asof_join(spark):
    rng = random.Random(3)
    keys = generate_skewed_keys(rng, 600)
    events = [
        (key, BASE_TIME + timedelta(hours=rng.randint(0, 150)), event_id)
        for event_id, key in enumerate(keys)
    ]
    left, right = events[::2], events[1::2]
    input_dfs = (
        make_df(spark, side, "key string, seen timestamp_ntz, id int")
        for side in (left, right)
    )
    result_df = asof_join(*input_dfs, ["key"], "seen", "id", hours(3)).select(
        "id", "partner.id"
    )

    expected = []
    for key, event_time, event_id in left:
        candidates = [
            row[1:]
            for row in right
            if row[0] == key and event_time - timedelta(hours=3) <= row[1] <= event_time
        ]
        expected.append((event_id, max(candidates)[1] if candidates else None))
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("task_edges", [5, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, task_edges):
    rng = random.Random(4)
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, node) for node in range(1001, 1200)]
        + [(5000, 5000)]
    )
    edges += [(rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(140)]
    nodes_by_component = {}
    for node, component in connected_components(
        make_df(spark, edges, "a bigint, b bigint"), task_edges
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == brute_force.components(
        edges
    )


@pytest.mark.parametrize("task_pairs", [40, 10_000])
def test_greedy_assignment_matches_brute_force(spark, task_pairs):
    rng = random.Random(5)
    scores = {
        (rng.randint(1, 50), -rng.randint(1, 50)): rng.choice([0.5, 0.6, 0.75])
        for _ in range(200)
    }
    scores |= {
        (200 + step // 2, -200 - (step + 1) // 2): 1 - step / 1000 for step in range(30)
    }
    scores |= {(1, -1): 0.75, (1, -2): 0.75, (2, -1): 0.75}
    groups = sorted({group for group_pair in scores for group in group_pair})
    groups += [1] * 130 + [-1] * 90 + [-2] * 20 + rng.choices(groups, k=60)
    members = list(enumerate(rng.sample(groups, len(groups))))

    schema = "group bigint, partner_group bigint, score double"
    pairs_df = make_df(
        spark, [(*group_pair, score) for group_pair, score in scores.items()], schema
    )
    result_df = greedy_assignment(
        pairs_df, make_df(spark, members, "id bigint, group bigint"), task_pairs
    )
    all_pairs = [
        (a, b, scores[group_a, group_b])
        for a, group_a in members
        for b, group_b in members
        if (group_a, group_b) in scores
    ]
    assert_same_rows(result_df.collect(), brute_force.match_greedily(all_pairs))


@pytest.mark.parametrize("task_pairs", [30, 10_000])
def test_id_in_multiple_groups_is_assigned_once_by_highest_score(spark, task_pairs):
    rng = random.Random(6)
    members = [
        (sign * member_id, sign * rng.randint(1001, 1004))
        for member_id in range(1, 71)
        for sign in (1, -1)
    ]
    members += [(member_id, member_id) for member_id, _ in members]
    scores = {
        (rng.randint(1001, 1004), -rng.randint(1001, 1004)): rng.choice([0.5, 0.7])
        for _ in range(9)
    }
    scores |= {
        (rng.randint(1, 70), -rng.randint(1, 70)): rng.choice([0.6, 0.7, 0.8])
        for _ in range(70)
    }

    schema = "group bigint, partner_group bigint, score double"
    pairs_df = make_df(
        spark, [(*group_pair, score) for group_pair, score in scores.items()], schema
    )
    result_df = greedy_assignment(
        pairs_df, make_df(spark, members, "id bigint, group bigint"), task_pairs
    )
    all_pairs = [
        (a, b, scores[group_a, group_b])
        for a, group_a in members
        for b, group_b in members
        if (group_a, group_b) in scores
    ]
    assert_same_rows(result_df.collect(), brute_force.match_greedily(all_pairs))


def test_exact_profile_handles_empty_table(spark):
    profile_df = exact_profile(make_df(spark, [], "n int, `a.b` string"), ["n"])
    empty_stats = (0, None, 0, False, None)
    assert_same_rows(
        profile_df.collect(),
        [("n", "int", *empty_stats), ("a.b", "string", *empty_stats)],
    )
