"""Tests comparing the skew-handling operators with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    cos,
    desc,
    exp,
    explode,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from adtally.operators.components import connected_components
from adtally.operators.fixed_point import solve_fixed_point
from adtally.operators.ordering import (
    with_group_row_numbers,
    with_running_aggregates,
    top_per_group,
)
from adtally.operators.pairs import count_shared_groups
from adtally.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HotKeys,
    Lookup,
    grid_join,
    salted_join,
)
from adtally.session import materialize
from tests.support import (
    collect_column,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with key 0 in a third of its rows, with coalescing disabled to expose partition sizes."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf_overrides):
        yield spark.range(0, NUM_ROWS, numPartitions=16).select(
            "id", key, F.hash("id").alias("value")
        )


def get_max_partition_size(df):
    return max(
        Counter(
            collect_column(df.withColumn("task", spark_partition_id()), "task")
        ).values()
    )


def test_only_frequent_keys_are_detected_as_hot(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert skewed.filter("key = 0").filter(~hot_keys.is_hot).isEmpty()
    assert not HotKeys.find(skewed, ["id"])


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_window_and_distribute_hot_key(skewed, inclusive):
    value = col("value")
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    expected_df = skewed.select(
        "*", F.sum(value).over(window), F.max(value).over(window)
    )
    result_df = with_running_aggregates(
        skewed,
        ["key"],
        ["id"],
        inclusive=inclusive,
        total=(F.sum, value),
        peak=(F.max, value),
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)
    assert (
        get_max_partition_size(result_df)
        < NUM_ROWS / 6
        < get_max_partition_size(expected_df)
    )


def test_running_aggregates_distribute_duplicate_rows(skewed):
    result_df = with_running_aggregates(
        skewed.select("key", lit(1).alias("at")), ["key"], ["at"], seen=(F.sum, lit(1))
    )
    assert sorted(collect_column(result_df.filter("key = 0"), "seen")) == list(
        range(1, skewed.filter("key = 0").count() + 1)
    )
    assert get_max_partition_size(result_df) < NUM_ROWS / 6


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, skewed, how):
    right_df = spark.range(0, 1000, 2).select(
        col("id").alias("key"), explode(lit(["a", "b"])).alias("label")
    )
    result_df = salted_join(skewed, right_df, ["key"], how)
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        skewed.join(right_df, "key", how)
    )
    assert get_max_partition_size(result_df) < 2 * NUM_ROWS / 6


def test_salted_join_distributes_single_partition_duplicates_independently_of_row_order(
    spark, as_if_large
):
    df = spark.range(0, 3000, numPartitions=1).selectExpr(
        "id div 10000 AS key", "id % 2 AS value"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        hot_keys = HotKeys.find(df, ["key"])
        partition_assignments = []
        for order in (asc("value"), desc("value")):
            sorted_df = materialize(df.sortWithinPartitions(order))
            joined_df = salted_join(
                sorted_df, spark.range(2).toDF("key"), ["key"], hot=hot_keys
            )
            partition_assignments.append(
                collect_sorted_tuples(
                    joined_df.withColumn("task", spark_partition_id())
                )
            )
            assert get_max_partition_size(joined_df) < 1000
    assert (
        partition_assignments[0] == partition_assignments[1]
        and len(partition_assignments[0]) == 3000
    )


def test_salted_join_supports_maps_and_dotted_column_names(spark, as_if_large):
    df = spark.range(100).selectExpr(
        "id div 1000 AS key", "id AS `a.b`", "struct(map('k', id) AS tags) AS nested"
    )
    joined_df = salted_join(df, spark.range(1).toDF("key"), ["key"])
    assert joined_df.filter("`a.b` = nested.tags.k").count() == 100


def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(spark, skewed):
    lookup_df = spark.range(1000).select(
        col("id").alias("key"), repeat(lit("x"), 100).alias("name")
    )
    for threshold, expect_broadcast in (("200000", True), ("100000", False)):
        with settings(spark, {BROADCAST_BYTES_SETTING: threshold}):
            joined_df = Lookup(lookup_df, ["key"]).join(skewed)
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expect_broadcast
        assert joined_df.count() == NUM_ROWS


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], ["id"], 2)
    assert collect_sorted_tuples(top_df.filter("key = 0"), "rank", "id") == [
        (1, 0),
        (2, 3),
    ]
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]


def test_running_aggregates_distribute_single_partition_duplicates(spark):
    duplicates_df = spark.range(0, NUM_ROWS, numPartitions=1).selectExpr(
        "id div 1000000 AS key", "id div 2000000 AS value"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = with_running_aggregates(
            duplicates_df, ["key"], ["value"], seen=(F.sum, lit(1))
        )
        assert sorted(collect_column(result_df, "seen")) == list(range(1, NUM_ROWS + 1))
        assert get_max_partition_size(result_df) < NUM_ROWS / 3


@pytest.mark.parametrize("hot_sides", [(True, False), (False, True), (True, True)])
def test_grid_join_distributes_hot_key_on_either_side(spark, as_if_large, hot_sides):
    left_df, right_df = (
        spark.range(300).select(
            when(lit(is_hot) & (col("id") > 30), 0).otherwise(col("id")).alias("key"),
            col("id").alias(name),
        )
        for name, is_hot in zip("ab", hot_sides, strict=True)
    )
    joined_df = grid_join(
        left_df,
        right_df,
        ["key"],
        [HotKeys.find(df, ["key"]) for df in (left_df, right_df)],
    )
    expected = collect_sorted_tuples(left_df.join(right_df, "key"))
    assert collect_sorted_tuples(joined_df) == expected
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_size(joined_df) < len(expected) / 3


def test_group_row_numbering_is_contiguous_and_distributed(skewed):
    df = skewed.withColumn("part", (col("key") > 0).cast("int"))
    result_df, next_numbers = with_group_row_numbers(
        df, "part", ["value", "id"], "number", {1: 500}
    )
    for group, start in ((0, 0), (1, 500)):
        numbers = [
            number
            for *_, number in collect_sorted_tuples(
                result_df.filter(col("part") == group), "value", "id", "number"
            )
        ]
        assert numbers == list(range(start, next_numbers[group]))
    assert get_max_partition_size(result_df) < NUM_ROWS / 6


@pytest.mark.parametrize("tile_size", [3, 64])
def test_shared_group_counts_match_brute_force_pair_counts(
    spark, as_if_large, tile_size
):
    rng = random.Random(2)
    groups = [
        range(40),
        *(rng.sample(range(40), rng.randrange(1, 8)) for _ in range(60)),
    ]
    rows = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    expected = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    result_df = count_shared_groups(
        spark.createDataFrame(rows, "grp int, member int"),
        "grp",
        "member",
        tile_size=tile_size,
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark, as_if_large):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)], "a int, b int"
    )
    members = defaultdict(list)
    for node, component in collect_sorted_tuples(connected_components(edges_df)):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(201)),
        list(range(1000, 1200)),
        [2000, 2001],
        [3000],
    ]


def test_solve_fixed_point_converges_or_raises(spark):
    initial_df = spark.range(3).withColumn("value", col("id") / 2)
    converged_df = solve_fixed_point(
        initial_df,
        "id",
        lambda df: df.withColumn("value", cos("value")),
        tolerance=1e-9,
    )
    assert collect_column(converged_df, "value") == pytest.approx([0.7390851332] * 3)
    with pytest.raises(RuntimeError, match="no fixed point"):
        solve_fixed_point(
            initial_df,
            "id",
            lambda df: df.withColumn("value", exp("value")),
            1e-9,
            max_sweeps=2,
        )
