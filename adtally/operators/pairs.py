"""Pairwise co-occurrence counts of group members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
    sort_array,
)

from adtally.operators.ordering import with_running_aggregates
from adtally.session import materialize, get_shuffle_partitions

TILE_SIZE = 64


def count_shared_groups(
    memberships_df: DataFrame,
    group_col: str,
    member_col: str,
    scope: Sequence[str] = (),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Count the common groups of each co-occurring member pair ``a < b`` per ``scope``, in column ``shared``.

    A self-join would generate all pairs of a large group in one task. Instead, each group's
    sorted members are split into tiles of bounded size and identical tiles are counted, so each
    combination is exploded once however many groups contain it. Groups with several tiles are
    distributed as tile pairs. ``memberships_df`` must be deduplicated and is read more than once.
    """
    group_keys = [*scope, group_col]
    ranked_df = with_running_aggregates(
        memberships_df, group_keys, [member_col], rank=(F.sum, lit(1))
    )
    tiles_df = materialize(
        ranked_df.groupBy(*group_keys, ceil(col("rank") / tile_size).alias("tile"))
        .agg(sort_array(collect_list(member_col)).alias("members"))
        .filter((size("members") > 1) | (col("tile") > 1))
    )
    same_tile_df = tiles_df.select(
        *scope, col("members").alias("a"), col("members").alias("b")
    )
    later_tiles_df = tiles_df.filter("tile > 1").select(
        *group_keys,
        col("members").alias("b"),
        explode(sequence(lit(1), col("tile") - 1)).alias("tile")
    )
    cross_tile_df = tiles_df.withColumnRenamed("members", "a").join(
        later_tiles_df.hint("merge"), [*group_keys, "tile"]
    )
    return (
        same_tile_df.unionByName(cross_tile_df.select(*scope, "a", "b"))
        .groupBy(*scope, "a", "b")
        .count()
        # Tiles are small but explode into many rows, so their partitions must not be coalesced by size.
        .repartition(
            get_shuffle_partitions(memberships_df.sparkSession), *scope, "a", "b"
        )
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter("a < b")
        .groupBy(*scope, "a", "b")
        .agg(F.sum("count").alias("shared"))
    )
