"""Order-dependent operations that avoid sorting a large group in a single task."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from adtally.functions.json_values import json_literal
from adtally.operators.skew import HotKeys
from adtally.session import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    inclusive: bool = True,
    hot: HotKeys | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, such as ``seen=(F.sum, F.lit(1))``.

    Each aggregate covers the preceding rows and, if ``inclusive``, the current row. Ties in
    ``order`` are broken arbitrarily. Regular keys use a plain window. Hot keys are range
    partitioned first, and each range starts with a seed row holding the aggregates of the
    preceding ranges, which gives the same result.
    """
    hot = HotKeys.find(rows, keys) if hot is None else hot
    rows = rows.withColumns({name: value for name, (_, value) in aggregates.items()})
    if not hot:
        return _apply_window_aggregates(rows, keys, order, aggregates, inclusive)

    # Sort by every column so the generated ids, which break ties even between duplicates, are stable across task retries.
    hot_df = rows.filter(hot.is_hot).sortWithinPartitions(*keys, *order, *rows.columns)
    ranges_df = materialize(
        _range_partition(
            hot_df, [*keys, *order], monotonically_increasing_id(), hot.total_parts
        )
    )
    subtotals_df = ranges_df.groupBy(*keys, "_range").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    )
    seeds_df = _apply_window_aggregates(
        subtotals_df, keys, ["_range"], aggregates, inclusive=False
    ).withColumn("_seed", lit(True))
    seeded_df = (
        rows.filter(~hot.is_hot)
        .unionByName(ranges_df, allowMissingColumns=True)
        .unionByName(seeds_df, allowMissingColumns=True)
    )
    aggregated_df = _apply_window_aggregates(
        seeded_df, [*keys, "_range"], [desc("_seed"), *order], aggregates, inclusive
    )
    return aggregated_df.filter(isnull("_seed")).drop("_range", "_seed")


def _range_partition(
    rows: DataFrame,
    sort_key: Sequence[str],
    tiebreaker: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Range partition rows by the sort key and store the partition id in ``_range``.

    ``tiebreaker`` separates rows with equal keys and must be deterministic across task retries.
    Spark resamples the range bounds on every run, so materialize the result before reusing it.
    """
    tagged_df = rows.withColumn("_range", tiebreaker)
    partition_cols = [*sort_key, "_range"]
    partitioned_df = (
        tagged_df.repartitionByRange(num_partitions, *partition_cols)
        if num_partitions
        else tagged_df.repartitionByRange(*partition_cols)
    )
    return partitioned_df.withColumn("_range", spark_partition_id())


def _apply_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
    inclusive: bool,
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return rows.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )


def with_row_numbers(
    rows: DataFrame, order: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Sort rows globally and add consecutive row numbers in ``output_col``, beginning at ``start``."""
    return with_group_row_numbers(rows, None, order, output_col, {0: start})[0]


def with_group_row_numbers(
    rows: DataFrame,
    group_col: str | None,
    order: Sequence[str],
    output_col: str,
    start_offsets: Mapping[int, int],
) -> tuple[DataFrame, dict[int, int]]:
    """Add row numbers per ``group_col``, a low-cardinality integer column such as a topic partition.

    Each group starts at its entry in ``start_offsets``, or at 0. Also returns the start offsets for the next batch.
    Only one count per Spark partition and group is collected, to compute where each partition's numbering starts.
    """
    sort_key = [group_col, *order] if group_col else list(order)
    group = col(group_col) if group_col else lit(0)
    ranges_df = materialize(
        _range_partition(rows, sort_key, spark_partition_id())
        .sortWithinPartitions(*sort_key)
        .withColumns({"_group": group, output_col: monotonically_increasing_id()})
    )
    partition_stats = (
        ranges_df.groupBy("_range", "_group")
        .agg(F.min(output_col), count("*"))
        .collect()
    )
    next_offsets = defaultdict(int, start_offsets)
    id_deltas: list[dict[str, int]] = [
        {} for _ in range(max((row[0] for row in partition_stats), default=0) + 1)
    ]
    for partition_id, group_id, first_id, row_count in sorted(partition_stats):
        id_deltas[partition_id][str(group_id)] = next_offsets[group_id] - first_id
        next_offsets[group_id] += row_count
    id_delta = get(json_literal(id_deltas, "array<map<string,long>>"), "_range")[
        col("_group").cast("string")
    ]
    return ranges_df.withColumn(output_col, col(output_col) + id_delta).drop(
        "_range", "_group"
    ), dict(next_offsets)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked from 1 in ``output_col``.

    Spark applies the limit in each task before the shuffle (for limits up to 1000 by default),
    so a hot key shuffles only a few rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(output_col, rank).filter(col(output_col) <= limit)
