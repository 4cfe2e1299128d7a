"""Joins that handle skewed keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
That excludes the common case here, where one side is aggregated on the join key.
"""

import copy
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from adtally.functions.json_values import json_literal
from adtally.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Keys with fewer rows than this are never worth splitting.
HOT_KEY_ROWS_SETTING = "spark.adtally.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000
# The maximum measured size at which a lookup table is broadcast.
BROADCAST_BYTES_SETTING = "spark.adtally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_SLOTS_PER_TASK = 16
# Over-split hot keys by this factor, because several splits can hash to the same partition.
_SPLIT_FACTOR = 4


@dataclass(frozen=True)
class HotKeys:
    """Keys too large for one task, represented by a column with the number of splits per key.

    Falsy if there are no hot keys. Affects only partitioning, never results.
    """

    parts: Column | None = None
    total_parts: int = 0

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Count rows per hash bucket and mark a bucket as hot if it exceeds half the average partition size.

        The bucket count depends on the number of shuffle partitions rather than the data, so the
        aggregation combines map-side and its result stays small regardless of key cardinality.
        """
        spark = df.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        num_buckets = num_partitions * _SLOTS_PER_TASK
        bucket = pmod(xxhash64(*keys), num_buckets).cast("int")
        bucket_counts = dict(df.groupBy(bucket).count().collect())
        min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        threshold = max(min_rows, sum(bucket_counts.values()) / (2 * num_partitions))
        hot_splits = {
            bucket_id: math.ceil(_SPLIT_FACTOR * count / threshold)
            for bucket_id, count in bucket_counts.items()
            if count > threshold
        }
        if not hot_splits:
            return cls()
        split_counts = json_literal(
            [hot_splits.get(bucket_id, 1) for bucket_id in range(num_buckets)],
            "array<int>",
        )
        return cls(get(split_counts, bucket), sum(hot_splits.values()))

    def __bool__(self) -> bool:
        return self.parts is not None

    @property
    def is_hot(self) -> Column:
        return self.parts > 1 if self else lit(False)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join by salting the hot keys of ``left_df`` and replicating the matching ``right_df`` rows for each salt.

    ``how`` must be an inner or left-sided join type.
    """
    hot = HotKeys.find(left_df, keys) if hot is None else hot
    if not hot:
        return left_df.join(right_df, list(keys), how)
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), hot.parts - 1))
    )
    return (
        _with_salt(left_df, "_salt", hot.parts)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def grid_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], hot: Sequence[HotKeys]
) -> DataFrame:
    """Inner join DataFrames with skew on either or both sides. ``hot`` holds the hot keys of each side.

    Each side is salted according to its own key sizes and replicated, so every pair of salts is joined once.
    """
    if not any(hot):
        return left_df.join(right_df, list(keys))
    split_counts = [hot_keys.parts if hot_keys else lit(1) for hot_keys in hot]
    salt_counts = [
        when(least(*split_counts) > 1, ceil(sqrt(count))).otherwise(count).cast("int")
        for count in split_counts
    ]

    def salt_and_replicate(df: DataFrame, side: int) -> DataFrame:
        salted_df = (
            _with_salt(df, f"_part{side}", salt_counts[side])
            if hot[side]
            else df.withColumn(f"_part{side}", lit(0))
        )
        return salted_df.withColumn(
            f"_part{1 - side}", explode(sequence(lit(0), salt_counts[1 - side] - 1))
        )

    return (
        salt_and_replicate(left_df, 0)
        .join(salt_and_replicate(right_df, 1), [*keys, "_part0", "_part1"])
        .drop("_part0", "_part1")
    )


def _with_salt(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    """Add a salt column that spreads each key's rows over ``num_salts`` values, even duplicates in one partition.

    Rows are sorted by content within each partition and then numbered. Unlike a random salt, this is deterministic when
    a retried task receives its rows in a different order. Maps and variants are not orderable, so they sort as strings.
    """
    sort_cols = [
        (
            col(f"`{column}`").cast("string")
            if "map<" in dtype or "variant" in dtype
            else col(f"`{column}`")
        )
        for column, dtype in df.dtypes
    ]
    sorted_df = df.sortWithinPartitions(xxhash64(*sort_cols), *sort_cols)
    return sorted_df.withColumn(
        salt_col, pmod(F.hash(monotonically_increasing_id()), num_salts)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


class Lookup:
    """A materialized lookup table with few rows per key, for joining to larger tables.

    It is broadcast if its measured size is within the threshold, and joined with :func:`salted_join` otherwise.
    Additional aggregates can be computed in the same pass and are stored in ``measures``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **measures: Column):
        self.keys = list(keys)
        size_bytes = expr(
            f"coalesce(sum({' + '.join(map(_estimated_size_sql, table.schema))}), 0)"
        )
        self.table, self.measures = materialize_with_metrics(
            table, bytes=size_bytes, **measures
        )
        self.fits_broadcast = self.measures["bytes"] <= get_broadcast_threshold(
            table.sparkSession
        )

    def revalued(self, table: DataFrame) -> "Lookup":
        """Return a copy with the same keys and new values of equal width. Its size is known, so it is not materialized."""
        updated = copy.copy(self)
        updated.table, updated.measures = table, {"bytes": self.measures["bytes"]}
        return updated

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        hot: HotKeys | None = None,
        **renames: str,
    ) -> DataFrame:
        """Join the lookup table to ``df``, after renaming the lookup's columns as ``old="new"``."""
        table = self.table.withColumnsRenamed(renames)
        join_keys = [renames.get(key, key) for key in self.keys]
        if self.fits_broadcast:
            return df.join(broadcast(table), join_keys, how)
        return salted_join(df, table.hint("merge"), join_keys, how, hot)


def with_group_totals(
    input_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without shuffling the whole group to one task, as a window would."""
    input_df = materialize(input_df)
    totals_df = input_df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return Lookup(totals_df, keys).join(input_df)


def _estimated_size_sql(field: StructField) -> str:
    """Return a SQL expression that estimates the field's size in bytes per row."""
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return f"16L + coalesce(octet_length(to_json(`{field.name}`)), 0)"
    return "8L"
