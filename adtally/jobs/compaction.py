"""Compaction of the small files that frequent appends leave in a table."""

import math
from collections.abc import Callable, Sequence
from contextlib import suppress
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, spark_partition_id

from adtally.sources.commits import WriteConflict
from adtally.sources.table import CommitStats, FileGroup, Table

# About 150 MB of facts in Parquet.
ROWS_PER_FILE = 5_000_000
# The number of small writes a stream allows per table, and the row count at which a write counts as large.
SMALL_WRITES = 16
LARGE_WRITE_ROWS = 10 * ROWS_PER_FILE

# Reduces a table's rows to a smaller, equivalent set of rows.
Combine = Callable[[DataFrame], DataFrame]


def merge_small_writes(table: Table, combine: Combine | None = None) -> None:
    """Merge the smallest writes into one when there are too many, to keep commits and reads small.

    Merging is size-tiered: a write qualifies only once the smaller writes together hold at least as many rows. This
    bounds write amplification, and large writes are never rewritten. On a write conflict, the merge is skipped.
    """
    small_writes = sorted(
        (rows, write)
        for write, rows in table.writes().items()
        if rows < LARGE_WRITE_ROWS
    )
    if len(small_writes) <= SMALL_WRITES:
        return
    prefix_sums = accumulate((rows for rows, _ in small_writes), initial=0)
    eligible = [
        i
        for i, ((rows, _), total) in enumerate(
            zip(small_writes, prefix_sums, strict=False)
        )
        if rows <= total
    ]
    writes_to_merge = {
        write for _, write in small_writes[: max(eligible, default=1) + 1]
    }
    old_groups = [group for group in table.pieces() if group.write in writes_to_merge]
    with suppress(WriteConflict):
        table.replace(
            old_groups,
            combine(table.read(old_groups)) if combine else table.read(old_groups),
        )


def count_partition_files(
    table: Table, file_groups: Sequence[FileGroup] | None = None
) -> DataFrame:
    """Count the ``rows`` and data ``files`` in each partition."""
    files = table.read(file_groups).select(
        table.partition_by, input_file_name().alias("file")
    )
    per_file = files.groupBy(table.partition_by, "file").count()
    return per_file.groupBy(table.partition_by).agg(
        F.sum("count").alias("rows"), count("*").alias("files")
    )


def compact_files(
    table: Table,
    file_groups: Sequence[FileGroup] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> CommitStats:
    """Compact partitions that have too many files, writing rows in the table's sort order.

    A small partition becomes one file. Large ones are range-partitioned on the sort key, which clusters each
    campaign into a few files for data skipping while still spreading a hot campaign across many tasks.
    """
    file_groups = table.pieces() if file_groups is None else file_groups
    small_partitions, large_partitions = {}, {}
    for partition, row_count, file_count in count_partition_files(
        table, file_groups
    ).collect():
        if row_count <= rows_per_file and file_count > 1:
            small_partitions[str(partition)] = row_count
        elif file_count > 2 * math.ceil(row_count / rows_per_file):
            large_partitions[str(partition)] = row_count
    if not (small_partitions or large_partitions):
        return CommitStats()

    small_groups = [
        group for group in file_groups if group.partition in small_partitions
    ]
    large_groups = [
        group for group in file_groups if group.partition in large_partitions
    ]
    repartitioned = table.read(small_groups).repartition(
        max(1, len(small_partitions)), table.partition_by
    )
    if large_partitions:
        num_ranges = math.ceil(sum(large_partitions.values()) / rows_per_file)
        salted = table.read(large_groups).withColumn("_source", spark_partition_id())
        range_partitioned = salted.repartitionByRange(
            num_ranges, table.partition_by, *table.sort_by, "_source"
        )
        repartitioned = repartitioned.unionByName(range_partitioned.drop("_source"))
    return table.commit(
        table.stage(
            repartitioned, replacing=small_groups + large_groups, rebalance=False
        )
    )
