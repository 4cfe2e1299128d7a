"""Iteration over a large DataFrame in ordered slices of bounded size."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from adtally.operators.ordering import with_row_numbers
from adtally.session import get_shared_dir
from adtally.sources.location import Location

_MIN_ROWS_PER_FOLDER = 20_000


def iter_ordered_slices(
    df: DataFrame, sort_cols: Sequence[str], offsets: range
) -> Iterator[DataFrame]:
    """Yield up to ``offsets.step`` rows from each offset in ``sort_cols`` order. ``offsets.stop`` must be the row count.

    Rows are sorted once and written as partitioned Parquet, so reading a slice does not require a full scan. Each
    slice must be consumed before the next one is requested.
    """
    if not offsets:
        return
    if offsets.start == 0 and len(offsets) == 1:
        yield df
        return
    spark = df.sparkSession
    temp_dir = Location(spark, get_shared_dir(spark)).new_child("adtally-")
    rows_per_dir = offsets.step * max(1, _MIN_ROWS_PER_FOLDER // offsets.step)
    indexed_df = with_row_numbers(df, sort_cols, "_place", start=-offsets.start).filter(
        "_place >= 0"
    )
    try:
        indexed_df.withColumn("lot", expr(f"_place div {rows_per_dir}")).write.parquet(
            temp_dir.path, partitionBy="lot"
        )
        for first_row in range(0, offsets.stop - offsets.start, offsets.step):
            partition_df = spark.read.schema(indexed_df.schema).parquet(
                f"{temp_dir.path}/lot={first_row // rows_per_dir}"
            )
            yield partition_df.filter(
                col("_place").between(first_row, first_row + offsets.step - 1)
            ).drop("_place")
    finally:
        temp_dir.delete()
