"""Batch processing of campaign report requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    unix_date,
    when,
)

from adtally.operators.rollup import collapse, total_rollup, with_kpis
from adtally.operators.skew import Lookup
from adtally.session import materialize_with_metrics


def build_requested_reports(requests: DataFrame, rollup: DataFrame) -> DataFrame:
    """Build a campaign report for each request, applying its optional campaign and date filters.

    The rollup is pre-aggregated into aligned blocks of 1, 2, 4, ... days (dyadic intervals), and each
    range is decomposed into the fewest such blocks, at most two per size. This turns a range join into
    an equi-join that needs no post-filtering, and each result needs only a few rows even for long ranges.
    """
    epoch_day = unix_date("event_date")
    daily, date_bounds = materialize_with_metrics(
        collapse(rollup), first=F.min(epoch_day), last=F.max(epoch_day)
    )
    first_day = date_bounds["first"] or 0
    last_day = date_bounds["last"] or 0
    block_sizes = explode(
        lit([2**level for level in range((last_day - first_day + 1).bit_length())])
    )

    block_index = floor((epoch_day - first_day) / col("size")).alias("block")
    block_totals = Lookup(
        total_rollup(
            daily.withColumn("size", block_sizes), "campaign_id", "size", block_index
        ),
        ["campaign_id", "size", "block"],
    )

    # ``greatest`` and ``least`` skip nulls, so a missing bound defaults to the first or last stored day.
    start = greatest(unix_date("date_from"), lit(first_day)) - first_day
    end = least(unix_date("date_to"), lit(last_day)) + 1 - first_day
    requested_blocks = requests.withColumn("size", block_sizes).select(
        "report_id",
        "campaign_id",
        "size",
        explode(_get_covering_blocks(start, end, col("size"))).alias("block"),
    )

    has_campaign = coalesce("campaign_id", lit("")) != ""
    single_campaign_totals = block_totals.join(requested_blocks.filter(has_campaign))
    all_campaign_totals = Lookup(
        requested_blocks.filter(~has_campaign).drop("campaign_id"), ["size", "block"]
    ).join(block_totals.table)
    return with_kpis(
        total_rollup(
            single_campaign_totals.unionByName(all_campaign_totals),
            "report_id",
            "campaign_id",
        )
    )


def _get_covering_blocks(start: Column, end: Column, block_size: Column) -> Column:
    """Return the indices of blocks contained in ``[start, end)`` whose parent block (twice the size) is not."""
    start_block = ceil(start / block_size)
    end_block = floor(end / block_size)
    boundary_blocks = array(
        when(start_block % 2 == 1, start_block), when(end_block % 2 == 1, end_block - 1)
    )
    return when(start_block < end_block, array_compact(boundary_blocks))
