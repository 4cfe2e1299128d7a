"""Maintenance jobs for the daily rollup table."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame

from adtally.jobs.landing import valid_facts
from adtally.operators.rollup import (
    DAILY_KEY,
    collapse,
    daily_rollup,
    filter_by_campaign_and_date,
)
from adtally.sources.commits import Load
from adtally.sources.table import CommitStats, StagedChange, Table
from adtally.sources.warehouse import Warehouse


def compact(
    rollup: Table, date_from: date | None = None, date_to: date | None = None
) -> CommitStats:
    """Merge rows with the same date and campaign, rewriting only the partitions that need it.

    Totals are unchanged throughout, and concurrently appended rows are preserved.
    """
    return rollup.commit(prepare_compaction(rollup, date_from, date_to))


def prepare_compaction(
    rollup: Table, date_from: date | None = None, date_to: date | None = None
) -> StagedChange:
    """Stage the merged rows, the expensive step of :func:`compact`. Readers do not see them until they are committed."""
    file_groups = rollup.pieces_between(date_from, date_to)
    groups_per_day = Counter(group.partition for group in file_groups)
    fragmented = [group for group in file_groups if groups_per_day[group.partition] > 1]
    unfragmented = [
        group for group in file_groups if groups_per_day[group.partition] == 1
    ]
    duplicate_keys = (
        rollup.read(unfragmented).groupBy(*DAILY_KEY).count().filter("count > 1")
    )
    old_groups = fragmented + rollup.pieces_beside(duplicate_keys, among=unfragmented)
    return (
        rollup.stage(collapse(rollup.read(old_groups)), replacing=old_groups)
        if old_groups
        else StagedChange()
    )


def merge_events(events: DataFrame, warehouse: Warehouse, load: Load) -> CommitStats:
    """Merge typed events into the rollup by event date, however late they arrive. Other partitions are untouched.

    A replayed load cannot be detected from the totals, so the load id is required for idempotency.
    """
    rollup = warehouse.rollup
    if rollup.has(load):
        return CommitStats()
    with valid_facts(events, warehouse, load) as facts:
        old_groups = rollup.pieces_beside(facts)
        return rollup.replace(
            old_groups,
            collapse(rollup.read(old_groups).unionByName(daily_rollup(facts))),
            load,
        )


def rebuild(
    facts: DataFrame, rollup: Table, date_from: date, date_to: date
) -> CommitStats:
    """Recompute the rollup from the facts for an inclusive date range, overwriting those partitions.

    Pause the worker first: a batch committed to only one of the two tables would be miscounted.
    """
    recomputed = daily_rollup(
        filter_by_campaign_and_date(facts, None, date_from, date_to)
    )
    return rollup.replace(rollup.pieces_between(date_from, date_to), recomputed)
