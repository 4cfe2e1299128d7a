"""Maintenance jobs for the fact table. Each rewrites only the affected file groups."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from adtally.jobs.landing import valid_facts
from adtally.operators.rollup import (
    DAILY_KEY,
    collapse,
    daily_rollup,
    difference,
    has_nonzero_totals,
)
from adtally.operators.skew import Lookup
from adtally.operators.versions import (
    has_event_id,
    keep_latest_versions,
    find_possibly_stored_ids,
    find_duplicate_ids,
    split_by_bloom_filter,
)
from adtally.session import materialize
from adtally.sources.commits import Load
from adtally.sources.table import CommitStats, StagedChange, Table, append_in_order
from adtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """The number of facts updated, and unreferenced directories from earlier runs that may still hold erased ids."""

    rows_changed: int
    left_to_delete: list[str]


def insert(
    df: DataFrame, warehouse: Warehouse, load: Load | None = None
) -> CommitStats:
    """Append prepared fact rows to the fact table and their totals to the rollup."""
    return append_in_order(
        {warehouse.facts: df, warehouse.rollup: daily_rollup(df)}, load
    )[warehouse.facts]


def append_deduplicated(df: DataFrame, facts: Table, load: Load | None = None) -> int:
    """Append the latest row by event time for each event id. Returns the number of duplicates dropped."""
    duplicate_ids = find_duplicate_ids(df)
    facts.append(keep_latest_versions(df, "event_time", duplicate_ids), load)
    log.info("left out %d repeated events", duplicate_ids.measures["surplus"])
    return duplicate_ids.measures["surplus"]


def deduplicate(warehouse: Warehouse, load: Load) -> int:
    """Deduplicate stored facts by event id, keeping the latest by event time, and subtract the rest from the rollup.

    Returns the number of rows removed.
    """
    facts = warehouse.facts
    if facts.has(load):
        return 0
    file_groups = facts.pieces()
    duplicate_ids = find_duplicate_ids(facts.read(file_groups))
    if not duplicate_ids.measures["surplus"]:
        return 0
    old_groups = facts.pieces_with(duplicate_ids, among=file_groups)
    staged = facts.stage(
        keep_latest_versions(facts.read(old_groups), "event_time", duplicate_ids),
        replacing=old_groups,
    )
    _restate_rollup(staged, warehouse, load)
    added, removed = facts.commit(staged, load)
    log.info("removed %d repeated events", removed - added)
    return removed - added


def upsert_events(
    events: DataFrame, warehouse: Warehouse, load: Load, restate_rollup: bool = True
) -> CommitStats:
    """Upsert typed events into the facts. The last version received for each id replaces all stored versions.

    Events without an id can only be appended, so idempotent reruns rely on the load id.
    """
    if warehouse.facts.has(load):
        return CommitStats()
    with valid_facts(events, warehouse, load) as incoming:
        staged = _stage_upsert(incoming, warehouse.facts)
    if restate_rollup:
        _restate_rollup(staged, warehouse, load)
    return warehouse.facts.commit(staged, load)


def expire_partitions(facts: Table, cutoff: date) -> int:
    """Drop the date partitions before ``cutoff`` without rewriting data. Returns the number of rows removed.

    Files written by this run are deleted immediately; older ones are listed by ``unused_folders``.
    """
    expired_groups = [
        group for group in facts.pieces() if group.partition < str(cutoff)
    ]
    stats = facts.remove(expired_groups)
    facts.delete_own(expired_groups)
    return stats.removed


def erase_users(requests: DataFrame, facts: Table) -> ErasureResult:
    """Blank every ``user_id`` that exactly matches an erasure request. No rows are deleted, so totals are unchanged.

    Only file groups containing those users are rewritten. Superseded files written by this run are deleted immediately.
    Erasure is complete only once the directories from earlier runs, listed in ``left_to_delete``, are also deleted.
    """
    requested_users = requests.filter(col("user_id") != "").select(
        "user_id", lit(True).alias("erased")
    )
    users = Lookup(requested_users.distinct(), ["user_id"])
    old_groups = facts.pieces_with(users)
    rows_changed = users.join(
        facts.read(old_groups).select("user_id"), "left_semi"
    ).count()
    if old_groups:
        redacted_user_id = when(col("erased"), "").otherwise(col("user_id"))
        facts.replace(
            old_groups,
            users.join(facts.read(old_groups), "left").withColumn(
                "user_id", redacted_user_id
            ),
        )
    facts.delete_own(facts.unused_pieces())
    log.info("erased the user of %d facts", rows_changed)
    return ErasureResult(rows_changed, list(map(facts.path_of, facts.unused_pieces())))


def _stage_upsert(incoming: DataFrame, facts: Table) -> StagedChange:
    """Stage an upsert that leaves one row per incoming id in ``facts``, replacing old versions in any partition."""
    file_groups = facts.pieces()
    incoming_ids = Lookup(
        incoming.filter(has_event_id()).select("event_id").distinct(), ["event_id"]
    )
    ids = (
        incoming_ids
        if incoming_ids.fits_broadcast
        else find_possibly_stored_ids(incoming_ids, facts.read(file_groups))
    )
    old_groups = facts.pieces_with(ids, among=file_groups)
    existing = facts.read(old_groups)
    if incoming_ids.fits_broadcast:
        unchanged = ids.join(existing, "left_anti")
        latest = keep_latest_versions(incoming, "received_at")
        return facts.stage(
            unchanged.unionByName(latest, allowMissingColumns=True),
            replacing=old_groups,
        )

    # A large load fills its own files, and a broadcast preserves the date partitioning of the unchanged rows.
    to_rebalance = keep_latest_versions(
        incoming, "received_at", find_duplicate_ids(incoming)
    )
    if ids.fits_broadcast:
        prepartitioned = ids.join(existing, "left_anti")
    else:
        candidates, prepartitioned = split_by_bloom_filter(ids, existing)
        to_rebalance = to_rebalance.unionByName(
            ids.join(candidates, "left_anti"), allowMissingColumns=True
        )
    merged = prepartitioned.unionByName(
        facts.rebalanced(to_rebalance), allowMissingColumns=True
    )
    return facts.stage(merged, replacing=old_groups, rebalance=False)


def _restate_rollup(staged: StagedChange, warehouse: Warehouse, load: Load) -> None:
    """Apply the change in totals from a staged fact rewrite to the rollup.

    A key with no remaining facts is dropped, unless it has totals from another source, such as expired facts.
    This must run before the rewrite is committed, because a rerun after that commit would find no delta to apply.
    """
    facts = warehouse.facts
    rollup = warehouse.rollup
    key_cols = list(DAILY_KEY)
    after, before = (
        materialize(daily_rollup(facts.read(list(groups))))
        for groups in (staged.new, staged.old)
    )
    removed_keys = before.join(after, key_cols, "left_anti").select(*key_cols)
    unchanged_facts = facts.read(
        [
            group
            for group in facts.pieces_beside(removed_keys)
            if group not in staged.old
        ]
    )
    keys_without_facts = removed_keys.join(
        unchanged_facts.select(*key_cols).distinct(), key_cols, "left_anti"
    )
    orphaned_keys = Lookup(
        keys_without_facts.withColumn("emptied", lit(True)), key_cols
    )
    old_groups = rollup.pieces_with(
        orphaned_keys, among=rollup.pieces_beside(orphaned_keys.table)
    )
    totals = collapse(rollup.read(old_groups).unionByName(difference(after, before)))
    rollup.replace(
        old_groups,
        orphaned_keys.join(totals, "left").filter(
            isnull("emptied") | has_nonzero_totals()
        ),
        load,
    )
