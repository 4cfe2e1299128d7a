"""Repair and reprocess quarantined records."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql.functions import col, lit

from adtally.jobs.fact_upkeep import insert
from adtally.operators.facts import filter_accepted, to_facts
from adtally.operators.projection import block_filter_pushdown
from adtally.operators.repairs import Repair, apply_repairs
from adtally.operators.skew import Lookup
from adtally.operators.wire import validate_records
from adtally.sources.commits import Load
from adtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RECORD_KEYS = ("topic", "partition_id", "record_offset", "arrival_date")


class RedriveResult(NamedTuple):
    """The number of records landed by a run, and the number still in quarantine."""

    landed: int
    left: int


def redrive(warehouse: Warehouse, repairs: Sequence[Repair]) -> RedriveResult:
    """Land the quarantined records that pass the worker's validation once repaired. The rest are left unchanged.

    Repaired records are first written to ``repaired_records`` under a new redrive number, where they remain as an
    audit trail. They are then loaded into the facts and the rollup, and only then removed from the quarantine.
    Each run first completes the previous redrive, so an interruption at any point never loses or duplicates records.
    """
    last_redrive_no = max(
        (int(group.partition) for group in warehouse.repaired_records.pieces()),
        default=0,
    )
    resumed_count = _land(warehouse, last_redrive_no)
    repaired = apply_repairs(
        warehouse.quarantine.read().withColumnRenamed("reason", "first_reason"), repairs
    )
    valid = filter_accepted(validate_records(block_filter_pushdown(repaired)))
    audit_records = valid.withColumns(
        {"reason": col("first_reason"), "redrive_no": lit(last_redrive_no + 1)}
    )
    warehouse.repaired_records.append(audit_records, _load(last_redrive_no + 1))
    result = RedriveResult(
        resumed_count + _land(warehouse, last_redrive_no + 1),
        warehouse.quarantine.row_count(),
    )
    log.info("landed %d repaired records; %d are left in the quarantine", *result)
    return result


def _land(warehouse: Warehouse, redrive_no: int) -> int:
    quarantine = warehouse.quarantine
    load = _load(redrive_no)
    file_groups = [
        group
        for group in warehouse.repaired_records.pieces()
        if group.partition == str(redrive_no)
    ]
    if not file_groups or quarantine.has(load):
        return 0
    records = warehouse.repaired_records.read(file_groups)
    stats = insert(to_facts(validate_records(records)), warehouse, load)
    landed_keys = Lookup(records.select(*_RECORD_KEYS).distinct(), _RECORD_KEYS)
    old_groups = quarantine.pieces_with(
        landed_keys, among=quarantine.pieces_beside(landed_keys.table)
    )
    quarantine.replace(
        old_groups, landed_keys.join(quarantine.read(old_groups), "left_anti"), load
    )
    return stats.added


def _load(redrive_no: int) -> Load:
    return Load("adtally.redrive", redrive_no)
