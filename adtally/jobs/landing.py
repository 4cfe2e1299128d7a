"""Load topic records into the fact table, keeping the rollup, quarantine and metrics in sync."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, isnotnull, lit, when

from adtally.functions.times import utc_date
from adtally.operators.facts import validate_events, filter_rejected, to_facts
from adtally.operators.rollup import daily_rollup
from adtally.operators.wire import validate_records
from adtally.schemas import FACTS, REJECT_REASONS
from adtally.session import cached
from adtally.sources.commits import Load
from adtally.sources.table import append_in_order
from adtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LandingResult(NamedTuple):
    """Counts for one load: facts written, and records dropped by reason."""

    written: int
    dropped: dict[str, int]

    @property
    def records_read(self) -> int:
        return self.written + sum(self.dropped.values())


def land(
    records: DataFrame, warehouse: Warehouse, load: Load | None = None
) -> LandingResult:
    """Decode, validate and store topic records. An empty load writes nothing.

    Passing ``load`` makes this idempotent: a rerun after a failure writes only the remaining
    tables, and a rerun after success is a no-op.
    """
    return land_validated(validate_records(records), warehouse, load)


def land_validated(
    validated: DataFrame,
    warehouse: Warehouse,
    load: Load | None = None,
    get_offsets: Callable[[DataFrame], DataFrame] | None = None,
) -> LandingResult:
    """Store the output of :func:`validate_records`, parsing each record only once for all tables.

    ``get_offsets`` maps the records to consumer offset commits, which are committed last.
    """
    last_table = warehouse.consumer_commits if get_offsets else warehouse.load_metrics
    if last_table.has(load):
        return LandingResult(0, dict.fromkeys(REJECT_REASONS, 0))
    pruned = drop_accepted_payloads(validated)
    added_columns = [
        name
        for name in warehouse.facts.schema.names[len(FACTS) :]
        if name in validated.columns
    ]
    with cached(pruned):
        counts = dict(pruned.groupBy("reason").count().collect())
        result = LandingResult(
            counts.get(None, 0),
            {reason: counts.get(reason, 0) for reason in REJECT_REASONS},
        )
        if not result.records_read:
            return result
        appends = {}
        if result.written:
            facts = to_facts(pruned, keep=added_columns)
            appends |= {warehouse.facts: facts, warehouse.rollup: daily_rollup(facts)}
        if result.written < result.records_read:
            appends[warehouse.quarantine] = build_quarantine_rows(pruned)
        appends[warehouse.load_metrics] = _build_metrics_row(result, warehouse, load)
        if get_offsets:
            appends[warehouse.consumer_commits] = get_offsets(pruned)
        append_in_order(appends, load)
    log.info(
        "wrote %d facts, %d in all; dropped %s",
        result.written,
        warehouse.facts.row_count(),
        result.dropped,
    )
    return result


def drop_accepted_payloads(validated: DataFrame) -> DataFrame:
    """Null out accepted payloads before caching. They dominate record size, and only the quarantine needs payloads."""
    return validated.withColumn("payload", when(isnotnull("reason"), col("payload")))


def build_quarantine_rows(validated: DataFrame) -> DataFrame:
    """Build quarantine rows from the records that failed validation."""
    return filter_rejected(validated).withColumn(
        "arrival_date", utc_date("appended_at")
    )


@contextmanager
def valid_facts(
    events: DataFrame, warehouse: Warehouse, load: Load | None = None
) -> Iterator[DataFrame]:
    """Append invalid typed events to ``rejected_events`` and yield the valid ones as facts with ``received_at``."""
    with cached(validate_events(events)) as validated:
        warehouse.rejected_events.append(
            filter_rejected(validated).withColumn(
                "arrival_date", utc_date("received_at")
            ),
            load,
        )
        yield to_facts(validated, keep=["received_at"])


def _build_metrics_row(
    result: LandingResult, warehouse: Warehouse, load: Load | None
) -> DataFrame:
    pending_rows = 0 if warehouse.facts.has(load) else result.written
    metrics = {
        "load_name": load and load.name,
        "batch_no": load and load.batch_no,
        "records_read": result.records_read,
        "written": result.written,
        **result.dropped,
        "table_total": warehouse.facts.row_count() + pending_rows,
    }
    return warehouse.spark.range(0, 1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in metrics.items()),
        current_timestamp().alias("landed_at"),
        utc_date(current_timestamp()).alias("load_date"),
    )
