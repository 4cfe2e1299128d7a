"""CLI commands for the jobs. Each function's parameters are exposed as command-line options."""

import signal
import threading
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from adtally import schemas
from adtally.analytics.pacing import compute_budget_pacing
from adtally.jobs import (
    compaction,
    end_to_end,
    fact_upkeep,
    feeds,
    gateway,
    importing,
    landing,
    rollup_upkeep,
)
from adtally.jobs import redrive as redriving
from adtally.operators import offsets, rollup, synthetic
from adtally.operators.facts import to_facts
from adtally.operators.repairs import REPAIRS
from adtally.operators.wire import validate_records
from adtally.sources.catalog import Database
from adtally.sources.commits import Load
from adtally.sources.dataset import (
    read_parquet,
    read_request_files,
    ensure_min_parallelism,
)
from adtally.sources.jdbc import ExternalDatabase, JdbcTable
from adtally.sources.table import CommitStats, Table
from adtally.sources.topic import Source, Topic
from adtally.sources.warehouse import ExistingWarehouse, Warehouse
from adtally.streaming import deduplication, live_tables, workers
from adtally.streaming.evolution import EvolvingLanding
from adtally.streaming.frequency import FrequencyCap
from adtally.streaming.job import IDLE_TRIGGER_INTERVAL, StreamJob
from adtally.streaming.matching import ClickMatcher

RequestFormat = Literal["parquet", "json"]
LiveKind = Literal[
    "report", "evolving-facts", "windows", "reach", "frequency-cap", "click-pairs"
]

_LIVE_FROM_RECORDS = {
    "report": live_tables.LiveReport,
    "evolving-facts": EvolvingLanding,
}
_LIVE_TABLES = _LIVE_FROM_RECORDS | {
    "windows": live_tables.sliding_totals,
    "reach": live_tables.daily_reach,
    "frequency-cap": FrequencyCap,
    "click-pairs": ClickMatcher,
}


def run(
    topic: Topic,
    warehouse: Warehouse,
    requests: str,
    load: Load,
    format: RequestFormat = "parquet",
) -> DataFrame:
    """Run the full pipeline: ingest requests, load the facts and rollup, and return the campaign report."""
    return end_to_end.run(
        _read_requests(warehouse.spark, requests, format), topic, warehouse, load
    ).report


def ingest(
    topic: Topic,
    warehouse: Warehouse,
    requests: str,
    load: Load,
    format: RequestFormat = "parquet",
) -> gateway.IngestResult:
    """Validate requests and publish their events."""
    return gateway.ingest(
        _read_requests(warehouse.spark, requests, format), topic, warehouse, load
    )


def ingest_stream(
    topic: Topic,
    warehouse: Warehouse,
    requests: str,
    follow: bool = False,
    interval: str = IDLE_TRIGGER_INTERVAL,
) -> dict[str, int]:
    """Stream requests from a Parquet directory and publish their events."""
    stream = warehouse.spark.readStream.schema(schemas.INGEST_REQUESTS).parquet(
        requests
    )
    return _run_stream(
        workers.gateway_worker(
            stream, topic, warehouse, warehouse.progress_dir("gateway")
        ),
        follow,
        interval,
    )


def publish(
    spark: SparkSession, topic: Topic, events: str, load: Load
) -> dict[str, int]:
    """Publish a table of typed events."""
    return {
        "produced": gateway.publish_events(
            read_parquet(spark, events, schemas.TYPED_EVENTS), topic, load
        )
    }


def synth(
    spark: SparkSession,
    topic: Topic,
    campaigns: list[str],
    count: int = 2000,
    seed: int = 0,
) -> dict[str, int]:
    """Publish synthetic events with timestamps in the last 24 hours."""
    campaign_ids = spark.range(1).select(explode(lit(campaigns)).alias("campaign_id"))
    events = synthetic.as_typed_events(
        synthetic.generate_events(count, campaign_ids, datetime.now(UTC), seed)
    )
    return {"produced": gateway.publish_events(events, topic)}


def land(
    spark: SparkSession,
    warehouse: Warehouse,
    records: str,
    load: Load,
    topic: str = schemas.DEFAULT_TOPIC,
) -> landing.LandingResult:
    """Load one topic's records from Parquet files into the warehouse."""
    topic_records = read_parquet(spark, records, schemas.TOPIC_RECORDS).filter(
        col("topic") == topic
    )
    return landing.land(ensure_min_parallelism(topic_records), warehouse, load)


def worker(
    topic: Source,
    warehouse: Warehouse,
    progress: str | None = None,
    batch_limit: int = workers.BULK_BATCH_LIMIT,
    group: str = workers.DEFAULT_GROUP,
    database: str | None = None,
    url: str | None = None,
    table: str | None = None,
    follow: bool = False,
    interval: str = IDLE_TRIGGER_INTERVAL,
) -> dict[str, int]:
    """Load a consumer group's unread records from a topic, or consume continuously with --follow.

    Facts and rollup are written to the warehouse, the catalog tables in --database, or the external database at --url.
    Quarantined records are always stored in the warehouse. A --batch-limit of 0 falls back to 500.
    """
    if database and url:
        raise ValueError(
            "one worker fills one place: name a catalog database or an external one"
        )
    if not (database or url):
        return _run_stream(
            workers.group_worker(topic, warehouse, group, progress, batch_limit),
            follow,
            interval,
        )
    if database:
        destination = _open_catalog(warehouse, database)
        checkpoint_prefix = f"catalog/{database}"
    else:
        destination = _open_external_database(warehouse.spark, url, table)
        checkpoint_prefix = "external"
        destination.create()
    progress = progress or warehouse.progress_dir(
        f"{checkpoint_prefix}/{group}/{topic.name}"
    )
    limit = batch_limit or workers.DEFAULT_BATCH_LIMIT
    job = workers.forwarding_worker(
        topic.stream(), destination, warehouse.quarantine, progress, limit
    )
    return _run_stream(job, follow, interval) | {
        "table_total": destination.fact_count()
    }


def live(
    spark: SparkSession,
    topic: Source,
    table: LiveKind,
    path: str,
    follow: bool = False,
    interval: str = IDLE_TRIGGER_INTERVAL,
) -> dict[str, int]:
    """Incrementally update a live table from a topic."""
    stream = (
        topic.stream()
        if table in _LIVE_FROM_RECORDS
        else to_facts(validate_records(topic.stream()))
    )
    return _run_stream(
        _LIVE_TABLES[table](spark, path).job(stream, f"{path}/progress"),
        follow,
        interval,
    )


def dedupe_stream(
    warehouse: Warehouse,
    events: str,
    follow: bool = False,
    interval: str = IDLE_TRIGGER_INTERVAL,
) -> dict[str, int]:
    """Stream typed events from a Parquet directory into the warehouse, deduplicating by event id."""
    stream = warehouse.spark.readStream.schema(schemas.TYPED_EVENTS).parquet(events)
    facts = deduplication.unique_fact_table(warehouse)
    progress = warehouse.progress_dir("dedupe")
    return _run_stream(
        deduplication.deduplicating_worker(stream, facts, warehouse, progress),
        follow,
        interval,
    )


def redrive(
    warehouse: ExistingWarehouse, repairs: list[str] | None = None
) -> redriving.RedriveResult:
    """Repair quarantined records and load those that pass validation.

    Available repairs (all applied by default): outer-spaces, type-case, utc-suffix, campaign-key and decimal-comma.
    """
    return redriving.redrive(warehouse, [REPAIRS[name] for name in repairs or REPAIRS])


def report(
    warehouse: ExistingWarehouse,
    campaign: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
    source: Literal["rollup", "facts"] = "rollup",
    database: str | None = None,
) -> DataFrame:
    """Build the campaign report from the warehouse tables or the catalog tables in --database."""
    if database and source == "facts":
        return rollup.report_from_facts(
            _open_catalog(warehouse, database).read("ad_events"),
            campaign,
            date_from,
            date_to,
        )
    if database:
        return rollup.report_from_rollup(
            _open_catalog(warehouse, database).rollup(), campaign, date_from, date_to
        )
    if source == "facts":
        return rollup.report_from_facts(
            warehouse.facts.read_between(date_from, date_to), campaign
        )
    return rollup.report_from_rollup(
        warehouse.rollup.read_between(date_from, date_to), campaign
    )


def report_external(
    spark: SparkSession,
    url: str,
    campaign: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Build the campaign report from an external database's rollup, with filter pushdown."""
    return _open_external_database(spark, url).report(campaign, date_from, date_to)


def pacing(
    spark: SparkSession, warehouse: ExistingWarehouse, budgets: str, as_of: date
) -> DataFrame:
    """Compare a Parquet table of budgets with spend as of a date, and project when each will be exhausted."""
    campaign_budgets = read_parquet(spark, budgets, schemas.CAMPAIGN_BUDGETS)
    return compute_budget_pacing(
        campaign_budgets, warehouse.rollup.read_between(None, as_of), as_of
    )


def scan(
    warehouse: ExistingWarehouse,
    campaign: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Read events from the fact table, optionally filtered by campaign and date range."""
    return rollup.filter_by_campaign_and_date(
        warehouse.facts.read_between(date_from, date_to), campaign
    )


def show(spark: SparkSession, path: str, table: LiveKind | None = None) -> DataFrame:
    """Read any stored table, such as a quarantine table, or the current state of a live table with --table."""
    return (_LIVE_TABLES[table] if table else Table.open)(spark, path).read()


def status(warehouse: ExistingWarehouse) -> dict[str, int]:
    """Report the row count of each warehouse table."""
    return {name: table.row_count() for name, table in warehouse.tables().items()}


def backlog(
    topic: Source, warehouse: Warehouse, group: str = workers.DEFAULT_GROUP
) -> DataFrame:
    """Report a consumer group's lag on a topic. An empty group name selects all groups."""
    return offsets.compute_consumer_lag(
        topic.read(), warehouse.consumer_commits.read(), topic.name, group
    )


def migrate(
    spark: SparkSession,
    warehouse: Warehouse,
    load: Load,
    facts: str | None = None,
    daily: str | None = None,
    commits: str | None = None,
) -> dict[str, int]:
    """Copy existing facts, rollup rows or consumer commits from Parquet files into the warehouse.

    If --facts is given without --daily, the rollup is computed from the facts.
    """
    if facts and daily:
        warehouse.facts.append(read_parquet(spark, facts, schemas.FACTS), load)
    elif facts:
        fact_upkeep.insert(read_parquet(spark, facts, schemas.FACTS), warehouse, load)
    if daily:
        warehouse.rollup.append(read_parquet(spark, daily, schemas.DAILY_DELTAS), load)
    if commits:
        workers.inherit_commits(
            read_parquet(spark, commits, schemas.CONSUMER_COMMITS), warehouse, load
        )
    return status(warehouse)


def create_tables(
    warehouse: Warehouse,
    database: str,
    facts: str | None = None,
    daily: str | None = None,
    load: Load = Load("existing"),
) -> None:
    """Create the fact and rollup tables in the SQL catalog if absent, and optionally load them."""
    catalog = _open_catalog(warehouse, database)
    if facts:
        catalog.insert(
            "ad_events", read_parquet(warehouse.spark, facts, schemas.FACTS), load
        )
    if daily:
        catalog.insert(
            "campaign_daily",
            read_parquet(warehouse.spark, daily, schemas.DAILY_DELTAS),
            load,
        )


def compact_catalog(warehouse: ExistingWarehouse, database: str) -> dict[str, int]:
    """Compact catalog table partitions with new rows since the last compaction. Stop the tables' worker first."""
    return _open_catalog(warehouse, database).compact()


def merge(
    spark: SparkSession, warehouse: Warehouse, events: str, load: Load
) -> CommitStats:
    """Merge a table of typed events into the rollup."""
    return rollup_upkeep.merge_events(
        read_parquet(spark, events, schemas.TYPED_EVENTS), warehouse, load
    )


def rebuild(
    warehouse: ExistingWarehouse, date_from: date, date_to: date
) -> CommitStats:
    """Recompute the rollup from the facts for a date range."""
    return rollup_upkeep.rebuild(
        warehouse.facts.read_between(date_from, date_to),
        warehouse.rollup,
        date_from,
        date_to,
    )


def compact_rollup(
    warehouse: ExistingWarehouse,
    date_from: date | None = None,
    date_to: date | None = None,
) -> CommitStats:
    """Compact the rollup to one row per campaign and day."""
    return rollup_upkeep.compact(warehouse.rollup, date_from, date_to)


def upsert(
    spark: SparkSession, warehouse: Warehouse, events: str, load: Load
) -> CommitStats:
    """Upsert a table of new and corrected typed events into the facts by event id, and restate the rollup."""
    return fact_upkeep.upsert_events(
        read_parquet(spark, events, schemas.TYPED_EVENTS), warehouse, load
    )


def dedupe(warehouse: ExistingWarehouse, load: Load) -> dict[str, int]:
    """Deduplicate facts by event id and subtract the duplicates from the rollup."""
    return {"rows_removed": fact_upkeep.deduplicate(warehouse, load)}


def compact_files(
    warehouse: ExistingWarehouse,
    date_from: date | None = None,
    date_to: date | None = None,
) -> dict[str, int]:
    """Compact small files in the warehouse tables into a few sorted files per date partition."""
    return {
        name: compaction.compact_files(
            table, table.pieces_between(date_from, date_to)
        ).added
        for name, table in warehouse.tables().items()
        if table.exists()
    }


def compact_table(spark: SparkSession, path: str) -> CommitStats:
    """Compact small files in a single stored table, such as a live table."""
    return compaction.compact_files(Table.open(spark, path))


def expire(warehouse: ExistingWarehouse, cutoff: date) -> dict[str, int]:
    """Drop fact partitions dated before the cutoff. Their totals are retained in the rollup."""
    return {"rows_removed": fact_upkeep.expire_partitions(warehouse.facts, cutoff)}


def erase(
    spark: SparkSession, warehouse: ExistingWarehouse, requests: str
) -> fact_upkeep.ErasureResult:
    """Redact users from the facts using a Parquet table of erasure requests, and list pending deletions."""
    return fact_upkeep.erase_users(
        read_parquet(spark, requests, schemas.ERASURE_REQUESTS), warehouse.facts
    )


def unused(warehouse: ExistingWarehouse) -> list[str]:
    """List directories no longer referenced by any table. They are safe to delete while no job is running."""
    return [
        folder
        for table in warehouse.tables().values()
        for folder in table.unused_folders()
    ]


def export(
    warehouse: ExistingWarehouse,
    url: str,
    load: Load,
    table: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> dict[str, int]:
    """Insert facts into a JDBC database. Credentials come from the spark.adtally.export.* settings."""
    target = _open_external_database(warehouse.spark, url, table).facts
    return {
        "rows_written": target.append(
            warehouse.facts.read_between(date_from, date_to), load
        )
    }


def import_facts(
    warehouse: Warehouse, url: str, table: str | None = None
) -> dict[str, str]:
    """Incrementally import facts from a JDBC database, fetching only days that are new or have additional rows."""
    status_by_day = importing.import_days(
        _open_external_database(warehouse.spark, url, table).facts, warehouse.facts
    )
    return {str(day): status for day, status in status_by_day.items()}


def deliver(
    warehouse: ExistingWarehouse, target: str, secret_file: str
) -> feeds.DeliveryResult:
    """Export each advertiser's events as CSV files, pseudonymized with a secret read from a local file."""
    return feeds.deliver_feed(
        warehouse.facts.read(),
        target,
        Path(secret_file).read_text(encoding="utf-8").strip(),
    )


COMMANDS = (
    *(
        run,
        ingest,
        ingest_stream,
        publish,
        synth,
        land,
        worker,
        live,
        dedupe_stream,
        redrive,
    ),
    *(report, report_external, pacing, scan, show, status, backlog),
    *(
        upsert,
        dedupe,
        merge,
        rebuild,
        compact_rollup,
        compact_files,
        compact_table,
        expire,
        erase,
        unused,
    ),
    *(migrate, create_tables, compact_catalog, export, import_facts, deliver),
)


def _open_catalog(warehouse: Warehouse, name: str) -> Database:
    database = Database(warehouse.spark, name, f"{warehouse.path}/catalog/{name}")
    database.create()
    return database


def _open_external_database(
    spark: SparkSession, url: str, table: str | None = None
) -> ExternalDatabase:
    return ExternalDatabase(spark, JdbcTable.from_settings(spark, url=url, table=table))


def _read_requests(spark: SparkSession, path: str, format: RequestFormat) -> DataFrame:
    if format == "json":
        return read_request_files(spark, path)
    return ensure_min_parallelism(read_parquet(spark, path, schemas.INGEST_REQUESTS))


def _run_stream(job: StreamJob, follow: bool, interval: str) -> dict[str, int]:
    """Process all available data and stop, or run until SIGINT or SIGTERM if ``follow`` is set."""
    if not follow:
        return {"rows_written": job.drain()}
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return {"rows_written": job.run_until(stop_event, interval)}
