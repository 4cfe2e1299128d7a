"""Deduplicate a stream of typed events by event id, however far apart the versions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    current_timestamp,
    explode,
    isnotnull,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from adtally.functions.times import utc_date
from adtally.operators.facts import validate_events, filter_rejected, to_facts
from adtally.operators.skew import Lookup
from adtally.operators.versions import has_event_id
from adtally.schemas import FACTS, TYPED_EVENTS
from adtally.session import cached
from adtally.sources.commits import Load
from adtally.sources.table import Table
from adtally.sources.warehouse import Warehouse
from adtally.streaming.job import StreamJob


def unique_fact_table(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`deduplicating_worker`."""
    return Table(
        warehouse.spark,
        f"{warehouse.path}/unique_ad_events",
        FACTS,
        sort_by=warehouse.facts.sort_by,
    )


def deduplicating_worker(
    events: DataFrame, facts: Table, warehouse: Warehouse, checkpoint_dir: str
) -> StreamJob:
    """Build a job that upserts the last received fact per id; ties go to the greatest row. Keeps all facts with no id.

    Spark's state store tracks each id's latest version and event dates, so new ids are appended and duplicates dropped
    without reading the table. Only a correction reads that id's date partitions and rewrites its file group.
    """

    def upsert_batch(batch_df: DataFrame, load: Load) -> int:
        with cached(batch_df):
            # The state store advances only if every batch is consumed, even one that is already committed.
            reject_count, correction_count = batch_df.agg(
                count("reject"), count("earlier_days")
            ).first()
            if reject_count:
                rejected_df = batch_df.filter(isnotnull("reject")).select("reject.*")
                warehouse.rejected_events.append(
                    rejected_df.withColumn("arrival_date", utc_date("received_at")),
                    load,
                )
            new_df = batch_df.filter(isnotnull("fact")).select("fact.*")
            if not correction_count:
                return facts.append(new_df, load).added
            corrected_keys = batch_df.select(
                "fact.event_id", explode("earlier_days").alias("event_date")
            )
            lookup = Lookup(corrected_keys, corrected_keys.columns)
            files = facts.pieces_with(lookup, among=facts.pieces_beside(lookup.table))
            added, removed = facts.replace(
                files,
                lookup.join(facts.read(files), "left_anti").unionByName(new_df),
                load,
            )
        return added - removed

    validated = validate_events(events)
    fact = struct(*FACTS.names).alias("fact")
    changes = (
        _get_changed_facts(
            to_facts(validated, keep=["received_at"])
            .filter(has_event_id())
            .withColumn("fact", fact)
        )
        .unionByName(
            to_facts(validated).filter(~has_event_id()).select(fact),
            allowMissingColumns=True,
        )
        .unionByName(
            filter_rejected(validated).select(
                struct(*TYPED_EVENTS.names, "reason").alias("reject")
            ),
            True,
        )
    )
    return StreamJob(
        changes,
        upsert_batch,
        checkpoint_dir,
        dict.fromkeys([facts, warehouse.rejected_events]),
    )


def _get_changed_facts(versions: DataFrame) -> DataFrame:
    """Return the latest ``fact`` for each id that a batch adds or corrects, with ``earlier_days`` for corrections."""
    # In a stream, current_timestamp() is constant within a batch and stable on replay, so it identifies the batch.
    batch_ts = unix_micros(current_timestamp())
    state_df = (
        versions.withColumns({"batch": batch_ts, "content": xxhash64("fact")})
        .groupBy("event_id")
        .agg(
            F.max(struct("received_at", "fact", "batch")).alias("winner"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
            (F.min("content") != F.max("content")).alias("varies"),
            collect_set("event_date").alias("days"),
        )
    )
    is_corrected = col("varies") & (col("winner.batch") == batch_ts)
    return state_df.filter(col("is_new") | is_corrected).select(
        "winner.fact", when(~col("is_new"), col("days")).alias("earlier_days")
    )
