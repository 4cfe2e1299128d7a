"""Aggregate tables maintained incrementally from a stream.

Any past day can still change, so a streaming aggregation keyed by time could never evict its state. These jobs are
stateless instead: each batch is reduced to partial aggregates, which are appended and merged on read. The cost of a
batch is therefore independent of table size.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, window

from adtally.analytics import sketches
from adtally.functions.times import utc_date
from adtally.jobs.compaction import Combine
from adtally.operators.facts import to_facts
from adtally.operators.rollup import (
    KPIS,
    collapse,
    daily_rollup,
    aggregate_facts,
    total_rollup,
    with_kpis,
)
from adtally.operators.wire import validate_records
from adtally.schemas import (
    COUNTS,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    TOTALS,
    struct,
)
from adtally.session import cached
from adtally.sources.commits import Load
from adtally.sources.table import Table
from adtally.streaming.job import StreamJob

WINDOW_TOTALS = struct(
    struct(campaign_id=TEXT, window_start=TIMESTAMP, window_end=TIMESTAMP),
    TOTALS,
    window_date=DATE,
)
LIVE_REPORT = struct(
    campaign_id=TEXT,
    **dict.fromkeys(COUNTS, LONG),
    **dict.fromkeys(["spend_usd", *KPIS], DOUBLE),
    bucket=INT,
)

# Number of hash buckets in the report table. A batch rewrites only the buckets with changed campaigns.
REPORT_BUCKETS = 16


@dataclass(frozen=True)
class LiveTotals:
    """A table of partial aggregates, with the functions that compute them from a batch of facts and merge them."""

    table: Table
    summarize: Callable[[DataFrame], DataFrame]
    combine: Combine

    def job(self, facts: DataFrame, checkpoint_dir: str) -> StreamJob:
        def append_batch(batch_df: DataFrame, load: Load) -> int:
            return self.table.append(self.summarize(batch_df), load).added

        return StreamJob(
            facts, append_batch, checkpoint_dir, {self.table: self.combine}
        )

    def read(self) -> DataFrame:
        return self.combine(self.table.read()).select(*self.table.schema.names)


def table_appender(df: DataFrame, table: Table, checkpoint_dir: str) -> StreamJob:
    """Build a job that appends a stream to a table unchanged."""
    return StreamJob(
        df,
        lambda batch_df, load: table.append(batch_df, load).added,
        checkpoint_dir,
        {table: None},
    )


def daily_totals(rollup: Table) -> LiveTotals:
    """Return an incrementally maintained daily rollup. Earlier facts are never reread."""
    return LiveTotals(rollup, daily_rollup, collapse)


def sliding_totals(
    spark: SparkSession, path: str, step_minutes: int = 15, steps: int = 4
) -> LiveTotals:
    """Return per-campaign totals over sliding event-time windows of ``steps * step_minutes`` minutes."""
    slide_duration = f"{step_minutes} minutes"
    window_duration = f"{step_minutes * steps} minutes"
    group_cols = ("campaign_id", "window_start", "window_end", "window_date")

    def aggregate_windows(df: DataFrame) -> DataFrame:
        # Pre-aggregate so that one row per step, rather than one per event, is copied into each window.
        per_step = aggregate_facts(
            df,
            "campaign_id",
            window("event_time", slide_duration).start.alias("step_start"),
        )
        return (
            per_step.withColumn(
                "window", window("step_start", window_duration, slide_duration)
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .withColumn("window_date", utc_date("window_start"))
            .transform(total_rollup, *group_cols)
        )

    table = Table(
        spark, path, WINDOW_TOTALS, "window_date", ["campaign_id", "window_start"]
    )
    return LiveTotals(
        table, aggregate_windows, lambda df: total_rollup(df, *group_cols)
    )


def daily_reach(spark: SparkSession, path: str) -> LiveTotals:
    """Return incrementally maintained audience sketches and reach estimates per campaign and day."""
    return LiveTotals(
        sketches.get_audience_table(spark, path),
        sketches.daily_audiences,
        sketches.merge_audiences,
    )


class LiveReport:
    """The campaign report, updated directly from the topic.

    With one row per campaign and no time in the key, the totals fit in Spark's state store, and
    the sink receives only the campaigns that a batch changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, LIVE_REPORT, "bucket", ["campaign_id"])

    def job(self, records: DataFrame, checkpoint_dir: str) -> StreamJob:
        totals = aggregate_facts(to_facts(validate_records(records)), "campaign_id")
        updates_df = with_kpis(totals).withColumn(
            "bucket", pmod(F.hash("campaign_id"), REPORT_BUCKETS)
        )
        return StreamJob(updates_df, self._upsert, checkpoint_dir)

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")

    def _upsert(self, updates_df: DataFrame, load: Load) -> int:
        with cached(updates_df):
            # The state store advances only if every batch is consumed, even one that is already committed.
            campaign_count = updates_df.count()
            file_groups = self.table.pieces_beside(updates_df)
            unchanged_df = self.table.read(file_groups).join(
                updates_df, "campaign_id", "left_anti"
            )
            self.table.replace(file_groups, unchanged_df.unionByName(updates_df), load)
        return campaign_count
