"""Table creation, scans and maintenance."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    pmod,
    when,
)

from adtally.functions.numbers import money_sum
from adtally.jobs import compaction, fact_upkeep, rollup_upkeep
from adtally.operators.facts import flatten
from adtally.operators.rollup import (
    DAILY_KEY,
    collapse,
    daily_rollup,
    difference,
    cast_amounts_to_double,
    filter_by_campaign_and_date,
    total_rollup,
)
from adtally.plans.scratch import new_database, new_warehouse
from adtally.schemas import MEASURES
from adtally.session import run_concurrently
from adtally.sources.catalog import TABLES
from adtally.sources.commits import Load
from adtally.sources.dataset import Dataset, ensure_min_parallelism

_APPEND_COUNT = 4
_TYPED_EVENTS_LOAD = Load("typed-events")


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the catalog tables, rerun creation to show it is idempotent, and count rows per day."""
    dataset = Dataset(spark, data_dir)
    database = new_database(spark)
    database.create()
    run_concurrently(
        spark,
        lambda: database.insert("ad_events", dataset.facts(), Load("existing")),
        lambda: database.insert(
            "campaign_daily", dataset.daily_deltas(), Load("existing")
        ),
    )
    database.create()
    table_dfs = (
        database.read(table).select(lit(table).alias("table_name"), *DAILY_KEY)
        for table in TABLES
    )
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("table_name", "event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("campaign_id").alias("campaigns"),
        )
    )


def scan_events(
    spark: SparkSession,
    data_dir: str,
    campaign: str | None = "camp_7",
    date_from: date | None = date(2026, 3, 9),
    date_to: date | None = date(2026, 3, 15),
) -> DataFrame:
    """Write the facts partitioned by date, then read one campaign's events in a date range with partition pruning."""
    fact_table = new_warehouse(spark).facts
    fact_table.append(Dataset(spark, data_dir).facts())
    return filter_by_campaign_and_date(
        fact_table.read_between(date_from, date_to), campaign, date_from, date_to
    )


def campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup from all facts and return the resulting table."""
    rollup_table = new_warehouse(spark).rollup
    rollup_table.append(daily_rollup(Dataset(spark, data_dir).facts()))
    return cast_amounts_to_double(rollup_table.read())


def compact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the rollup to one row per day and campaign and return the resulting table."""
    rollup_table = new_warehouse(spark).rollup
    rollup_table.append(Dataset(spark, data_dir).rollup())
    rollup_upkeep.compact(rollup_table)
    return cast_amounts_to_double(rollup_table.read())


def merge_into_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the typed events into the rollup twice with the same load ID and report the merge action per key."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.rollup.append(dataset.rollup())
    for _ in range(2):
        rollup_upkeep.merge_events(
            dataset.typed_events(), warehouse, _TYPED_EVENTS_LOAD
        )

    merged_df = collapse(warehouse.rollup.read())
    for flag, df in (
        ("was_stored", dataset.rollup()),
        ("was_loaded", flatten(dataset.typed_events())),
    ):
        merged_df = merged_df.join(
            df.select(*DAILY_KEY, lit(True).alias(flag)).distinct(),
            list(DAILY_KEY),
            "left",
        )
    action = (
        when(isnull("was_loaded"), "untouched")
        .when(isnull("was_stored"), "inserted")
        .otherwise("updated")
    )
    return cast_amounts_to_double(
        merged_df.select(*DAILY_KEY, *MEASURES, action.alias("merge_action"))
    )


def rebuild_daily(
    spark: SparkSession,
    data_dir: str,
    date_from: date = date(2026, 3, 1),
    date_to: date = date(2026, 3, 31),
) -> DataFrame:
    """Rebuild a date range of the rollup from the facts and return daily totals for the whole rollup."""
    dataset = Dataset(spark, data_dir)
    rollup_table = new_warehouse(spark).rollup
    rollup_table.append(dataset.rollup())
    rollup_upkeep.rebuild(dataset.facts(), rollup_table, date_from, date_to)
    return cast_amounts_to_double(collapse(rollup_table.read())).withColumn(
        "rebuilt", col("event_date").between(date_from, date_to)
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts with redelivered events deduplicated and return the resulting table."""
    fact_table = new_warehouse(spark).facts
    fact_upkeep.append_deduplicated(Dataset(spark, data_dir).facts(), fact_table)
    return fact_table.read()


def upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the typed events into the fact table by event ID and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.facts.append(dataset.facts())
    fact_upkeep.upsert_events(
        ensure_min_parallelism(dataset.typed_events()),
        warehouse,
        _TYPED_EVENTS_LOAD,
        restate_rollup=False,
    )
    return warehouse.facts.read()


def restate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the typed events into the fact table, restate its rollup, and return the change in totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    fact_upkeep.insert(dataset.facts(), warehouse)
    rollup_before_df = warehouse.rollup.read()
    fact_upkeep.upsert_events(
        ensure_min_parallelism(dataset.typed_events()), warehouse, _TYPED_EVENTS_LOAD
    )
    return cast_amounts_to_double(difference(warehouse.rollup.read(), rollup_before_df))


def expire_old_events(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 15)
) -> DataFrame:
    """Apply retention to the fact table and report rows removed, rows retained and rollup totals per day."""
    source_df = Dataset(spark, data_dir).facts()
    warehouse = new_warehouse(spark)
    fact_upkeep.insert(source_df, warehouse)
    fact_upkeep.expire_partitions(warehouse.facts, cutoff)

    counts_before_df = source_df.groupBy("event_date").agg(count("*").alias("before"))
    counts_after_df = (
        warehouse.facts.read().groupBy("event_date").agg(count("*").alias("after"))
    )
    rows_kept = coalesce("after", lit(0))
    return (
        counts_before_df.join(counts_after_df, "event_date", "left")
        .join(
            cast_amounts_to_double(total_rollup(warehouse.rollup.read(), "event_date")),
            "event_date",
            "left",
        )
        .select(
            "event_date",
            (col("before") - rows_kept).alias("rows_removed"),
            rows_kept.alias("rows_kept"),
            *MEASURES
        )
    )


def compact_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts in several appends, compact the files, and report daily totals and before/after file counts."""
    source_df = Dataset(spark, data_dir).facts()
    fact_table = new_warehouse(spark).facts
    bucket = pmod(F.hash("event_id", "event_time"), _APPEND_COUNT)
    run_concurrently(
        spark,
        *(
            partial(fact_table.append, source_df.filter(bucket == i))
            for i in range(_APPEND_COUNT)
        )
    )
    before_df = compaction.count_partition_files(fact_table).select(
        "event_date", col("files").alias("files_before")
    )
    compaction.compact_files(fact_table)

    after_df = compaction.count_partition_files(fact_table).select(
        "event_date", col("files").alias("files_after")
    )
    grouped_by_date = fact_table.read().groupBy("event_date")
    daily_totals_df = grouped_by_date.agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_ids"),
        money_sum("revenue_usd").alias("spend_usd"),
    )
    return (
        cast_amounts_to_double(daily_totals_df)
        .join(before_df, "event_date")
        .join(after_df, "event_date")
    )


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user erasure requests to the fact table and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    fact_table = new_warehouse(spark).facts
    fact_table.append(dataset.facts())
    fact_upkeep.erase_users(dataset.erasure_requests(), fact_table)
    return fact_table.read()
