"""Tests for JDBC reads and writes of facts and rollups, using an embedded database in place of an external one."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id
from adtally.operators.rollup import daily_rollup
from adtally.plans import index
from adtally.sources import jdbc, location
from adtally.sources.commits import Load
from adtally.sources.jdbc import EXPORT_SETTINGS, ExternalDatabase, JdbcTable
from tests.support import (
    SECONDS_PER_DAY,
    NOON,
    collect_column,
    make_fact_row,
    facts,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)

TODAY = NOON.date()


@pytest.fixture
def target(spark, tmp_path):
    return JdbcTable.embedded(spark, str(tmp_path))


def test_values_round_trip_and_appends_accumulate(spark, target):
    edge_case_row = make_fact_row(
        seconds=1e-6,
        campaign_id="c  ",
        user_id="\U0001f388'\n" * 20_000,
        bid_price_cpm=0.1 + 0.2,
    )
    facts_df = facts(
        spark,
        [edge_case_row, edge_case_row, make_fact_row("win", -9000 * SECONDS_PER_DAY)],
    )
    assert [
        target.append(batch_df) for batch_df in (facts_df.limit(0), facts_df, facts_df)
    ] == [0, 3, 3]
    assert collect_sorted_tuples(target.read(spark)) == collect_sorted_tuples(
        facts_df.union(facts_df)
    )


def test_duplicates_staged_by_task_retry_are_not_written_to_target(
    spark, target, monkeypatch
):
    original_insert = JdbcTable._insert
    pending_retries = [True]

    def insert_with_simulated_retry(self, df, table):
        original_insert(self, df, table)
        if not df.isEmpty() and pending_retries and pending_retries.pop():
            original_insert(self, df.limit(1), table)

    monkeypatch.setattr(JdbcTable, "_insert", insert_with_simulated_retry)
    assert target.append(facts(spark, [make_fact_row(), make_fact_row("click")])) == 2
    assert (pending_retries, target.read(spark).count()) == ([], 2)


def test_failed_insert_raises_without_partial_writes(spark, target):
    # Derby does not support NaN, so this insert fails.
    with pytest.raises(Py4JJavaError):
        target.append(
            facts(
                spark,
                [make_fact_row()] * 20 + [make_fact_row(bid_price_cpm=float("nan"))],
            )
        )
    assert target.read(spark).isEmpty()


def test_interrupted_load_resumes_with_missing_days(spark, target, fail_once):
    database = ExternalDatabase(
        spark, replace(target, connections=1, transaction_rows=4)
    )
    facts_df = facts(
        spark,
        [
            make_fact_row(seconds=-SECONDS_PER_DAY),
            *(make_fact_row(seconds=second) for second in range(9)),
        ],
    )
    database.create()
    fail_once(jdbc, "_execute", skip=3)
    with pytest.raises(OSError):
        database.store(facts_df, Load("stream", 7))
    assert target.day_counts(spark) == {TODAY - timedelta(1): 1}
    assert [database.store(facts_df, Load("stream", 7)) for _ in range(2)] == [9, 0]
    assert (collect_sorted_tuples(target.read(spark)), database.fact_count()) == (
        collect_sorted_tuples(facts_df),
        10,
    )
    assert collect_sorted_tuples(database.rollup.read(spark)) == collect_sorted_tuples(
        daily_rollup(facts_df)
    )


def test_report_pushes_down_filters_and_matches_strings_exactly(spark, target):
    database = ExternalDatabase(spark, target)
    rows = [
        make_fact_row(seconds=seconds, campaign_id=campaign)
        for campaign in ("o'%", "o'% ", "O'%", "o'x")
        for seconds in (0, SECONDS_PER_DAY)
    ]
    database.rollup.append(daily_rollup(facts(spark, rows)))
    pushed_filters = get_physical_plan(
        database.matching_rollup("o'%", None, TODAY)
    ).partition("PushedFilters")[2]
    assert (
        "EqualTo(campaign_id,o'%)" in pushed_filters
        and "LessThanOrEqual(event_date,2026-03-10)" in pushed_filters
    )
    assert collect_sorted_tuples(
        database.report("o'%", None, TODAY), "campaign_id", "impressions"
    ) == [("o'%", 1)]
    assert database.report("unknown").isEmpty()


def test_read_partitions_are_balanced_despite_timestamp_outliers_and_skew(
    spark, target
):
    time_offsets = [
        -9000 * SECONDS_PER_DAY,
        2000 * SECONDS_PER_DAY,
        *range(0, 40_000, 100),
        *range(SECONDS_PER_DAY, 21 * SECONDS_PER_DAY, SECONDS_PER_DAY // 20),
    ]
    target.append(
        facts(spark, [make_fact_row(seconds=seconds) for seconds in time_offsets])
    )
    rows_per_partition = Counter(
        collect_column(
            target.read(spark).withColumn("task", spark_partition_id()), "task"
        )
    )
    assert rows_per_partition.total() == len(time_offsets)
    assert (
        max(rows_per_partition.values()) < 1.2 * len(time_offsets) / target.connections
    )


def test_target_is_built_from_session_config(spark):
    assert JdbcTable.from_settings(spark) is None
    # The URL and password are dummy test values.
    options = {
        "url": "jdbc:postgresql://db.example/ads",
        "table": "facts",
        "connections": "40",
        "password": "made-up",
    }
    with settings(
        spark, {EXPORT_SETTINGS + name: value for name, value in options.items()}
    ):
        target = JdbcTable.from_settings(spark)
    assert target == JdbcTable(
        options["url"], "facts", {"password": "made-up"}, connections=40
    )
    assert "made-up" not in repr(target)
