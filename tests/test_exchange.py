"""Tests for catalog tables and advertiser feeds. All secrets are dummy test values."""

import csv
import hashlib
import hmac
import json
from pathlib import Path

import pytest

from adtally.jobs import feeds
from adtally.plans.scratch import new_database
from adtally.sources.catalog import Database
from adtally.sources.commits import Load
from adtally.sources.location import Location
from tests.support import SECONDS_PER_DAY, make_fact_row, facts, collect_sorted_tuples


def totals(database):
    totals_sql = f"""
        SELECT count(*), sum(is_impression) FROM {database.name}.ad_events
        UNION ALL SELECT count(*), sum(impressions) FROM {database.name}.campaign_daily"""
    return [tuple(row) for row in database.spark.sql(totals_sql).collect()]


def test_catalog_loads_are_idempotent_across_failure_and_compaction(spark, fail_once):
    database = new_database(spark)
    facts_df = facts(
        spark,
        [make_fact_row(), make_fact_row(), make_fact_row(seconds=-SECONDS_PER_DAY)],
    )
    database.create()
    assert database.store(facts_df, Load("stream", 0)) == 3
    fail_once(Location, "move_to", skip=3)
    with pytest.raises(OSError):
        database.store(facts_df, Load("stream", 1))
    for _ in range(2):
        database.store(facts_df, Load("stream", 1))
        assert (totals(database), database.fact_count()) == ([(6, 6), (4, 6)], 6)
    assert [list(database.compact().values()) for _ in range(2)] == [[2, 2], [0, 0]]
    assert totals(database) == [(6, 6), (2, 6)]

    database.store(facts_df.limit(1), Load("stream", 2))
    reregistered_database = Database(spark, "found_again", database.location.path)
    reregistered_database.create()
    assert totals(database) == totals(reregistered_database) == [(7, 7), (3, 7)]
    assert list(database.compact().values()) == [1, 1]


def test_delivery_writes_directory_and_manifest_per_advertiser_and_replaces_previous(
    spark, tmp_path
):
    advertiser_ids = [
        'a,"b"\\',
        " \r\n\r\n ",
        "\\",
        '""',
        "#",
        "\0",
        "null",
        "../" * 700,
    ]
    facts_df = facts(
        spark,
        [
            make_fact_row(seconds=1e-6, advertiser_id=value, event_id=value)
            for value in [*advertiser_ids, "#", ""]
        ],
    )
    feeds.deliver_feed(facts_df.limit(2), str(tmp_path), "made up")
    path, *counts = feeds.deliver_feed(facts_df, str(tmp_path), "made up")
    assert counts == [9, 1]
    expected_df = facts_df.filter("advertiser_id != ''").drop("user_id")
    assert collect_sorted_tuples(
        feeds.read_delivery(spark, str(tmp_path)).drop("user_token")
    ) == collect_sorted_tuples(expected_df)

    advertiser_dirs = list(Path(path).glob("advertiser=*"))
    assert len(advertiser_dirs) == len(advertiser_ids)
    for advertiser_dir in advertiser_dirs:
        (manifest,) = (
            json.loads(file.read_text())
            for file in advertiser_dir.glob("content=manifest/*.json")
        )
        with (advertiser_dir / "content=events" / manifest["file"]).open(
            newline="", encoding="utf-8"
        ) as file:
            assert [row["advertiser_id"] for row in csv.DictReader(file)] == [
                manifest["advertiser_id"]
            ] * manifest["rows"]
