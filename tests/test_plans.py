"""Tests for the physical plans of the main pipeline."""

import re
from datetime import timedelta

import pytest

from adtally.analytics import journeys
from adtally.jobs import fact_upkeep
from adtally.operators import intake, rollup, wire
from adtally.operators.facts import to_facts
from adtally.session import SHARED_DIR_SETTING, materialize, get_shared_dir
from adtally.sources.dataset import Dataset
from adtally.sources.location import create_scratch_dir
from tests.support import SECONDS_PER_DAY, NOON, make_fact_row, facts, get_physical_plan

TODAY = NOON.date()


def test_report_pushes_down_filters_and_prunes_columns(spark, sample):
    totals_df = rollup.aggregate_facts(
        rollup.filter_by_campaign_and_date(
            Dataset(spark, sample).facts(), "camp_7", TODAY
        ),
        "campaign_id",
    )
    plan = get_physical_plan(totals_df)
    assert (
        "EqualTo(campaign_id,camp_7), GreaterThanOrEqual(event_date,2026-03-10)" in plan
    )
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 7
    assert "partial_sum" in plan.partition("Exchange")[2]


def test_date_range_read_prunes_partitions(spark, warehouse):
    fact_upkeep.insert(
        facts(
            spark,
            [make_fact_row(seconds=day * SECONDS_PER_DAY) for day in range(-2, 3)],
        ),
        warehouse,
    )
    files = warehouse.facts.read_between(TODAY, TODAY + timedelta(1)).inputFiles()
    assert sorted(file.split("/")[-2] for file in files) == [
        "event_date=2026-03-10",
        "event_date=2026-03-11",
    ]


def test_decoding_parses_once_without_shuffle_or_python_udfs(spark, sample):
    plan = get_physical_plan(
        to_facts(wire.validate_records(Dataset(spark, sample).topic_records()))
    )
    assert (plan.count("parseJson"), plan.count("from_json")) == (1, 1)
    assert not re.search("Exchange|Python|Pandas", plan)


def test_gateway_validates_and_encodes_without_shuffle_or_python_udfs(spark, sample):
    validated_df = intake.validate_requests(Dataset(spark, sample).ingest_requests())
    plan = get_physical_plan(wire.encode(intake.extract_accepted_events(validated_df)))
    assert plan.count("parseJson") == 1
    assert not re.search("Exchange|Python|Pandas", plan)


@pytest.mark.parametrize("analysis", [journeys.funnel, journeys.sessions])
def test_journeys_scan_facts_once_despite_user_skew(
    spark, awkward, as_if_large, analysis
):
    facts_df = Dataset(spark, awkward).facts()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert analysis(facts_df.mapInArrow(count_rows, facts_df.schema)).collect()
    assert rows_read.value == facts_df.count()


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert shared_dir in create_scratch_dir(spark)
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_size_estimates_do_not_compound_across_iterations(spark):
    df = spark.range(3)
    for _ in range(7):
        df = materialize(df.join(df.alias("other"), "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    assert df.count() == 3


def test_shared_dir_setting_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(spark)
