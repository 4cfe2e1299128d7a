"""Tests for the synthetic event generator used in load testing."""

import math
from datetime import timedelta

import pytest

from adtally.operators import synthetic
from adtally.operators.facts import flatten
from adtally.plans import ingestion
from tests.support import (
    NOON,
    make_fact_row,
    facts,
    run_sql,
    settings,
    collect_sorted_tuples,
)


def assert_matches_distribution(values, probabilities):
    counts = values.value_counts()
    assert set(counts.index) <= set(probabilities)
    for value, probability in probabilities.items():
        expected = len(values) * probability
        assert counts.get(value, 0) == pytest.approx(
            expected, abs=6 * math.sqrt(expected) + 3
        )


def make_uniform_distribution(values):
    return dict.fromkeys(values, 1 / len(values))


def test_generated_events_match_expected_distributions(spark, sample):
    events_pdf = ingestion.synth_events(spark, sample).toArrow().to_pandas()
    campaign_ids = run_sql("SELECT campaign_id FROM ad_events", sample)[0].to_pylist()
    assert sorted(events_pdf.event_no) == list(range(len(campaign_ids)))
    assert_matches_distribution(
        events_pdf.campaign_id, make_uniform_distribution(set(campaign_ids))
    )
    assert_matches_distribution(
        events_pdf.event_type,
        {"impression": 0.45, "win": 0.25, "click": 0.2, "conversion": 0.1},
    )
    assert_matches_distribution(
        (ingestion.SYNTHETIC_UNTIL - events_pdf.event_time) / timedelta(minutes=1),
        make_uniform_distribution(range(1441)),
    )
    assert (
        events_pdf.clearing_price_cpm.notna() == (events_pdf.event_type == "win")
    ).all()
    assert_matches_distribution(
        events_pdf.clearing_price_cpm.dropna(),
        make_uniform_distribution([cents / 100 for cents in range(150, 601)]),
    )
    for name, values in synthetic.CHOICES.items():
        assert_matches_distribution(
            events_pdf[name][events_pdf.event_type == "click"],
            make_uniform_distribution(values),
        )


def test_generated_events_depend_on_seed_but_not_parallelism(spark):
    campaigns_df = facts(
        spark, [make_fact_row(campaign_id=campaign_id) for campaign_id in "abc"]
    )
    baseline = collect_sorted_tuples(
        synthetic.generate_events(200, campaigns_df, NOON, seed=1)
    )
    with settings(
        spark,
        {
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.shuffle.partitions": "5",
        },
    ):
        assert (
            collect_sorted_tuples(
                synthetic.generate_events(200, campaigns_df, NOON, seed=1)
            )
            == baseline
        )
    assert (
        collect_sorted_tuples(
            synthetic.generate_events(200, campaigns_df, NOON, seed=2)
        )
        != baseline
    )


def test_every_generated_event_is_valid(spark):
    events_df = synthetic.as_typed_events(
        synthetic.generate_events(200, facts(spark, [make_fact_row()]), NOON)
    )
    assert flatten(events_df).select("event_id").distinct().count() == 200


def test_generate_events_raises_without_campaigns(spark):
    with pytest.raises(ValueError, match="no campaigns"):
        synthetic.generate_events(1, facts(spark, []), NOON)
