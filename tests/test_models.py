"""Tests for model accuracy on held-out days, data leakage, and edge-case input."""

import math
import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from adtally import schemas
from adtally.models import (
    forecast,
    invalid_traffic,
    lookalikes,
    prices,
    response,
    segments,
)
from adtally.plans import predictions
from adtally.plans.predictions import FIRST_FORECAST_DAY, FIRST_SCORED_DAY
from adtally.sources.dataset import Dataset
from tests.support import (
    SECONDS_PER_DAY,
    NOON,
    assert_same_rows,
    collect_column,
    make_fact_row,
    facts,
    create_df,
    run_sql,
    collect_sorted_tuples,
)

TODAY = NOON.date()

LABELLED_CLICKS_SQL = """
    SELECT event_id, user_id, campaign_id, event_time, EXISTS (
        SELECT 1 FROM ad_events v
        WHERE v.is_conversion = 1 AND v.user_id = k.user_id AND v.campaign_id = k.campaign_id
          AND v.event_time BETWEEN k.event_time AND k.event_time + INTERVAL 24 HOUR) AS converted
    FROM ad_events k WHERE is_click = 1 AND user_id <> ''"""


def query_scalar(statement, tables):
    return run_sql(statement, tables)[0][0].as_py()


def to_pandas(df):
    return df.toArrow().to_pandas()


def log_loss(successes, trials, probability):
    return -(
        successes * np.log(probability) + (trials - successes) * np.log(1 - probability)
    ).sum()


@pytest.mark.parametrize(
    ("query", "output", "high", "inclusive"),
    [
        (predictions.click_model, "predicted_ctr", 1, "neither"),
        (predictions.conversion_model, "probability", 1, "neither"),
        (predictions.clearing_price_model, "predicted_cpm", np.inf, "neither"),
        (predictions.spend_forecast, "forecast_usd", np.inf, "left"),
        (predictions.invalid_traffic_scores, "score", 1, "both"),
    ],
)
def test_predictions_stay_in_range_on_edge_case_data(
    spark, awkward, as_if_large, query, output, high, inclusive
):
    values = to_pandas(query(spark, awkward))[output]
    assert len(values) > 0
    assert values.between(0, high, inclusive).all()


def test_click_model_outperforms_global_ctr_baseline(spark, large_sample):
    scored_pdf = to_pandas(predictions.click_model(spark, large_sample))
    global_ctr_sql = f"SELECT sum(is_click) / sum(is_impression) FROM ad_events WHERE event_date < '{FIRST_SCORED_DAY}'"
    baseline_loss = log_loss(
        scored_pdf.clicks,
        scored_pdf.impressions,
        query_scalar(global_ctr_sql, large_sample),
    )
    assert (
        log_loss(scored_pdf.clicks, scored_pdf.impressions, scored_pdf.predicted_ctr)
        <= 0.95 * baseline_loss
    )


def test_click_model_ignores_holdout_clicks_and_handles_unseen_categories(spark):
    train_rows = [
        make_fact_row(seconds=-SECONDS_PER_DAY, publisher_domain=domain)
        for domain in "ab" * 50
    ]
    train_rows += [make_fact_row("click", -SECONDS_PER_DAY, publisher_domain="a")] * 60
    holdout_rows = [
        make_fact_row(publisher_domain=domain) for domain in ("a", "b", "unseen")
    ]
    baseline_ctr, ctr_with_holdout_clicks = (
        dict(
            collect_sorted_tuples(
                response.predict_clicks(facts(spark, rows), TODAY),
                "publisher_domain",
                "predicted_ctr",
            )
        )
        for rows in (
            train_rows + holdout_rows,
            train_rows
            + holdout_rows
            + [make_fact_row("click", publisher_domain="b")] * 9,
        )
    )
    assert baseline_ctr == pytest.approx(ctr_with_holdout_clicks)
    assert 0 < baseline_ctr["b"] < baseline_ctr["unseen"] < baseline_ctr["a"] < 1


def test_models_predict_defaults_without_training_data(spark):
    facts_df = facts(
        spark,
        [
            make_fact_row(),
            make_fact_row("click"),
            make_fact_row("win", clearing_price_cpm=2.0),
        ],
    )
    assert collect_column(
        response.predict_clicks(facts_df, TODAY), "predicted_ctr"
    ) == [0.5]
    assert collect_column(
        response.predict_conversions(facts_df, NOON), "probability"
    ) == [0.5]
    assert collect_column(prices.predict_prices(facts_df, TODAY), "predicted_cpm") == [
        1.0
    ]


def test_clicks_are_labelled_by_conversions_within_24_hours(spark, any_tables):
    scored = predictions.conversion_model(spark, any_tables).toArrow()
    expected = run_sql(
        f"{LABELLED_CLICKS_SQL} AND event_time >= '{FIRST_SCORED_DAY}'", any_tables
    )
    assert_same_rows(scored.drop_columns("probability"), expected)


def test_conversion_model_outperforms_global_rate_baseline(spark, large_sample):
    clicks_pdf = to_pandas(predictions.conversion_model(spark, large_sample))
    train_sql = (
        f"{LABELLED_CLICKS_SQL} AND event_time < '{FIRST_SCORED_DAY - timedelta(1)}'"
    )
    baseline_loss = log_loss(
        clicks_pdf.converted,
        1,
        query_scalar(f"SELECT avg(converted::INT) FROM ({train_sql})", large_sample),
    )
    assert (
        log_loss(clicks_pdf.converted, 1, clicks_pdf.probability)
        <= 0.98 * baseline_loss
    )


def test_price_model_outperforms_median_baseline(spark, large_sample):
    wins_pdf = to_pandas(predictions.clearing_price_model(spark, large_sample))
    median_sql = f"""
        SELECT median(clearing_price_cpm) FROM ad_events
        WHERE is_win = 1 AND clearing_price_cpm > 0 AND event_date < '{FIRST_SCORED_DAY}'"""
    model_error, baseline_error = (
        np.abs(np.log(predicted_cpm / wins_pdf.clearing_price_cpm)).mean()
        for predicted_cpm in (
            wins_pdf.predicted_cpm,
            query_scalar(median_sql, large_sample),
        )
    )
    assert model_error <= 0.6 * baseline_error


def test_price_model_is_robust_to_single_outlier(spark):
    history = [("a", 2.0)] * 300 + [("b", 8.0)] * 300 + [("a", 2e9)]
    rows = [
        make_fact_row(
            "win", -SECONDS_PER_DAY, publisher_domain=domain, clearing_price_cpm=price
        )
        for domain, price in history
    ]
    rows += [
        make_fact_row("win", publisher_domain=domain, clearing_price_cpm=99.0)
        for domain in "abc"
    ]
    predicted = collect_sorted_tuples(
        prices.predict_prices(facts(spark, rows), TODAY),
        "publisher_domain",
        "predicted_cpm",
    )
    assert dict(predicted) == pytest.approx({"a": 2.0, "b": 8.0, "c": 4.0}, rel=0.02)


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_sample):
    forecast_pdf = to_pandas(predictions.spend_forecast(spark, large_sample))
    baseline_sql = "SELECT campaign_id, event_date + 7 AS event_date, sum(spend_usd) AS naive FROM daily_deltas GROUP BY ALL"
    forecast_pdf = forecast_pdf.merge(
        run_sql(baseline_sql, large_sample).to_pandas(), how="left"
    ).fillna({"naive": 0.0})
    assert set(forecast_pdf.event_date) == {
        FIRST_FORECAST_DAY + timedelta(day) for day in range(7)
    }
    assert (forecast_pdf.forecast_usd - forecast_pdf.actual_usd).abs().sum() <= 0.95 * (
        forecast_pdf.naive - forecast_pdf.actual_usd
    ).abs().sum()


def test_forecast_ignores_outliers_and_future_data_and_is_non_negative(spark):
    spend = {("steady", day): 10 for day in range(-20, 0)}
    spend |= {
        ("steady", -2): 900,
        ("steady", 0): 500,
        ("refund", -1): -5,
        ("ended", -90): 7,
        ("future", 1): 7,
    }
    rows = [
        {
            "campaign_id": campaign,
            "event_date": TODAY + timedelta(day),
            "spend_usd": Decimal(amount),
        }
        for (campaign, day), amount in spend.items()
    ]
    result_df = forecast.forecast_spend(
        create_df(spark, rows, schemas.ROLLUP), TODAY, days=1
    )
    assert collect_sorted_tuples(result_df.drop("event_date")) == [
        ("ended", 0, 0),
        ("refund", 0, 0),
        ("steady", 500, pytest.approx(10)),
    ]


def test_forecast_learns_weekly_seasonality_from_full_history(spark):
    spend = {("old", day): 3 if day % 7 == 1 else 1 for day in range(-700, -350)} | {
        ("new", -1): 10
    }
    rows = [
        {
            "campaign_id": campaign,
            "event_date": TODAY + timedelta(day),
            "spend_usd": Decimal(amount),
        }
        for (campaign, day), amount in spend.items()
    ]
    result_df = forecast.forecast_spend(
        create_df(spark, rows, schemas.ROLLUP), TODAY, days=2
    )
    assert [row[-1] for row in collect_sorted_tuples(result_df)] == pytest.approx(
        [10, 30, 0, 0]
    )


def test_publisher_lifts_converge_to_fixed_point(spark, any_tables):
    lifts = to_pandas(predictions.publisher_click_lift(spark, any_tables)).set_index(
        "publisher_domain"
    )["lift"]
    totals_sql = """
        SELECT campaign_id, publisher_domain, sum(is_impression)::INT AS shown, sum(is_click)::INT AS clicks
        FROM ad_events WHERE publisher_domain <> '' GROUP BY ALL HAVING shown > 0"""
    totals_pdf = run_sql(totals_sql, any_tables).to_pandas()

    def solve_lifts(group_col, fixed_lifts):
        expected_clicks = (
            totals_pdf.clicks.sum()
            / totals_pdf.shown.sum()
            * totals_pdf.shown
            * totals_pdf[fixed_lifts.index.name].map(fixed_lifts)
        )
        return (totals_pdf.clicks.groupby(totals_pdf[group_col]).sum() + 10) / (
            expected_clicks.groupby(totals_pdf[group_col]).sum() + 10
        )

    assert lifts.to_dict() == pytest.approx(
        solve_lifts("publisher_domain", solve_lifts("campaign_id", lifts)).to_dict(),
        rel=1e-8,
    )


def test_segments_explain_most_of_the_variance(spark, large_sample):
    users = predictions.audience_segments(spark, large_sample).toArrow()
    activity_sql = """
        SELECT user_id, sum(is_impression)::BIGINT AS impressions, sum(is_click)::BIGINT AS clicks,
               sum(is_conversion)::BIGINT AS conversions, count(DISTINCT event_date) AS active_days,
               count(DISTINCT campaign_id) AS campaigns
        FROM ad_events WHERE user_id <> '' GROUP BY ALL"""
    assert_same_rows(users.drop_columns("segment"), run_sql(activity_sql, large_sample))
    features = np.log1p(users.select(segments.ACTIVITY_COLUMNS).to_pandas())
    labels = users["segment"].to_numpy()
    within_cluster_sse = (
        ((features - features.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
    )
    assert set(labels) == set(range(6))
    assert (
        within_cluster_sse <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 6])
def test_distinct_points_get_separate_segments_up_to_cluster_count(
    spark, distinct_points
):
    rows = [
        make_fact_row(user_id=f"{i}{suffix}")
        for i in range(distinct_points)
        for suffix in "ab"
        for _ in range(i + 1)
    ]
    result_df = segments.segment_users(facts(spark, rows))
    assert set(collect_sorted_tuples(result_df, "impressions", "segment")) == {
        (i + 1, i) for i in range(distinct_points)
    }


@pytest.mark.parametrize("size", [3, 100])
def test_lookalikes_rank_unreached_users_by_similarity_to_responders(
    spark, as_if_large, size
):
    def make_user_event(event_type, campaign, user):
        return make_fact_row(
            event_type,
            campaign_id=campaign,
            user_id=user,
            device_type=user.partition("-")[0],
        )

    rows = [
        make_user_event("impression", "other", f"{device}-{i}")
        for device in ("tv", "pc")
        for i in range(10)
    ] * 2
    rows += [make_user_event("click", "c", f"tv-{i}") for i in range(4)]
    rows += [
        make_user_event("impression", "c", "tv-4"),
        make_user_event("impression", "other", "tv-9"),
    ]
    rows += [
        make_user_event("impression", "other", "far-0") | {"geo_country": "elsewhere"}
    ]
    actual = collect_sorted_tuples(
        lookalikes.find_lookalikes(facts(spark, rows), size),
        "campaign_id",
        "audience_rank",
        "user_id",
    )
    expected = [
        *(f"tv-{i}" for i in (9, 5, 6, 7, 8)),
        *(f"pc-{i}" for i in range(10)),
        "far-0",
    ]
    assert actual == [("c", rank, user) for rank, user in enumerate(expected[:size], 1)]


@pytest.mark.parametrize("size", [2, 40])
def test_lookalikes_match_brute_force_scoring(spark, size):
    rng = random.Random(5)
    rows = []
    user_features = {}
    for user in map(str, range(600)):
        device = rng.choice(["", "*", *"abcdefghij"])
        country = f"land {rng.randrange(30)}"
        num_events = rng.choice([1, 2, 4])
        user_features[user] = (
            f"{num_events}-{2 * num_events - 1} events",
            device,
            country,
        )
        for campaign in rng.choices("abcdef", [1, 2, 4, 10, 30, 100], k=num_events):
            event_type = "click" if rng.random() < 0.15 else "impression"
            rows.append(
                make_fact_row(
                    event_type,
                    campaign_id=campaign,
                    user_id=user,
                    device_type=device,
                    geo_country=country,
                )
            )

    population_counts = Counter(
        feature
        for features in user_features.values()
        for feature in enumerate(features)
    )
    expected = []
    for campaign in sorted({row["campaign_id"] for row in rows if row["is_click"]}):
        campaign_rows = [row for row in rows if row["campaign_id"] == campaign]
        seed_users = {row["user_id"] for row in campaign_rows if row["is_click"]}
        seed_counts = Counter(
            feature for user in seed_users for feature in enumerate(user_features[user])
        )
        ratios = {
            feature: (
                seed_counts[feature] * len(user_features) / population_counts[feature]
                + 10
            )
            / (len(seed_users) + 10)
            for feature in population_counts
        }
        ranked = sorted(
            (
                -sum(
                    round(Decimal(math.log(ratios[feature])), 9)
                    for feature in enumerate(user_features[user])
                ),
                user_features[user],
                user,
            )
            for user in user_features.keys() - {row["user_id"] for row in campaign_rows}
        )
        expected += [
            (campaign, rank, user, float(-negated_score))
            for rank, (negated_score, _, user) in enumerate(ranked[:size], 1)
        ]
    result_df = lookalikes.find_lookalikes(facts(spark, rows), size)
    assert (
        collect_sorted_tuples(
            result_df, "campaign_id", "audience_rank", "user_id", "score"
        )
        == expected
    )


def test_lookalikes_outperform_baseline_response_rate_on_holdout(spark, large_sample):
    train_df = Dataset(spark, large_sample).facts().where("event_date < '2026-03-20'")
    audience_pdf = to_pandas(lookalikes.find_lookalikes(train_df))
    new_responders_sql = """
        SELECT campaign_id, user_id FROM ad_events WHERE user_id <> ''
        GROUP BY ALL HAVING min(event_date) >= '2026-03-20' AND max(is_click + is_conversion) = 1"""
    responders_pdf = run_sql(new_responders_sql, large_sample).to_pandas()
    baseline_rates = (
        responders_pdf.campaign_id.value_counts()
        / train_df.select("user_id").distinct().count()
    )
    assert (
        len(audience_pdf.merge(responders_pdf))
        > 3 * audience_pdf.campaign_id.map(baseline_rates).sum()
    )


def test_invalid_traffic_scores_flag_automation_but_not_random_variation(spark):
    rng, rows = random.Random(3), []
    for i in range(3000):
        fields = {
            "user_id": f"person {i % 200}",
            "publisher_domain": f"site {rng.randrange(30)}",
        }
        rows += [
            make_fact_row("win", i, **fields),
            make_fact_row("impression", i + 1, **fields),
        ]
        rows += [make_fact_row("click", i + 20, **fields)] * (rng.random() < 0.05)
    rows += [
        make_fact_row("click", second, user_id="bot", publisher_domain="farm")
        for second in range(60)
    ]
    rows += [
        make_fact_row("win", 9000, user_id=f"person {i}", publisher_domain="hidden")
        for i in range(60)
    ]
    rows += [
        make_fact_row(event_type, second, user_id="keen")
        for event_type, second in (("impression", 0), ("click", 30))
    ] * 2
    rows += [
        make_fact_row("click", second, user_id="", publisher_domain="faceless")
        for second in range(500)
    ]
    rows += [
        make_fact_row("conversion", user_id="buyer"),
        make_fact_row("video_start", user_id="", publisher_domain="cinema"),
    ]
    scores_df = invalid_traffic.score_traffic(facts(spark, rows))
    expected_entity_ids = {
        row[column] for row in rows for column in ("user_id", "publisher_domain")
    } - {""}
    assert set(collect_column(scores_df, "entity_id")) == expected_entity_ids
    assert collect_sorted_tuples(
        scores_df.where("score > 0.5"), "entity_kind", "entity_id", "top_signal"
    ) == [
        ("publisher", "faceless", "anonymous_clicks"),
        ("publisher", "farm", "orphan_clicks"),
        ("publisher", "hidden", "unshown_wins"),
        ("user", "bot", "orphan_clicks"),
    ]
