"""Invalid traffic detection: anomaly scores for users and publishers with bot-like traffic.

Each signal is a count of suspicious events over a count of opportunities. The baseline rate and
its dispersion are estimated from the traffic itself, using statistics that are robust to a few large
offenders. Scores account for sampling noise, so two clicks on two impressions do not raise an alert.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from adtally.analytics.fraud import flag_unmatched_events
from adtally.functions.times import to_micros
from adtally.session import materialize, materialize_with_metrics

# Signal name -> (numerator column, denominator column).
SIGNALS = {
    "click_rate": ("clicks", "impressions"),
    "orphan_clicks": ("orphan_clicks", "known_clicks"),
    "instant_clicks": ("instant_clicks", "known_clicks"),
    "unshown_wins": ("unshown_wins", "known_wins"),
    "anonymous_events": ("anonymous_events", "events"),
    "anonymous_clicks": ("anonymous_clicks", "clicks"),
    "conversion_share": ("conversions", "events"),
    "video_completions": ("video_completions", "video_events"),
}

# A human is unlikely to see an ad and click it within this time.
MIN_REACTION_TIME = timedelta(seconds=2)
# The combined z-score that maps to a score of 0.5.
ALERT_THRESHOLD = 5.0

# The median, and the quantile that lies one standard deviation above it in a normal distribution.
_MEDIAN_AND_ONE_SD_QUANTILES = [0.5, 0.8413]


def score_traffic(facts: DataFrame) -> DataFrame:
    """Return an anomaly ``score`` from 0 (normal) to 1 and the top signal for each known user and publisher.

    All events are counted. Only those with a user ID can be matched to an impression, so a missing ID is itself a signal.
    """
    is_click = col("is_click") == 1
    is_win = col("is_win") == 1
    is_anonymous = col("user_id") == ""
    count_exprs = {
        "events": count("*"),
        "impressions": F.sum("is_impression"),
        "clicks": F.sum("is_click"),
        "wins": F.sum("is_win"),
        "conversions": F.sum("is_conversion"),
        "video_events": count_if(col("event_type").startswith("video_")),
        "video_completions": count_if(col("event_type") == "video_complete"),
        "anonymous_events": count_if(is_anonymous),
        "anonymous_clicks": count_if(is_click & is_anonymous),
        "known_clicks": count_if(is_click & ~is_anonymous),
        "known_wins": count_if(is_win & ~is_anonymous),
        "orphan_clicks": count_if(is_click & col("unmatched")),
        "instant_clicks": count_if(
            is_click & (col("gap") <= to_micros(MIN_REACTION_TIME))
        ),
        "unshown_wins": count_if(is_win & col("unmatched")),
    }
    unmatchable_events = facts.filter(
        is_anonymous | ~(is_click | is_win | (col("is_impression") == 1))
    )
    user_publisher_counts = materialize(
        flag_unmatched_events(facts)
        .unionByName(unmatchable_events, allowMissingColumns=True)
        .groupBy("user_id", "publisher_domain")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )

    def aggregate_by(column: str) -> DataFrame:
        known = user_publisher_counts.filter(col(column) != "")
        return known.groupBy(col(column).alias("entity_id")).agg(
            *(F.sum(name).alias(name) for name in count_exprs)
        )

    return _score_entities(aggregate_by("user_id"), "user").unionByName(
        _score_entities(aggregate_by("publisher_domain"), "publisher")
    )


def _score_entities(entities: DataFrame, entity_kind: str) -> DataFrame:
    # Average the baseline rate over entities rather than events, so every entity has equal weight.
    mean_rate_exprs = {
        name: avg(
            when(
                col(denominator) > 0, least(col(numerator) / col(denominator), lit(1.0))
            )
        )
        for name, (numerator, denominator) in SIGNALS.items()
    }
    entities, baseline_rates = materialize_with_metrics(entities, **mean_rate_exprs)
    residuals = {
        name: _anscombe_residual(*SIGNALS[name], baseline_rates[name] or 0.0)
        for name in SIGNALS
    }
    residual_quantiles = entities.agg(
        *(
            percentile_approx(value, _MEDIAN_AND_ONE_SD_QUANTILES)
            for value in residuals.values()
        )
    ).first()

    z_scores = {}
    for (name, residual), quantiles in zip(
        residuals.items(), residual_quantiles, strict=True
    ):
        median, upper_quantile = quantiles or (0.0, 1.0)
        z_scores[name] = greatest(
            (residual - max(median, 0.0)) / max(upper_quantile - median, 1.0), lit(0.0)
        )
    combined_z_score = sqrt(sum(z_score**2 for z_score in z_scores.values()))
    top_signal = greatest(
        *(
            struct(z_score.alias("excess"), lit(name).alias("name"))
            for name, z_score in z_scores.items()
        )
    )
    return entities.select(
        lit(entity_kind).alias("entity_kind"),
        "*",
        (1 / (1 + exp(ALERT_THRESHOLD - combined_z_score))).alias("score"),
        when(combined_z_score > 0, top_signal["name"]).alias("top_signal"),
    )


def _anscombe_residual(count_col: str, exposure_col: str, rate: float) -> Column:
    """Return the Anscombe residual: how many standard deviations a Poisson count is above its expected value."""
    return when(
        col(exposure_col) > 0,
        2 * (sqrt(col(count_col) + 0.375) - sqrt(col(exposure_col) * rate + 0.375)),
    )
