"""Lookalike audiences: the unreached users most similar to each campaign's responders (its seed users).

To avoid scoring every user against every campaign, users with the same traits are grouped into a cohort, whose score
is the sum of one weight per trait. Each campaign looks up the cohorts that combine its top values of each trait, and
expands the search until no other cohort could reach the score of its last selected user. The result is identical to
scoring every cohort.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    format_string,
    greatest,
    length,
    lit,
    log,
    row_number,
    sequence,
    struct,
    when,
)

from adtally.operators.facts import filter_known_users
from adtally.operators.ordering import with_running_aggregates, top_per_group
from adtally.operators.skew import Lookup, salted_join
from adtally.session import materialize, materialize_with_metrics

MARKET_COLUMNS = ("device_type", "geo_country")
TRAIT_COLUMNS = ("activity_band", *MARKET_COLUMNS)

# Smooth each campaign's seed distribution with this many average users to avoid overfitting small samples.
_PRIOR_USERS = 10
# Initial number of values searched per trait, and its growth factor per iteration. Does not affect results.
_EXPANSION_FACTOR = 8
# A pattern has one key per trait: either a specific value or the wildcard.
_PATTERN_KEYS = ("band_key", "device_key", "country_key")
_WILDCARD = "*"


def find_lookalikes(facts: DataFrame, size: int = 100) -> DataFrame:
    """Return each campaign's top ``size`` users with no events for that campaign, ranked by ``audience_rank``.

    ``score`` is the log likelihood ratio of the user's traits among the campaign's clickers and
    converters versus all users. Among users with the same traits, more active users rank first.
    A campaign with at least one responder gets ``size`` users, or all its unreached users if there are fewer.
    """
    users = materialize(_build_user_profiles(facts))
    reached_users = (
        filter_known_users(facts)
        .groupBy("campaign_id", "user_id")
        .agg(F.max(greatest("is_click", "is_conversion")).alias("responded"))
    )
    reached_users = materialize(
        salted_join(
            materialize(reached_users),
            users.select("user_id", *TRAIT_COLUMNS),
            ["user_id"],
        )
    )
    cohorts = _select_top_cohorts(users, reached_users, size)

    # A cohort's first ``size`` unreached users are always within its first ``size + reached`` users.
    pages = explode(sequence(lit(1), ceil((size + col("reached")) / size)))
    cohort_pages = materialize(cohorts.withColumn("page", pages))
    paged_users = users.withColumn("page", ceil(col("place") / size))
    candidates = salted_join(cohort_pages, paged_users, [*TRAIT_COLUMNS, "page"]).join(
        reached_users, ["campaign_id", "user_id"], "left_anti"
    )
    top_users = top_per_group(
        candidates, ["campaign_id"], ["cohort_rank", "place"], size, "audience_rank"
    )
    return top_users.select(
        "campaign_id", "audience_rank", "user_id", "score", *TRAIT_COLUMNS
    )


def _build_user_profiles(facts: DataFrame) -> DataFrame:
    """Return each user's most frequent (device, country), power-of-two activity band and rank in the cohort (``place``)."""
    top_market = F.max(struct("count", *MARKET_COLUMNS))
    event_count = F.sum("count")
    band_start = F.pow(lit(2), length(F.bin(event_count)) - 1).cast("long")
    profiles = (
        filter_known_users(facts)
        .groupBy("user_id", *MARKET_COLUMNS)
        .count()
        .groupBy("user_id")
        .agg(
            format_string("%d-%d events", band_start, 2 * band_start - 1).alias(
                "activity_band"
            ),
            *(top_market[trait].alias(trait) for trait in MARKET_COLUMNS),
            (-event_count).alias("idleness"),
        )
    )
    return with_running_aggregates(
        materialize(profiles),
        TRAIT_COLUMNS,
        ["idleness", "user_id"],
        place=(F.sum, lit(1)),
    ).drop("idleness")


def _select_top_cohorts(
    users: DataFrame, reached_users: DataFrame, size: int
) -> DataFrame:
    """Return enough of each campaign's highest-scoring cohorts to cover ``size`` unreached users."""
    cohorts, totals = materialize_with_metrics(
        users.groupBy(*TRAIT_COLUMNS).agg(count("*").alias("members")),
        users=F.sum("members"),
    )
    reached_cohorts = materialize(
        reached_users.groupBy("campaign_id", *TRAIT_COLUMNS).agg(
            count("*").alias("reached"), F.sum("responded").alias("seeds")
        )
    )
    cohort_index = _index_cohorts_by_pattern(cohorts, size)
    markets = Lookup(
        cohort_index.table.select("device_key", "country_key").distinct(),
        ["country_key"],
    )
    # Ties are broken by traits, and every unreached cohort has an unreached user. So with ``n`` reached cohorts, the first
    # ``size + n`` cohorts of a pattern fill the audience ahead of any later cohort that has only the pattern's score.
    page_counts = Lookup(
        reached_cohorts.groupBy("campaign_id").agg(
            ceil((size + count("*")) / size).alias("pages")
        ),
        ["campaign_id"],
    )
    unreached_count = col("members") - col("reached")

    def search_cohorts(trait_weights: DataFrame) -> DataFrame:
        pattern_pages = page_counts.join(
            _score_patterns(trait_weights, markets)
        ).withColumn("page", explode(sequence(lit(1), "pages")))
        # Any matched cohort is also matched by the pattern that specifies all the values it shares with seed users.
        scored = (
            cohort_index.join(pattern_pages)
            .groupBy("campaign_id", *TRAIT_COLUMNS, "members")
            .agg(F.max("score").alias("score"))
        )
        candidates = (
            scored.join(reached_cohorts, ["campaign_id", *TRAIT_COLUMNS], "left")
            .fillna(0, ["reached"])
            .filter(unreached_count > 0)
        )
        ranked = top_per_group(
            candidates,
            ["campaign_id"],
            [desc("score"), *TRAIT_COLUMNS],
            size,
            "cohort_rank",
        )
        preceding_count = (
            F.sum(unreached_count).over(
                Window.partitionBy("campaign_id").orderBy("cohort_rank")
            )
            - unreached_count
        )
        return ranked.withColumn("needed", preceding_count < size).filter("needed")

    trait_weights, depth, results = (
        materialize(
            _compute_trait_weights(
                reached_cohorts.filter("seeds > 0"), cohorts, totals["users"]
            )
        ),
        _EXPANSION_FACTOR,
        [],
    )
    while True:
        selected = materialize(
            search_cohorts(trait_weights.filter(col("rank") <= depth))
        )
        thresholds = selected.groupBy("campaign_id").agg(
            when(F.sum(unreached_count) >= size, F.min("score")).alias("bar")
        )
        candidate_values = (
            trait_weights.join(thresholds, "campaign_id", "left")
            .filter("bar IS NULL OR bound >= bar")
            .drop("bar")
        )
        unexplored_values = candidate_values.filter(col("rank") > depth)
        pending_campaigns, metrics = materialize_with_metrics(
            unexplored_values.select("campaign_id").distinct(), count=count("*")
        )
        results.append(selected.join(pending_campaigns, "campaign_id", "left_anti"))
        if not metrics["count"]:
            return reduce(DataFrame.union, results).withColumn(
                "score", col("score").cast("double")
            )
        trait_weights, depth = (
            materialize(
                candidate_values.join(pending_campaigns, "campaign_id", "left_semi")
            ),
            depth * _EXPANSION_FACTOR,
        )


def _index_cohorts_by_pattern(cohorts: DataFrame, page_size: int) -> Lookup:
    """Index each cohort under every pattern it matches, sorted by traits and split into pages of ``page_size``."""
    for trait, key in zip(TRAIT_COLUMNS, _PATTERN_KEYS, strict=True):
        cohorts = cohorts.withColumn(
            key, explode(array(_to_pattern_key(trait), lit(_WILDCARD)))
        )
    ranked = with_running_aggregates(
        cohorts, _PATTERN_KEYS, TRAIT_COLUMNS, place=(F.sum, lit(1))
    )
    return Lookup(
        ranked.withColumn("page", ceil(col("place") / page_size)).drop("place"),
        [*_PATTERN_KEYS, "page"],
    )


def _compute_trait_weights(
    seed_cohorts: DataFrame, cohorts: DataFrame, num_users: int
) -> DataFrame:
    """Compute a ``weight`` per campaign and trait value: the log ratio of its seed share to its population share.

    Values absent from the seed users all have the same, lowest weight, so one wildcard row represents them.
    ``rank`` orders a trait's values by descending weight. ``bound`` is an upper bound on the score of any cohort with the value.
    """

    def sum_by_trait_value(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
        unpivoted = df.unpivot(
            [*keys, count_col], list(TRAIT_COLUMNS), "trait", "value"
        )
        return unpivoted.groupBy(*keys, "trait", "value").agg(
            F.sum(count_col).alias(count_col)
        )

    trait_window = Window.partitionBy("campaign_id", "trait")
    population_counts = Lookup(
        sum_by_trait_value(cohorts, "members"), ["trait", "value"]
    )
    population_share = col("members") / num_users
    seed_share = (col("seeds") + _PRIOR_USERS * population_share) / (
        F.sum("seeds").over(trait_window) + _PRIOR_USERS
    )
    seed_counts = sum_by_trait_value(seed_cohorts, "seeds", "campaign_id")
    observed_ratios = population_counts.join(seed_counts).select(
        "campaign_id",
        "trait",
        _to_pattern_key("value").alias("key"),
        (seed_share / population_share).alias("ratio"),
    )
    wildcard_ratios = seed_counts.groupBy("campaign_id", "trait").agg(
        lit(_WILDCARD).alias("key"),
        (_PRIOR_USERS / (F.sum("seeds") + _PRIOR_USERS)).alias("ratio"),
    )
    # Use decimal weights so that summation order cannot change the ranking of tied cohorts.
    weighted = (
        observed_ratios.unionByName(wildcard_ratios)
        .withColumn("weight", log("ratio").cast("decimal(18,9)"))
        .drop("ratio")
    )
    ranked = weighted.withColumn(
        "rank", row_number().over(trait_window.orderBy(desc("weight"), "key"))
    )
    best_score = F.sum(when(col("rank") == 1, col("weight"))).over(
        Window.partitionBy("campaign_id")
    )
    return ranked.withColumn(
        "bound", best_score - F.max("weight").over(trait_window) + col("weight")
    )


def _score_patterns(trait_weights: DataFrame, markets: Lookup) -> DataFrame:
    """Score each campaign's combinations of the given trait values, restricted to markets that have users."""
    bands, devices, countries = (
        trait_weights.filter(col("trait") == trait)
        .select("campaign_id", "key", "weight")
        .toDF("campaign_id", key, weight_col)
        for trait, key, weight_col in zip(
            TRAIT_COLUMNS,
            _PATTERN_KEYS,
            ("of_band", "of_device", "of_country"),
            strict=True,
        )
    )
    patterns = (
        markets.join(countries)
        .join(devices, ["campaign_id", "device_key"])
        .join(bands, "campaign_id")
    )
    return patterns.select(
        "campaign_id",
        *_PATTERN_KEYS,
        expr("of_band + of_device + of_country").alias("score"),
    )


def _to_pattern_key(column: str) -> Column:
    """Prefix the column's value so that it cannot collide with the wildcard."""
    return concat(lit("="), column)
