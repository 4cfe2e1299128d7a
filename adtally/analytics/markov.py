"""Markov chain attribution by removal effect: the drop in a campaign's conversion probability without an ad format.

Removing a format loses the journeys that reach it and later convert. For a chain fitted to observed journeys, the
expected visits to each format and the baseline conversion probability equal their empirical values. The unknowns are
each format's conversion probability and its expected total visits, given that a journey reaches it.

Facts are aggregated to transition counts, a few rows per campaign, and each chain is solved by matrix inversion in one
task. If ``placement_type`` has too many distinct values for a dense matrix, Spark first applies exact state elimination
and then recovers those states by back substitution (Erisman and Tinney, 1975). Neither method depends on journey length.
"""

from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from adtally.operators.facts import filter_known_users
from adtally.operators.ordering import with_running_aggregates
from adtally.operators.skew import Lookup
from adtally.operators.timeline import VIEWER_KEY
from adtally.session import materialize

MAX_MATRIX_STATES = 2_000

# A chain has one row per transition, with its probability in ``chance``. Every state has a self-loop, possibly with
# zero probability, whose ``converts`` is the probability of converting on the next step. In a solution, ``returns`` is
# the expected number of visits to the source starting from the target, and ``converts`` on a self-loop is the state's
# probability of eventually converting.
_TRANSITION_KEYS = ["campaign_id", "source", "target"]
_SOLUTION_SCHEMA = (
    "campaign_id string, source string, target string, returns double, converts double"
)


class _Elimination(NamedTuple):
    """Eliminated states, their outgoing transitions, and the two-hop paths through them."""

    pivots: DataFrame
    exits: DataFrame
    detours: DataFrame


def compute_removal_effects(
    facts: DataFrame, max_matrix_states: int = MAX_MATRIX_STATES
) -> DataFrame:
    """Compute each campaign's conversion probability with and without each ad format."""

    def sum_counts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    counts = materialize(_count_transitions(facts))
    campaign_totals = counts.groupBy("campaign_id").agg(
        sum_counts_where(isnull("source")).alias("journeys"),
        sum_counts_where(isnull("target")).alias("successes"),
    )
    counts = Lookup(campaign_totals.where("successes > 0"), ["campaign_id"]).join(
        counts
    )
    # A state's total outgoing count equals its total incoming count.
    incoming = counts.where(isnotnull("target")).groupBy(
        "campaign_id", "target", "journeys", "successes"
    )
    states = Lookup(
        incoming.agg(F.sum("count").alias("visits")), ["campaign_id", "target"]
    )
    transitions = states.join(
        counts.select(*_TRANSITION_KEYS, "count"), target="source"
    )
    transition_prob = col("count") / col("visits")
    chains = _sum_by_transition(
        _select_transitions(
            transitions.where(isnotnull("target")),
            "source",
            "target",
            chance=transition_prob,
        ),
        _select_transitions(
            transitions.where(isnull("target")),
            "source",
            "source",
            converts=transition_prob,
        ),
        _select_transitions(states.table, "target", "target"),
    )

    base_prob = col("successes") / col("journeys")
    lost_prob = least(
        col("visits") / col("journeys") / col("returns") * col("converts"), base_prob
    )
    return states.join(
        _solve(chains, max_matrix_states).where("source = target")
    ).select(
        "campaign_id",
        col("target").alias("placement_type"),
        base_prob.alias("base_probability"),
        (base_prob - lost_prob).alias("probability_without"),
        (lost_prob / base_prob).alias("removal_effect"),
    )


def _count_transitions(facts: DataFrame) -> DataFrame:
    """Count state transitions per campaign.

    A null ``source`` is the start state and a null ``target`` is a conversion. Drop-offs are the implicit remainder.
    """
    is_impression = col("is_conversion") == 0
    events = filter_known_users(facts, "impression", "conversion").select(
        *VIEWER_KEY,
        "event_time",
        "is_conversion",
        when(is_impression, col("placement_type")).alias("target"),
    )
    with_previous = with_running_aggregates(
        events,
        VIEWER_KEY,
        ["event_time", "is_conversion", "target"],
        inclusive=False,
        converted=(F.max, when(~is_impression, True)),
        previous=(F.max, struct("event_time", "target")),
    )
    transitions = with_previous.where(
        isnull("converted") & (is_impression | isnotnull("previous"))
    )
    return transitions.groupBy(
        "campaign_id", col("previous.target").alias("source"), "target"
    ).count()


def _select_transitions(
    df: DataFrame, source_col: str, target_col: str, **values: Column
) -> DataFrame:
    value_cols = (value.alias(name) for name, value in values.items())
    return df.select(
        "campaign_id",
        col(source_col).alias("source"),
        col(target_col).alias("target"),
        *value_cols,
    )


def _sum_by_transition(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum their value columns by transition, treating missing values as 0."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    ).fillna(0.0)
    return materialize(
        combined.groupBy(*_TRANSITION_KEYS).agg(
            *(
                F.sum(name).alias(name)
                for name in combined.columns[len(_TRANSITION_KEYS) :]
            )
        )
    )


def _solve(chains: DataFrame, max_states: int) -> DataFrame:
    eliminations = []
    for iteration in count():
        state_counts = chains.where("source = target").groupBy("campaign_id").count()
        oversized_campaigns = Lookup(
            state_counts.where(col("count") > max_states),
            ["campaign_id"],
            campaigns=F.count("*"),
        )
        if not oversized_campaigns.measures["campaigns"]:
            break
        chains, elimination = _eliminate_pivots(
            chains,
            _select_pivots(oversized_campaigns.join(chains, "left_semi"), iteration),
        )
        eliminations.append(elimination)
    return reduce(_back_substitute, reversed(eliminations), _solve_by_matrix(chains))


def _solve_by_matrix(chains: DataFrame) -> DataFrame:
    def solve(chain: pd.DataFrame) -> pd.DataFrame:
        states = pd.Index(chain["source"].unique())
        sources = states.get_indexer(chain["source"])
        targets = states.get_indexer(chain["target"])
        system_matrix = np.eye(len(states))
        system_matrix[sources, targets] -= chain.pop("chance")
        expected_visits = np.linalg.inv(system_matrix)
        conversion_probs = expected_visits @ np.bincount(sources, chain["converts"])
        return chain.assign(
            returns=expected_visits[targets, sources],
            converts=conversion_probs[sources] * (sources == targets),
        )

    return chains.groupBy("campaign_id").applyInPandas(solve, _SOLUTION_SCHEMA)


def _select_pivots(chains: DataFrame, iteration: int) -> Lookup:
    """Select an independent set of states with locally minimal degree, to limit fill-in during elimination."""
    by_state = chains.withColumn("state", explode(array("source", "target"))).groupBy(
        "campaign_id", "state"
    )
    rank = struct(
        F.count("*").alias("steps"),
        xxhash64(lit(iteration), "state").alias("draw"),
        "state",
    )
    ranks = Lookup(by_state.agg(rank.alias("rank")), ["campaign_id", "state"])
    ranked_edges = ranks.join(
        ranks.join(chains.where("source != target"), state="source", rank="other"),
        state="target",
    )
    excluded_states = ranked_edges.select(
        "campaign_id", greatest("rank", "other")["state"].alias("source")
    ).distinct()
    selected_states = chains.where("source = target").join(
        excluded_states, ["campaign_id", "source"], "left_anti"
    )
    # Expected number of consecutive visits after entering a state.
    sojourn_time = 1 / (1 - col("chance"))
    pivots = selected_states.select(
        "campaign_id",
        col("source").alias("via"),
        sojourn_time.alias("stay"),
        col("converts").alias("ends"),
    )
    return Lookup(pivots, ["campaign_id", "via"])


def _eliminate_pivots(
    chains: DataFrame, pivots: Lookup
) -> tuple[DataFrame, _Elimination]:
    """Replace each path through a pivot with a direct transition, preserving probabilities among the other states."""
    edges = chains.where("source != target")
    incoming = pivots.join(
        edges.selectExpr("campaign_id", "source", "target AS via", "chance AS inward")
    )
    outgoing = pivots.join(edges.withColumnRenamed("source", "via")).selectExpr(
        "campaign_id", "via", "target", "stay * chance AS outward"
    )
    two_hop_paths = materialize(incoming.join(outgoing, ["campaign_id", "via"]))
    reduced_chains = _sum_by_transition(
        pivots.join(
            pivots.join(chains, "left_anti", via="target"), "left_anti", via="source"
        ).select(*chains.columns),
        _select_transitions(
            two_hop_paths, "source", "target", chance=expr("inward * outward")
        ),
        _select_transitions(
            incoming, "source", "source", converts=expr("inward * stay * ends")
        ),
    )
    return reduced_chains, _Elimination(pivots.table, outgoing, two_hop_paths)


def _back_substitute(solution: DataFrame, elimination: _Elimination) -> DataFrame:
    """Extend the reduced chain's solution to the eliminated pivots and their transitions."""
    solution = materialize(solution)
    two_hop_paths = Lookup(solution, _TRANSITION_KEYS).join(elimination.detours)
    outgoing = Lookup(
        solution.where("source = target"), ["campaign_id", "target"]
    ).join(elimination.exits)
    return _sum_by_transition(
        solution,
        _select_transitions(
            two_hop_paths, "source", "via", returns=expr("outward * returns")
        ),
        _select_transitions(
            two_hop_paths, "via", "target", returns=expr("returns * inward * stay")
        ),
        _select_transitions(
            two_hop_paths,
            "via",
            "via",
            returns=expr("outward * returns * inward * stay"),
        ),
        _select_transitions(
            outgoing, "via", "via", converts=expr("outward * converts")
        ),
        _select_transitions(
            elimination.pivots,
            "via",
            "via",
            returns=col("stay"),
            converts=expr("stay * ends"),
        ),
    )
