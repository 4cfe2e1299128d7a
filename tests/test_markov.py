"""Test removal effects against a reference Markov chain built from full journeys and solved per removed placement type."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from adtally.analytics.markov import compute_removal_effects
from adtally.plans import audiences
from tests.support import make_fact_row, facts, run_sql, collect_sorted_tuples

START, SUCCESS, FAILURE = range(3)


def count_transitions(rows):
    events = defaultdict(list)
    for row in rows:
        if row["user_id"] and row["event_type"] in ("impression", "conversion"):
            state = SUCCESS if row["is_conversion"] else row["placement_type"]
            events[row["campaign_id"], row["user_id"]].append(
                (row["event_time"], row["is_conversion"], state)
            )
    transitions = defaultdict(Counter)
    for (campaign, _), timeline in events.items():
        states = [state for *_, state in sorted(timeline)] + [FAILURE]
        journey = states[: states.index(SUCCESS) + 1] if SUCCESS in states else states
        if len(journey) > 1:
            transitions[campaign].update(pairwise([START, *journey]))
    return transitions


def compute_conversion_probability(transitions, removed_state=None):
    state_index = {
        state: i
        for i, state in enumerate(
            {source for source, _ in transitions} - {removed_state}
        )
    }
    coefficients = np.zeros((len(state_index), len(state_index)))
    for (source, target), count in transitions.items():
        if source in state_index:
            coefficients[state_index[source], state_index[source]] += count
        if source in state_index and target in state_index:
            coefficients[state_index[source], state_index[target]] -= count
    return np.linalg.solve(
        coefficients, [transitions[state, SUCCESS] for state in state_index]
    )[state_index[START]]


def assert_equals_brute_force(result_df, rows):
    expected = {}
    for campaign, transitions in count_transitions(rows).items():
        if baseline_prob := compute_conversion_probability(transitions):
            for placement in {source for source, _ in transitions} - {START}:
                prob_after_removal = compute_conversion_probability(
                    transitions, placement
                )
                expected[campaign, placement] = pytest.approx(
                    (
                        baseline_prob,
                        prob_after_removal,
                        1 - prob_after_removal / baseline_prob,
                    ),
                    abs=1e-8,
                )
    assert expected
    assert {row[:2]: row[2:] for row in collect_sorted_tuples(result_df)} == expected


def test_removal_effects_match_brute_force(spark, any_tables):
    rows = run_sql("SELECT * FROM ad_events", any_tables).to_pylist()
    assert_equals_brute_force(audiences.markov_attribution(spark, any_tables), rows)


def make_journey_rows(journeys):
    return [
        make_fact_row(
            "conversion" if step == "!" else "impression",
            second,
            campaign_id=campaign,
            user_id=str(user),
            placement_type=step,
        )
        for campaign, paths in journeys.items()
        for user, path in enumerate(paths)
        for second, step in enumerate(path)
    ]


def test_state_elimination_preserves_removal_effects(spark):
    rows = make_journey_rows(
        {
            "large": ["abbc!", "acae", "bdb!", "cdeec", "!a", "d", "f!", "ea!"],
            "small": ["aa!", "a"],
        }
    )
    assert_equals_brute_force(
        compute_removal_effects(facts(spark, rows), max_matrix_states=3), rows
    )


def test_removal_effects_handle_large_state_space_and_long_journeys(spark):
    placements = [f"s{i}" for i in range(2100)]
    rows = make_journey_rows(
        {"c": [[*placements, "!"], placements[:700] * 2, [*["s9"] * 1000, "!"]]}
    )
    result = {
        row[1]: row[2:4]
        for row in collect_sorted_tuples(compute_removal_effects(facts(spark, rows)))
    }
    transitions = count_transitions(rows)["c"]
    assert result.keys() == set(placements)
    for placement in ("s0", "s9", "s10", "s350", "s699", "s700", "s2099"):
        assert result[placement] == pytest.approx(
            (2 / 3, compute_conversion_probability(transitions, placement)), abs=1e-8
        )
