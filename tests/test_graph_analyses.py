"""Test the iterative graph analyses against pure Python reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from shoptrail.analytics import queries
from shoptrail.plans.silver import read_events
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def session_sequences(events, column: str) -> list[list[str]]:
    """Return each session's values of `column`, ordered by timestamp and then by value."""
    sessions = defaultdict(list)
    session_events = events.select(
        "session_id", "user_id", "timestamp", column
    ).dropna()
    for session_id, user_id, _, value in collect_sorted_rows(session_events):
        sessions[session_id, user_id].append(value)
    return list(sessions.values())


def test_discovery_rank_matches_twenty_pagerank_iterations(
    spark, test_data, awkward_dir
):
    for data_dir in (awkward_dir, str(test_data / "sf0.001")):
        views = read_events(spark, data_dir).filter("event_type = 'product_view'")
        view_sequences = session_sequences(views, "product_id")
        edges = [
            (src, dst)
            for products in view_sequences
            for src, dst in pairwise(products)
            if src != dst
        ]
        out_degree, in_degree = Counter(src for src, _ in edges), Counter(
            dst for _, dst in edges
        )
        products = sorted(
            {product for session in view_sequences for product in session}
        )
        scores = dict.fromkeys(products, 1 / len(products))
        for _ in range(20):
            dangling_mass = sum(
                scores[product] for product in products if not out_degree[product]
            )
            contributions = dict.fromkeys(products, dangling_mass / len(products))
            for src, dst in edges:
                contributions[dst] += scores[src] / out_degree[src]
            scores = {
                product: 0.15 / len(products) + 0.85 * contributions[product]
                for product in products
            }
        assert collect_sorted_rows(queries.product_discovery_rank(spark, data_dir)) == [
            (product, in_degree[product], pytest.approx(scores[product], rel=1e-12))
            for product in products
        ]


def test_purchase_probabilities_match_fixed_point_iteration(spark, awkward_dir):
    transitions = defaultdict(list)
    for event_types in session_sequences(read_events(spark, awkward_dir), "event_type"):
        for state, next_state in pairwise([*event_types, None]):
            if state == "purchase":
                break
            transitions[state].append(next_state)
    probabilities = defaultdict(float, purchase=1.0)
    for _ in range(500):
        for state, next_states in transitions.items():
            probabilities[state] = sum(
                probabilities[next_state] for next_state in next_states
            ) / len(next_states)
    assert collect_sorted_rows(queries.purchase_chance_by_step(spark, awkward_dir)) == [
        (
            state,
            len(next_states),
            next_states.count(None),
            pytest.approx(probabilities[state], abs=1e-12),
        )
        for state, next_states in sorted(transitions.items())
    ]


@pytest.mark.parametrize(
    "query", [queries.product_discovery_rank, queries.purchase_chance_by_step]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []
