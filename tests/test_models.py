"""Test model accuracy on a holdout period and behaviour on sparse or edge-case history."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest

from shoptrail.functions.events import PRODUCT_ACTIONS, is_event_type
from shoptrail.functions.times import utc_date
from shoptrail.models import queries
from shoptrail.models.clustering import COUNT_FEATURES, cluster_users
from shoptrail.models.forecasts import predict_churn, predict_spend
from shoptrail.models.recommendations import SHRINKAGE, recommend
from shoptrail.plans.silver import read_events
from shoptrail.sources.inputs import last_load_date
from tests.compare import collect_sorted_rows
from tests.samples import event, make_events_df
from tests.shuffles import hash_shuffles

CUTOFF = date(2025, 3, 1)


@pytest.fixture
def data_dir(test_data):
    return str(test_data / "sf0.01")


def test_churn_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    users = queries.churn_prediction(spark, data_dir).toPandas()
    probabilities = users.churn_probability.to_numpy()
    auc = (
        probabilities[users.churned, None] > probabilities[None, ~users.churned]
    ).mean()
    assert auc >= 0.75
    assert probabilities.mean() == pytest.approx(users.churned.mean(), abs=0.1)


def test_spend_model_identifies_top_spenders(spark, data_dir):
    users = queries.lifetime_value_prediction(spark, data_dir).toPandas()
    total_spend = float(users.actual_spend.sum())
    assert (
        users.nlargest(len(users) // 5, "predicted_spend").actual_spend.sum()
        >= 0.45 * total_spend
    )
    assert total_spend / 2 <= users.predicted_spend.sum() <= total_spend * 2


@pytest.mark.parametrize("predict", [predict_churn, predict_spend])
def test_events_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, data_dir, predict
):
    def collect_predictions(events):
        return {row[0]: row[-1] for row in collect_sorted_rows(predict(events, CUTOFF))}

    events = read_events(spark, data_dir)
    history_only_predictions = collect_predictions(
        events.where(utc_date("timestamp") < CUTOFF)
    )
    assert collect_predictions(events) == pytest.approx(history_only_predictions)


def test_churn_model_learns_from_twenty_users(spark):
    """The most recently active users churn here, so a fixed recency heuristic would fail."""
    rows = [event(f"leaves {n}", "login", "2025-01-29") for n in range(10)]
    for day in ("2025-01-02", "2025-02-01"):
        rows += [event(f"stays {n}", "login", day) for n in range(10)]
    rows += [
        event("recent", "login", "2025-02-28"),
        event("long ago", "login", "2025-02-01"),
    ]
    probabilities = {
        row[0]: row[-1]
        for row in collect_sorted_rows(
            predict_churn(make_events_df(spark, rows), CUTOFF)
        )
    }
    assert probabilities["recent"] > 0.9 and probabilities["long ago"] < 0.1


def test_short_history_scores_all_users_active_before_cutoff(spark):
    purchase_fields = {"product_id": "p", "amount": "4"}
    events = make_events_df(
        spark,
        [
            event(
                "back at once",
                "purchase",
                "2025-02-28 23:59:59.999999",
                **purchase_fields,
            ),
            event("back at once", "purchase", "2025-03-01", **purchase_fields),
            event("back just in time", "login", "2025-02-20"),
            event(
                "back just in time",
                "purchase",
                "2025-03-30 23:59:59",
                **purchase_fields,
            ),
            event(
                "back too late", "purchase", "2025-02-20", product_id="p", amount="-4"
            ),
            event("back too late", "purchase", "2025-03-31", **purchase_fields),
            event("new", "login", "2025-03-01"),
            event("untimed", "login", None),
        ],
    )
    churn = collect_sorted_rows(predict_churn(events, CUTOFF))
    spend = collect_sorted_rows(predict_spend(events, CUTOFF))
    assert [row[1] for row in churn] == [False, False, True]
    assert [row[1:3] for row in spend] == [(4, 4), (0, 4), (0, 0)]
    assert all(0 < row[-1] < 1 for row in churn)
    assert all(0 <= row[-1] < math.inf for row in spend)


def test_clusters_are_compact_and_converged(spark, data_dir):
    users = queries.user_clustering(spark, data_dir).toPandas()
    features = np.log1p(users[list(COUNT_FEATURES)])
    centroids = features.groupby(users.cluster_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    total_sum_of_squares = ((features - features.mean()) ** 2).to_numpy().sum()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users.cluster_id).mean() >= 0.95
    assert (
        squared_distances[users.index, users.cluster_id].sum()
        <= 0.35 * total_sum_of_squares
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    rows = [event("ann"), event("bob", event_time=None), event("cy", "login")]
    ann, bob, cy = collect_sorted_rows(cluster_users(make_events_df(spark, rows)))
    assert ann[1:] == bob[1:]
    assert cy[1:5] == (0, 0, 0, 0)
    assert cy[5] != ann[5]


def rank_by_popularity(history: dict[str, Counter]) -> list[str]:
    user_counts = Counter(
        product for user_history in history.values() for product in user_history
    )
    return sorted(user_counts, key=lambda product: (-user_counts[product], product))


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    cutoff = last_load_date(spark, data_dir) - timedelta(days=30)
    interactions = read_events(spark, data_dir).where(is_event_type(*PRODUCT_ACTIONS))
    history = defaultdict(Counter)
    holdout = defaultdict(Counter)
    recommendations = defaultdict(set)
    for user, product, timestamp in collect_sorted_rows(
        interactions.select("user_id", "product_id", "timestamp")
    ):
        if timestamp:
            (history if timestamp.date() < cutoff else holdout)[user][product] += 1
    for user, _, product in collect_sorted_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        recommendations[user].add(product)
    assert recommendations.keys() == history.keys()
    assert all(
        len(recommendations[user] - user_history.keys()) == 10
        for user, user_history in history.items()
    )
    popular = rank_by_popularity(history)
    baseline = {
        user: [p for p in popular if p not in user_history][:10]
        for user, user_history in history.items()
    }

    def count_hits(products_by_user) -> int:
        return sum(
            any(product in holdout[user] for product in products_by_user[user])
            for user in history
        )

    assert count_hits(recommendations) > 1.2 * count_hits(baseline)


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(3)
    catalogue = [f"p{n:02}" for n in range(25)]
    sessions = {
        f"u{n}": rng.choices(catalogue, k=rng.randrange(1, 12)) for n in range(30)
    }
    sessions |= {"crawler": catalogue[2:] * 8, "loner": ["unlinked"]}
    start = datetime(2025, 1, 1)
    rows = [
        event(
            user, "product_view", str(start + timedelta(minutes=n)), product_id=product
        )
        for user, products in sessions.items()
        for n, product in enumerate(products)
    ]
    rows.append(event("loner", "product_view", str(CUTOFF), product_id="p00"))
    edge_weights = defaultdict(Counter)
    for products in sessions.values():
        for a, b in {*pairwise(products), *pairwise(reversed(products))}:
            edge_weights[a][b] += a != b
    history = {user: Counter(products) for user, products in sessions.items()}
    popular = rank_by_popularity(history)
    expected = []
    for user, user_history in sorted(history.items()):
        scores = {
            b: max(
                n * (edge_weights[a][b] / (edge_weights[a].total() + SHRINKAGE))
                for a, n in user_history.items()
            )
            or -popularity_rank
            for popularity_rank, b in enumerate(popular, start=1)
            if b not in user_history
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :4
        ]
        expected += [
            (user, rank, product) for rank, product in enumerate(top_products, start=1)
        ]
    events = make_events_df(spark, rows)
    assert (
        collect_sorted_rows(recommend(events, CUTOFF, length=4, first_pass_links=2))
        == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.churn_prediction,
        queries.lifetime_value_prediction,
        queries.user_clustering,
        queries.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []


def test_candidates_are_merged_and_ranked_after_one_shuffle_by_user(spark):
    rows = [event(user, "product_view", product_id=user.upper()) for user in ("a", "b")]
    recommendations = recommend(make_events_df(spark, rows), CUTOFF)
    shuffle_keys = [keys for keys, _ in hash_shuffles(recommendations)]
    assert shuffle_keys[0] == "user_id" and "user_id, product_id" not in shuffle_keys
    assert collect_sorted_rows(recommendations) == [("a", 1, "B"), ("b", 1, "A")]
