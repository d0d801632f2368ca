"""Test the reports against hand-calculated results for a small, synthetic two-day dataset."""

from datetime import date, datetime

import pytest

from shoptrail.analytics import queries
from tests.compare import collect_sorted_rows
from tests.samples import event, write_data_dir

FRIDAY = date(2025, 1, 10)
SATURDAY = date(2025, 1, 11)
VIEW = "product_view"
CART = "add_to_cart"
BUY = "purchase"

# Fields: user, day, hour, event type, product and amount. Fact IDs are assigned in list order.
WEEKEND_EVENTS = [
    ("ann", FRIDAY, 1, VIEW, "hat", None),
    ("ann", FRIDAY, 2, CART, "hat", None),
    ("ann", FRIDAY, 3, BUY, "hat", "10"),
    ("bob", FRIDAY, 4, BUY, "cup", "5"),
    ("bob", FRIDAY, 5, VIEW, "cup", None),
    ("bob", FRIDAY, 6, CART, "cup", None),
    ("ann", SATURDAY, 1, VIEW, "hat", None),
    ("ann", SATURDAY, 2, BUY, "hat", "20"),
    ("ann", SATURDAY, 3, BUY, "hat", "-4"),
    ("cy", SATURDAY, 4, CART, "hat", None),
    ("cy", SATURDAY, 5, VIEW, "hat", None),
    ("dee", SATURDAY, 6, VIEW, "cup", None),
]
INVALID_EVENTS = [
    (None, FRIDAY, 1, VIEW, "hat", None),
    ("dee", FRIDAY, 1, BUY, "cup", None),
]

EXPECTED = {
    queries.top_products: [("cup", 2, 40.0, 1, 1), ("hat", 3, 60.0, 2, 3)],
    queries.conversion_funnel: [(4, 3, 2, 75.0, 66.67, 50.0)],
    queries.daily_active_users: [
        (FRIDAY, 6, "Weekday", 2, 6, 3.0),
        (SATURDAY, 7, "Weekend", 3, 6, 2.0),
    ],
    queries.user_segments: [
        ("Low Activity (1-5 events)", 3, 75.0, 2.0, 0.33, 1.67),
        ("Medium Activity (6-20 events)", 1, 25.0, 6.0, 3.0, 26.0),
    ],
    # Refunds are not orders. Average order value is the mean of the per-buyer means, 15 and 5.
    queries.purchase_metrics: [(2, 1, 50.0, 35, 17.5, 10.0, 1.5)],
    queries.user_journey: sorted(
        (
            user,
            fact_id,
            event_type,
            product,
            amount and int(amount),
            datetime(2025, 1, day.day, hour),
        )
        for fact_id, (user, day, hour, event_type, product, amount) in enumerate(
            WEEKEND_EVENTS[:9], start=1
        )
    ),
    queries.weekday_vs_weekend: [
        ("Weekday", 2, 6, 3.0, 2, 2, 2, 15, 7.5),
        ("Weekend", 3, 6, 2.0, 3, 1, 2, 16, 5.33),
    ],
    # Half of the buyers rank below ann on every RFM metric, so each score is 1 + floor(5 / 2) = 3.
    queries.rfm_segments: [
        ("ann", 0, 2, 30, 3, 3, 3, "333"),
        ("bob", 1, 1, 5, 1, 1, 1, "111"),
    ],
    # Out-of-order steps are excluded: cy's add-to-cart before a view, bob's purchase before an add-to-cart.
    queries.funnel_ordered: [
        (1, VIEW, 4, None, None),
        (2, CART, 2, 50.0, 3600.0),
        (3, BUY, 1, 50.0, 3600.0),
    ],
    queries.cart_abandonment: [("cup", 1, 1, 0, 100.0), ("hat", 2, 1, 0, 50.0)],
}


@pytest.fixture(scope="module")
def weekend_dir(tmp_path_factory):
    rows = [
        event(
            user,
            event_type,
            f"{day} {hour:02}:00:00",
            product_id=product,
            amount=amount,
        )
        for user, day, hour, event_type, product, amount in WEEKEND_EVENTS
        + INVALID_EVENTS
    ]
    return write_data_dir(tmp_path_factory.mktemp("weekend"), bronze_events=rows)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, weekend_dir, query):
    assert collect_sorted_rows(query(spark, weekend_dir)) == EXPECTED[query]
