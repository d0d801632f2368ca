import pytest

from shoptrail.operators.skew import HOT_ROWS_SETTING
from shoptrail.plans import gold
from shoptrail.quality.lineage import fact_origins
from tests.compare import collect_sorted_rows
from tests.samples import event, make_events_df, make_df
from tests.shuffles import hash_shuffles


def test_fact_origins_uses_single_hash_shuffle(spark):
    facts = gold.facts(make_events_df(spark, [event()]))
    assert len(hash_shuffles(fact_origins(facts, make_df(spark, [event()])))) == 1


@pytest.mark.parametrize("hot_rows", ["0", "1000"])
def test_duplicates_match_in_order_when_fact_and_silver_counts_differ(
    spark, configure, hot_rows
):
    configure(HOT_ROWS_SETTING, hot_rows)
    ann = event("ann", event_time=None, session_id=None)
    bob = event("bob")
    facts = gold.facts(make_events_df(spark, [ann] * 4 + [bob, event("cy")]))
    silver = make_df(
        spark, [row | {"source_file": name} for row in (ann, bob) for name in "ba"]
    )
    origins = fact_origins(facts, silver).select("event_id", "source_file")
    assert collect_sorted_rows(origins) == [
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, None),
        (5, "a"),
        (6, None),
    ]
