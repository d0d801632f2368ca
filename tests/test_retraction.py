from shoptrail.operators import joins, skew
from shoptrail.plans import gold
from shoptrail.plans.bronze import import_rows
from shoptrail.plans.retraction import retract_loads
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.samples import event, make_events_df, make_df


def test_retraction_too_large_to_broadcast_shuffles_few_unaffected_facts(
    spark, tmp_path, configure, monkeypatch
):
    valid_rows = [
        event(f"u{n}", f"t{n}", f"{1900 + n}-01-10", product_id=f"p{n}")
        for n in range(200)
    ]
    valid_rows.append(event("u2", "t2", None, session_id=None))
    faulty_rows = [
        valid_rows[0],
        valid_rows[-1],
        event("u1", "t1", "2025-01-11"),
        event("gone", "t1"),
    ]
    faulty_rows = [row | {"source_file": "faulty.csv"} for row in faulty_rows]
    silver = import_rows(
        make_df(spark, valid_rows + faulty_rows), str(tmp_path / "silver")
    )
    gold.rebuild_gold(spark, str(silver.root), str(tmp_path))
    shuffled_fact_counts = []
    original_salted_join = skew.salted_join

    def salted_join_spy(left, *args):
        if "event_id" in left.columns:
            shuffled_fact_counts.append(left.count())
        return original_salted_join(left, *args)

    for module in (joins, skew):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    configure(skew.BROADCAST_SETTING, "-1")
    report = retract_loads(make_df(spark, faulty_rows), str(silver.root), str(tmp_path))
    assert max(shuffled_fact_counts) < 20
    assert ("users", 201, 1, 2, 1, 200) in collect_sorted_rows(report)
    tables = gold.StarSchema(spark, str(tmp_path)).read()
    remaining_events = make_events_df(spark, valid_rows)
    facts = tables["events"].drop("event_id")
    assert_results_equal(facts, remaining_events.select(*facts.columns))
    for name, build_dimension in gold.DIMENSIONS.items():
        assert_results_equal(tables[name], build_dimension(remaining_events))
