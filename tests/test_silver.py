from datetime import date
from pathlib import Path

import pytest

from shoptrail.operators.skew import TASK_ROWS_SETTING
from shoptrail.plans import queries, silver
from shoptrail.plans.bronze import event_layer, import_rows
from shoptrail.plans.gate import QualityGate
from shoptrail.quality.configured import (
    RULES_PER_PASS,
    rule_violations,
    with_failed_rules,
)
from shoptrail.sources.schemas import INPUT_SCHEMAS
from tests.compare import assert_results_equal, data_files, collect_sorted_rows
from tests.samples import event, make_df, write_data_dir
from tests.shuffles import hash_shuffles
from tests.stops import SimulatedCrash, stop_before_rename


def event_loaded_on(day: int, user_id: str | None) -> dict:
    return event(user_id, loaded=f"2025-01-{day:02} 12:00:00")


@pytest.fixture
def paths(spark, tmp_path):
    """Return the bronze and silver paths. Bronze has three dates; the second has no valid rows."""
    rows = [
        event_loaded_on(1, "ann"),
        event_loaded_on(1, "ann"),
        event_loaded_on(2, None),
        event_loaded_on(3, "bob"),
    ]
    import_rows(make_df(spark, rows), str(tmp_path / "bronze"))
    return str(tmp_path / "bronze"), str(tmp_path / "silver")


def test_rebuild_overwrites_silver_and_returns_row_counts(spark, paths):
    source, target = paths
    silver_table = import_rows(make_df(spark, [event_loaded_on(9, "stale")]), target)
    assert silver.rebuild_silver(spark, [source], target) == (4, 3)
    assert silver_table.dates() == [date(2025, 1, 1), date(2025, 1, 3)]
    assert silver.rebuild_silver(spark, [target], target) == (3, 3)
    assert_results_equal(
        silver_table.read(), silver.filter_valid_rows(event_layer(spark, source).read())
    )


def test_rebuild_rejects_source_with_missing_columns(spark, tmp_path):
    source = str(tmp_path / "other")
    make_df(spark, [event()]).withColumnRenamed("user_id", "UserID").write.parquet(
        source
    )
    with pytest.raises(ValueError, match="lacks the columns user_id"):
        silver.rebuild_silver(spark, [source], str(tmp_path / "silver"))


def test_incremental_update_loads_each_date_once_after_crash(spark, paths):
    source, target = paths
    assert (
        len(silver.update_silver(spark, source, target, before=date(2025, 1, 3))) == 2
    )
    initial_files = data_files(target)
    import_rows(make_df(spark, [event_loaded_on(4, "cy")]), source, "next load")
    with pytest.raises(SimulatedCrash), stop_before_rename(
        lambda path: path.endswith("2025-01-04")
    ):
        silver.update_silver(spark, source, target)
    assert silver.update_silver(spark, source, target) == []
    runs_df = silver.silver_with_runs(spark, target).read().select("user_id", "run_no")
    assert collect_sorted_rows(runs_df) == [
        ("ann", 1),
        ("ann", 1),
        ("bob", 2),
        ("cy", 2),
    ]
    assert initial_files <= data_files(target)


def test_extract_reads_only_partitions_in_date_range(spark, paths):
    source, target = paths
    silver.rebuild_silver(spark, [source], target)
    extract_df = silver.extract_dates(spark, target, date(2025, 1, 2), date(2025, 1, 3))
    assert {Path(uri).parent.name for uri in extract_df.inputFiles()} == {
        "ingestion_date=2025-01-03"
    }


@pytest.mark.parametrize("runs", [[2], [2] * 7, [1] + [2] * 7], ids=len)
def test_empty_run_increments_run_number(spark, tmp_path, runs):
    rows = [event_loaded_on(day, "ann") for day in range(1, len(runs) + 1)]
    silver_df = queries.silver_incremental(
        spark, write_data_dir(tmp_path, bronze_events=rows)
    )
    assert [
        run_no
        for _, run_no in collect_sorted_rows(
            silver_df.select("ingestion_date", "run_no")
        )
    ] == runs


def make_length_rules(spark, num_rules: int):
    rules = [
        (n, f"rule {n}", "user_id", "max_length", None, None, n % 5)
        for n in range(num_rules)
    ]
    return make_df(spark, rules[::-1], INPUT_SCHEMAS["validation_rules"])


def test_validation_handles_large_rule_sets(spark):
    events_df = make_df(spark, [event("a"), event("ann"), event(None)])
    violations_df = rule_violations(events_df, make_length_rules(spark, 2500))
    assert collect_sorted_rows(violations_df) == [
        (n, f"rule {n}", 3, [2, 1, 1, 0, 0][n % 5]) for n in range(2500)
    ]
    num_rules = RULES_PER_PASS + 20
    flagged_df = with_failed_rules(
        events_df, make_length_rules(spark, num_rules)
    ).select("user_id", "failed_rules")
    assert collect_sorted_rows(flagged_df)[:2] == [
        (None, None),
        ("a", ",".join(map(str, range(0, num_rules, 5)))),
    ]


def test_quality_gate_revalidates_all_rows_when_config_changes(spark, paths, tmp_path):
    source, target = paths
    gate = QualityGate(spark, target, str(tmp_path / "quarantine"))
    thresholds_df = make_df(
        spark,
        [(7, "user_id", None, 50, "critical")],
        INPUT_SCHEMAS["quality_thresholds"],
    )
    rules_df = make_df(
        spark,
        [(3, "", "user_id", "one_of", None, ["ann"])],
        INPUT_SCHEMAS["validation_rules"],
    )
    gate.run(source, rules_df, thresholds_df)
    assert [(row[0], *row[-3:]) for row in collect_sorted_rows(gate.read())] == [
        (None, "held", None, "7"),
        ("ann", "published", None, None),
        ("ann", "published", None, None),
        ("bob", "rejected", "3", None),
    ]
    gate.run(source, rules_df.limit(0), thresholds_df.limit(0))
    assert (gate.silver.read().count(), gate.quarantine.read().count()) == (4, 0)


def test_deduplication_scales_shuffle_partitions_with_event_count(spark, configure):
    configure(TASK_ROWS_SETTING, "10")
    for num_events in (60, 120):
        rows = [event_loaded_on(2 - n % 2, f"u{n // 2}") for n in range(num_events)]
        deduped_df = silver.deduplicate_events(make_df(spark, rows))
        assert [num_partitions for _, num_partitions in hash_shuffles(deduped_df)] == [
            num_events // 10
        ]
        assert [row[-2:] for row in collect_sorted_rows(deduped_df)] == [
            (date(2025, 1, 1), 2)
        ] * (num_events // 2)
