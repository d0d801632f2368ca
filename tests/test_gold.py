from datetime import date

import duckdb
import pytest
from pyspark.sql.functions import (
    col,
    spark_partition_id,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
)

from shoptrail.analytics import queries as analytics
from shoptrail.analytics.reports import user_segments
from shoptrail.cli.commands import ANALYSES
from shoptrail.functions.parsing import parse_amount, parse_time
from shoptrail.operators.skew import TASK_ROWS_SETTING
from shoptrail.plans import gold, queries
from shoptrail.plans.bronze import import_rows
from shoptrail.plans.incremental import update_star
from shoptrail.plans.reporting import (
    REPORTS,
    Report,
    ReportsFailedError,
    publish_reports,
)
from shoptrail.plans.restatement import DailyTotals
from shoptrail.plans.retraction import retract_loads
from shoptrail.plans.silver import read_events, filter_valid_rows
from shoptrail.plans.warehouse import WAREHOUSE_NAMES, export_release
from shoptrail.quality.lineage import fact_origins
from shoptrail.quality.star import StarIntegrityError, _key_bitmap_position, verify_star
from shoptrail.sources.inputs import read_input
from tests.compare import (
    assert_matches_sql,
    assert_results_equal,
    data_files,
    collect_sorted_rows,
)
from tests.samples import event, make_events_df, make_df
from tests.stops import SimulatedCrash, stop_before_rename


@pytest.fixture(scope="module")
def gold_path(spark, awkward_dir, tmp_path_factory):
    """Build a star schema over a stale build from different events and return its path."""
    path = str(tmp_path_factory.mktemp("gold"))
    gold.build_star(make_events_df(spark, [event("stale")]), path)
    gold.build_star(read_events(spark, awkward_dir).repartition(7), path)
    return path


@pytest.fixture
def star(spark, gold_path):
    return gold.StarSchema(spark, gold_path)


def test_rebuild_writes_each_table_as_plain_parquet(
    spark, star, gold_path, awkward_dir
):
    for name in star.tables:
        stored_df = spark.read.parquet(f"{gold_path}/{name}")
        assert_matches_sql(stored_df, getattr(queries, f"gold_{name}"), awkward_dir)


def test_fact_sort_respects_task_row_limit(spark, configure):
    configure(TASK_ROWS_SETTING, "100")
    timestamps = spark.range(2000).select(
        timestamp_seconds(1999 - col("id")).alias("timestamp")
    )
    facts = gold.facts(
        timestamps.crossJoin(make_events_df(spark, [event()]).drop("timestamp")), 0
    )
    assert (
        max(size for _, size in facts.groupBy(spark_partition_id()).count().collect())
        <= 100
    )
    ids_and_seconds = facts.select("event_id", unix_seconds("timestamp"))
    assert collect_sorted_rows(ids_and_seconds) == [(n, n) for n in range(2000)]


def test_users_from_sessions_match_users_from_events(spark, awkward_dir):
    sessionless_events = make_events_df(
        spark, [event("lone", session_id=None, event_time=None)]
    )
    events = read_events(spark, awkward_dir).unionByName(sessionless_events)
    assert_results_equal(
        gold.users_from_sessions(gold.sessions(events)), gold.users(events)
    )


def test_verify_star_reports_all_integrity_violations(star):
    tables = star.read()
    tables["events"] = tables["events"].replace(5, 6, "event_id")
    tables["sessions"] = tables["sessions"].dropna(subset="session_id")
    tables["time"] = tables["time"].dropna()
    with pytest.raises(
        StarIntegrityError, match=r"ids do not run.*sessions lacks.*time lacks 1 "
    ):
        verify_star(tables)


def test_time_key_bitmaps_detect_individual_missing_keys(spark):
    timestamps = spark.range(-320, 320).select(
        timestamp_seconds("id").alias("timestamp")
    )
    assert (
        timestamps.selectExpr(_key_bitmap_position("time")[0]).distinct().count() == 10
    )
    micros = [None, -1_000_000, -1, 0, 1, 1_000_000, 1_000_001, 63_000_000, 64_000_000]
    facts = make_df(spark, enumerate(micros, start=1), "event_id long, micros long")
    facts = facts.withColumn("timestamp", timestamp_micros("micros"))
    assert verify_star({"events": facts, "time": facts})["time"] == 9
    for retained_id in (1, 4, 8):
        with pytest.raises(StarIntegrityError, match="^time lacks 8 keys$"):
            verify_star(
                {"events": facts, "time": facts.filter(col("event_id") == retained_id)}
            )


def test_reports_from_stored_gold_match_reports_from_bronze(
    spark, gold_path, tmp_path, awkward_dir
):
    for name, df in publish_reports(spark, gold_path, str(tmp_path)).items():
        assert_matches_sql(df, getattr(analytics, name), awkward_dir)
    joined_df = spark.sql("SELECT * FROM events JOIN time_dim USING (timestamp)")
    assert joined_df.count() == spark.table("events").dropna(subset="timestamp").count()


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_require_only_fact_table(star, name):
    assert collect_sorted_rows(ANALYSES[name](star.tables["events"].read()))


def test_report_failure_is_raised_after_other_reports_are_published(
    spark, gold_path, tmp_path
):
    reports = {
        "broken": Report(lambda events: events.select("no_such_column"), "1"),
        "top_products": REPORTS["top_products"],
    }
    with pytest.raises(ReportsFailedError, match="broken: .*no_such_column"):
        publish_reports(spark, gold_path, str(tmp_path), reports)
    assert spark.read.parquet(str(tmp_path / "top_products")).count() == 10


def test_users_without_events_are_segmented_as_never_active(spark):
    users = make_df(spark, [("ann",), ("idle",)], "user_id string")
    assert collect_sorted_rows(
        user_segments(make_events_df(spark, [event("ann")]), users)
    ) == [
        ("Low Activity (1-5 events)", 1, 50.0, 1.0, 0.0, 0.0),
        ("Never Active", 1, 50.0, 0.0, 0.0, 0.0),
    ]


def test_incremental_batches_match_rebuild_after_crash_and_replay(
    spark, star, awkward_dir, tmp_path
):
    events = read_events(spark, awkward_dir)
    is_old = col("ingestion_date") < date(2025, 1, 5)
    incremental_star = gold.StarSchema(spark, str(tmp_path))
    update_star(incremental_star, events.filter(is_old), "old")
    initial_fact_files = data_files(tmp_path / "events")
    with pytest.raises(SimulatedCrash), stop_before_rename(
        lambda path: path.endswith("/users")
    ):
        update_star(incremental_star, events.filter(~is_old), "new")
    update_star(incremental_star, events.filter(~is_old), "new")
    update_star(incremental_star, events.filter(is_old), "old")
    verify_star(incremental_star.read())
    for name, df in incremental_star.read().items():
        assert_results_equal(
            df.drop("event_id"), star.tables[name].read().drop("event_id")
        )
    assert initial_fact_files <= data_files(tmp_path / "events")

    facts = incremental_star.tables["events"].read()
    origins = fact_origins(
        facts, filter_valid_rows(read_input(spark, awkward_dir, "bronze_events"))
    )
    parsed_columns = [
        parse_amount("raw_amount").alias("amount"),
        parse_time("raw_time").alias("timestamp"),
    ]
    reparsed_df = origins.select("event_id", *parsed_columns)
    assert_results_equal(reparsed_df, facts.select(*reparsed_df.columns))
    assert_results_equal(
        facts.join(origins, "event_id").select(*events.columns), events
    )


def test_retraction_recovers_from_crashes_and_is_idempotent(spark, tmp_path):
    purchase_fields = {"event_type": "purchase", "product_id": "p", "amount": "1"}
    valid_rows = [event("ann"), event("ann"), event("cy", loaded="2025-01-09 00:00:00")]
    duplicate_rows = [event("ann", source_file="again.csv")]
    faulty_rows = [
        event(
            "bob",
            event_time="2025-01-11",
            loaded="2025-01-11 12:00:00",
            **purchase_fields,
        )
    ]
    silver = import_rows(
        make_df(spark, valid_rows + duplicate_rows + faulty_rows),
        str(tmp_path / "silver"),
    )
    paths = (str(silver.root), str(tmp_path))
    star = gold.StarSchema(spark, str(tmp_path))
    gold.rebuild_gold(spark, *paths)
    facts_before = collect_sorted_rows(star.read()["events"])
    unaffected_files = data_files(silver.folder(date(2025, 1, 9)))
    loads = make_df(spark, duplicate_rows + faulty_rows)
    for crash_point in ("/events", "_silver.outgoing"):
        with pytest.raises(SimulatedCrash), stop_before_rename(
            lambda path, suffix=crash_point: path.endswith(suffix)
        ):
            retract_loads(loads, *paths)
    retract_loads(loads, *paths)
    assert {row[2:5] for row in collect_sorted_rows(retract_loads(loads, *paths))} == {
        (0, 0, 0)
    }
    assert_results_equal(silver.read(), make_df(spark, valid_rows))
    assert (
        unaffected_files <= data_files(silver.root)
        and date(2025, 1, 11) in silver.dates()
    )
    facts_after = collect_sorted_rows(star.read()["events"])
    assert len(facts_after) == 3 and set(facts_after) < set(facts_before)
    for name, build_dimension in gold.DIMENSIONS.items():
        assert_results_equal(
            star.tables[name].read(), build_dimension(make_events_df(spark, valid_rows))
        )


@pytest.mark.parametrize(
    "stop_in", ["restatements/_staged", "totals.outgoing/event_date"]
)
def test_restatement_overwrites_only_affected_partitions(spark, tmp_path, stop_in):
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    purchase = event("ann", "purchase", str(first_day), product_id="p", amount="2.50")
    late_events = make_events_df(
        spark, [purchase, event("bob", "login", str(first_day))]
    )
    totals = DailyTotals(spark, str(tmp_path))
    totals.apply(
        make_events_df(spark, [purchase, event("ann", "login", str(second_day))]), "old"
    )
    unaffected_files = data_files(totals.totals.folder(second_day))
    with pytest.raises(SimulatedCrash), stop_before_rename(
        lambda path: stop_in in path
    ):
        totals.apply(late_events, "late")
    for _ in range(2):
        assert collect_sorted_rows(totals.apply(late_events, "late")) == [
            (first_day, 1, 3, 1, 2, 2.5, 5)
        ]
    assert collect_sorted_rows(totals.totals.read()) == [
        (first_day, 3, 2, 5),
        (second_day, 1, 1, 0),
    ]
    assert unaffected_files <= data_files(totals.totals.root)


def test_release_loaded_into_warehouse_matches_star_schema(star, tmp_path):
    with pytest.raises(SimulatedCrash), stop_before_rename(
        lambda path: path.endswith("manifest.json")
    ):
        export_release(star, str(tmp_path))
    manifest = export_release(star, str(tmp_path))
    assert_results_equal(manifest.select("table_name", "row_count"), star.sizes())
    with duckdb.connect() as warehouse:
        for _ in range(2):
            warehouse.execute((tmp_path / "load.sql").read_text())
        for name, df in star.read().items():
            assert_results_equal(
                df, warehouse.table(WAREHOUSE_NAMES[name]).to_arrow_table()
            )
