"""End-to-end pipeline tests using the library API and the CLI."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.cli import main
from shoptrail.plans import queries
from shoptrail.plans.bronze import event_layer, import_rows
from shoptrail.plans.costs import cost_report
from shoptrail.plans.gold import StarSchema
from shoptrail.plans.lake import Lake
from shoptrail.plans.silver import read_events
from shoptrail.quality import queries as quality
from shoptrail.session import bulk_session
from shoptrail.sources.inputs import input_path
from tests.compare import (
    assert_matches_sql,
    assert_results_equal,
    data_files,
    collect_sorted_rows,
)
from tests.samples import HEADER, event, make_df, utc, write_data_dir
from tests.stops import SimulatedCrash, stop_before_rename

# Lines of a synthetic collector CSV file.
LINES = [
    HEADER,
    "ann,s1,2025-04-01 10:00:00,product_view,p1,,",
    "ann,s1,2025-04-01T11:00:00+01:00,purchase,p1,9.99,success",
    "bob,,n/a,login,,,",
    ",s2,2025-04-01 10:00:00,login,,,",
]
EARLIER_ROW = event("cy", loaded="2024-12-01 00:00:00")
EXPECTED_ROW_COUNTS = {
    "bronze": 5,
    "silver": 4,
    "events": 4,
    "users": 3,
    "sessions": 3,
    "products": 1,
    "event_types": 4,
    "time": 3,
}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "web.csv").write_text("\n".join(LINES))
    return str(tmp_path / "landing")


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    import_rows(make_df(spark, [EARLIER_ROW]), lake.bronze)
    return lake


def test_run_logs_row_count_and_timing_per_table(spark, tmp_path):
    lines = [
        ("web.csv", line_number, text)
        for line_number, text in enumerate(LINES, start=1)
    ]
    data_dir = write_data_dir(
        tmp_path, bronze_events=[EARLIER_ROW], landing_lines=lines
    )
    log = collect_sorted_rows(queries.end_to_end_run(spark, data_dir))
    assert [row[:2] for row in log] == sorted(EXPECTED_ROW_COUNTS.items())
    assert all(started_at <= ended_at for _, _, started_at, ended_at in log)


def test_quality_log_records_metric_deltas_between_runs(spark, tmp_path):
    new_rows = [
        event(None),
        event("cy", "purchase", product_id="p"),
        event("dee", event_time="n/a"),
    ]
    data_dir = write_data_dir(tmp_path, bronze_events=[EARLIER_ROW, *new_rows])
    log = collect_sorted_rows(queries.run_quality_log(spark, data_dir, held_back=1))
    assert [row[0] for row in log] == [1] * 25 + [2] * 25
    assert all(row[4] is None for row in log[:25]) and all(
        row[5] <= row[6] for row in log
    )
    assert {row[2]: row[3:5] for row in log if row[4]} == {
        **dict.fromkeys(["row_count", "bronze_rows"], (4, 3)),
        **dict.fromkeys(["null_amount", "null_outcome"], (4, 3)),
        "null_product_id": (3, 2),
        **dict.fromkeys(["null_user_id", "missing_user_or_type"], (1, 1)),
        **dict.fromkeys(["missing_amount", "bad_times"], (1, 1)),
        **dict.fromkeys(["silver_rows", "events", "users", "sessions", "time"], (2, 1)),
    }


def test_stages_use_bulk_defaults_without_mutating_session_config(
    spark, lake, configure
):
    timestamp_type_key = "spark.sql.parquet.outputTimestampType"
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure(max_writers_key, "3")
    configure(timestamp_type_key, "INT96")
    spark.conf.unset(timestamp_type_key)
    original_conf = spark.conf.getAll
    lake.silver_stage()
    lake.gold_stage()
    assert spark.conf.getAll == original_conf
    assert bulk_session(spark).conf.get(max_writers_key) == "3"
    files = [*Path(lake.silver).rglob("*.parquet"), *Path(lake.gold).rglob("*.parquet")]
    physical_types = {
        column.physical_type for file in files for column in pq.ParquetFile(file).schema
    }
    assert physical_types == {"BYTE_ARRAY", "INT32", "INT64"}


def test_empty_runs_log_every_metric(spark, empty_dir):
    assert [
        row[3] for row in collect_sorted_rows(queries.run_quality_log(spark, empty_dir))
    ] == [0] * 50


def test_run_resumes_with_same_row_counts_after_crash_in_each_stage(
    spark, lake, landing
):
    crash_points = [
        "bronze/_applied",
        "runs/r1/bronze.json",
        "silver/ingestion_date=2025",
        "gold/time/",
    ]
    for day, crash_point in enumerate(crash_points, start=3):
        with pytest.raises(SimulatedCrash), stop_before_rename(
            lambda path, fragment=crash_point: fragment in path
        ):
            lake.run(landing, "r1", utc(f"2025-04-0{day} 02:00:00"))
    log = lake.run(landing, "r1")
    row_counts = dict(
        collect_sorted_rows(log.tables().select("table_name", "row_count"))
    )
    assert EXPECTED_ROW_COUNTS.items() <= row_counts.items()
    assert row_counts["user_journey"] == 2
    assert event_layer(spark, lake.bronze).dates() == [
        date(2024, 12, 1),
        date(2025, 4, 3),
    ]
    failures = log.entries().filter("error LIKE 'Stopped%'").select("stage")
    assert collect_sorted_rows(failures) == [("bronze",), ("gold",), ("silver",)]


def test_cost_report_reconciles_with_data_files_and_run_log(lake, landing):
    lake.silver_stage()
    log = lake.run(landing, "r1", utc("2025-04-03 02:00:00"))
    report = cost_report(lake, "r1").collect()
    for stage, started_at, ended_at, row_counts, *_ in (
        log.entries().filter("stage <> 'reports'").collect()
    ):
        costs = [row for row in report if row.layer == stage]
        files = data_files(f"{lake.path}/{stage}")
        assert sum(row.row_count for row in costs) == sum(row_counts.values())
        assert sum(row.file_count for row in costs) == len(files)
        assert sum(row.stored_bytes for row in costs) == sum(
            path.stat().st_size for path in files
        )
        seconds = sum(row.estimated_seconds for row in costs)
        assert seconds == pytest.approx((ended_at - started_at).total_seconds())
    advice = {(row.layer, row.ingestion_date): row.advice for row in report}
    assert advice["bronze", date(2024, 12, 1)] == "archive"
    assert advice["silver", date(2024, 12, 1)] is None
    assert advice["silver", None] == "expire_replaced"


def test_cost_report_and_export_cover_all_events(spark, awkward_dir):
    event_count = read_events(spark, awkward_dir).count()
    costs = queries.layer_cost_report(spark, awkward_dir).filter("layer = 'silver'")
    assert sum(row.row_count for row in costs.collect()) == event_count
    row_counts = queries.warehouse_export(spark, awkward_dir).select(
        "table_name", "row_count"
    )
    assert_matches_sql(row_counts, queries.gold_star_build, awkward_dir)


@pytest.fixture
def shell(spark, tmp_path, landing):
    """Return a CLI runner that expands ~ in the command to the test's temporary directory."""
    return lambda command, *extra_args: main(
        [*command.replace("~", str(tmp_path)).split(), *extra_args]
    )


def test_each_cli_job_runs_standalone(
    spark, shell, tmp_path, capsys, awkward_dir, empty_dir
):
    shell("ingest --landing ~/landing --bronze ~/bronze --run-time 2025-04-03T02:00:00")
    shell("dedup-bronze --bronze ~/bronze")
    shell("archive-bronze --bronze ~/bronze --archive ~/archive")
    shell("compact --layer ~/bronze")
    shell("quarantine-lines --landing ~/landing --quarantine ~/lines")
    shell("quarantine-rows --bronze ~/bronze --quarantine ~/rejects")
    shell("silver --bronze ~/bronze --silver ~/silver")
    shell(
        "extract-silver --silver ~/silver --first 2025-04-01 --last 2025-04-30 --output ~/april"
    )
    shell("gold --silver ~/silver --gold ~/gold")
    shell("reports --gold ~/gold --reports ~/reports")
    shell("export --gold ~/gold --release ~/release")
    shell(
        "sql --gold ~/gold --output ~/answer",
        "SELECT * FROM users WHERE total_events = 0",
    )
    shell("analyse visits --gold ~/gold --output ~/visits")
    shell("predict spend --gold ~/gold --cutoff 2025-04-03 --output ~/spend")
    rules_path = input_path(awkward_dir, "validation_rules")
    shell(
        f"audit --bronze ~/bronze --gold ~/gold --audits ~/audits --rules {rules_path}"
    )
    thresholds_path = input_path(empty_dir, "quality_thresholds")
    gate_options = f"--rules {input_path(empty_dir, 'validation_rules')} --thresholds {thresholds_path}"
    shell(f"gate --bronze ~/bronze --silver ~/gated --quarantine ~/held {gate_options}")
    shell("analyse rfm-cut-points --gold ~/gold --output ~/cuts")
    shell("score-rfm --gold ~/gold --cut-points ~/cuts --output ~/scores")
    shell("analyse daily-summaries --gold ~/gold --output ~/days")
    shell("estimate-users --summaries ~/days --output ~/periods")
    shell("rfm-baseline --gold ~/gold --baseline ~/baseline")
    shell("rfm-migration --gold ~/gold --baseline ~/baseline --output ~/moves")
    shell("trace --silver ~/silver --gold ~/gold --output ~/origins")
    shell(
        "retract --silver ~/silver --gold ~/gold --loads",
        input_path(empty_dir, "bronze_events"),
    )
    row_counts = {
        "lines": 0,
        "rejects": 1,
        "april": 3,
        "reports/top_products": 1,
        "answer": 1,
    }
    row_counts |= {"gated": 4, "scores": 1, "periods": 4, "moves": 1, "origins": 3}
    row_counts |= {
        "visits": 1,
        "spend": 1,
        "audits/missing_keys": 0,
        "audits/rule_violations": 9,
    }
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count() for name in row_counts
    } == row_counts
    assert "weekday_vs_weekend" in capsys.readouterr().out


def test_daily_updates_build_same_star_schema_as_full_run(spark, shell, tmp_path):
    shell(
        "run --landing ~/landing --lake ~/lake --run-id r1 --run-time 2025-04-03T02:00:00"
    )
    shell("costs --lake ~/lake --run-id r1")
    shell("update-silver --bronze ~/lake/bronze --silver ~/silver")
    shell("update-gold --silver ~/silver --gold ~/gold --date 2025-04-03")
    shell("restate-totals --silver ~/silver --totals ~/totals --date 2025-04-03")
    files_before = data_files(tmp_path / "lake/gold")
    shell("update-gold --silver ~/silver --gold ~/lake/gold --date 2025-04-03")
    assert data_files(tmp_path / "lake/gold") == files_before
    rebuilt_tables = StarSchema(spark, str(tmp_path / "lake/gold")).read()
    for name, df in StarSchema(spark, str(tmp_path / "gold")).read().items():
        assert_results_equal(df, rebuilt_tables[name])
    with pytest.raises(ValueError, match="no ingestion date 2025-04-04"):
        shell("update-gold --silver ~/silver --gold ~/gold --date 2025-04-04")


def test_streams_and_queries_run_by_name(spark, shell, tmp_path, awkward_dir):
    messages_path, thresholds_path, web_events_path = (
        input_path(awkward_dir, name)
        for name in ("tracker_messages", "quality_thresholds", "bronze_events")
    )
    shell(f"import-bronze --source {web_events_path} --bronze ~/bronze --batch-id web")
    shell(
        f"ingest-messages --messages {messages_path} --bronze ~/bronze --batch-id app"
    )
    shell(
        f"stream alerts --source ~/bronze --folder ~/live --thresholds {thresholds_path}"
    )
    shell(f"query bronze_profile --data-dir {awkward_dir} --output ~/profile")
    alerts = spark.read.parquet(str(tmp_path / "live/alerts"))
    assert {"web.csv", "app://messages"} <= {
        row.source_file for row in alerts.collect()
    }
    profile = spark.read.parquet(str(tmp_path / "profile"))
    assert_matches_sql(profile, quality.bronze_profile, awkward_dir)
