from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import expr, lit

from shoptrail.plans import bronze, queries
from shoptrail.quality import queries as quality
from shoptrail.quality.loads import malformed_lines
from shoptrail.sources.landing import read_landing_lines
from shoptrail.sources.schemas import BRONZE_SCHEMA
from tests.compare import assert_matches_sql, assert_results_equal, data_files
from tests.samples import HEADER, make_edge_case_tables, event, make_df, utc
from tests.stops import SimulatedCrash, stop_before_rename

RUN_TIME = utc("2025-04-03 02:00:00")


@pytest.fixture
def landing(tmp_path):
    """Write the edge-case landing lines to CSV files and return their directory."""
    files = defaultdict(str)
    for name, _, text in make_edge_case_tables()["landing_lines"]:
        files[name] += f"{text}\r\n" if " " in name else f"{text}\n"
    (tmp_path / "landing").mkdir()
    for name, text in files.items():
        (tmp_path / "landing" / name).write_bytes(text.encode())
    return tmp_path / "landing"


@pytest.fixture
def stored(spark, tmp_path):
    return bronze.event_layer(spark, str(tmp_path / "bronze"))


@pytest.mark.usefixtures("as_if_large")
def test_csv_files_read_in_splits_match_landing_lines_table(
    spark, configure, landing, stored, awkward_dir
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    bronze.ingest_files(spark, str(landing), str(stored.root), RUN_TIME)
    malformed_df = malformed_lines(read_landing_lines(spark, str(landing)))
    assert_matches_sql(stored.read(), queries.bronze_ingest, awkward_dir)
    assert_matches_sql(malformed_df, quality.bronze_malformed_lines, awkward_dir)


def test_rerun_skips_files_ingested_within_lookback_window(spark, landing, stored):
    bronze.import_rows(make_df(spark, [event(source_file="a.csv")]), str(stored.root))
    existing_files = data_files(stored.root)

    def ingest(run_time, lookback_days=0):
        return bronze.ingest_files(
            spark, str(landing), str(stored.root), run_time, lookback_days
        )

    assert ingest(RUN_TIME) == (66, 66)
    assert ingest(RUN_TIME + timedelta(hours=3)) == (66, 0)
    (landing / "50%+new.csv").write_text(f"{HEADER}\nbob,s2,,login,,,\n")
    assert ingest(RUN_TIME + timedelta(hours=4)) == (67, 1)
    assert ingest(RUN_TIME + timedelta(days=1), lookback_days=1) == (67, 0)
    assert stored.read().count() == 68
    assert stored.read().filter("user_id = 'bob'").first().source_file == "50%+new.csv"
    assert existing_files <= data_files(stored.root)


def test_ingestion_date_is_utc_run_date(spark, landing, stored):
    local_run_time = datetime(2025, 4, 2, 22, tzinfo=timezone(timedelta(hours=-5)))
    bronze.ingest_files(spark, str(landing), str(stored.root), local_run_time)
    assert stored.dates() == [date(2025, 4, 3)]


def test_import_accepts_source_column_names(spark, stored):
    df = make_df(spark, [event()])
    renamed_df = df.toDF(*HEADER.split(","), *df.columns[7:])
    assert_results_equal(bronze.import_rows(renamed_df, str(stored.root)).read(), df)


def test_repair_rewrites_only_partitions_with_reloaded_files(spark, stored):
    superseded_rows = [event("early", loaded="2025-01-10 08:00:00")] * 3
    expected_rows = [event("late")] * 2 + [
        event(loaded="2025-01-10 08:00:00", source_file="other.csv")
    ]
    expected_rows += [event(loaded="2025-01-11 08:00:00")]
    bronze.import_rows(
        make_df(spark, superseded_rows + expected_rows), str(stored.root)
    )
    unaffected_files = data_files(stored.folder(date(2025, 1, 11)))
    assert bronze.keep_latest_loads(spark, str(stored.root)) == [date(2025, 1, 10)]
    assert bronze.keep_latest_loads(spark, str(stored.root)) == []
    assert_results_equal(stored.read(), make_df(spark, expected_rows))
    assert unaffected_files <= data_files(stored.root)


def days_old(age: int, **fields: str) -> dict:
    return event(
        str(age), loaded=utc("2025-06-01 00:00:00") - timedelta(days=age), **fields
    )


@pytest.fixture
def archive(spark, tmp_path, stored):
    """Seed bronze with four date partitions, two past retention, and return an empty archive."""
    bronze.import_rows(make_df(spark, map(days_old, (0, 90, 91, 92))), str(stored.root))
    return bronze.event_layer(spark, str(tmp_path / "archive"))


def read_ages(table) -> list[int]:
    return sorted(int(row.user_id) for row in table.read().collect())


@pytest.mark.parametrize(
    "stop_in", ["archive/ingestion", "bronze/_staged", "outgoing/_replaced"]
)
def test_archiving_resumes_after_crash(spark, stored, archive, stop_in):
    paths = str(stored.root), str(archive.root)
    with pytest.raises(SimulatedCrash), stop_before_rename(
        lambda path: stop_in in path
    ):
        bronze.archive_old_dates(spark, *paths)
    bronze.archive_old_dates(spark, *paths)
    assert bronze.archive_old_dates(spark, *paths) == []
    assert (read_ages(stored), read_ages(archive)) == ([0, 90], [91, 92])


def test_archiving_appends_backfill_and_rejects_mismatched_load(spark, stored, archive):
    paths = str(stored.root), str(archive.root)
    bronze.archive_old_dates(spark, *paths)
    bronze.import_rows(
        make_df(spark, [days_old(92, source_file="found.csv")]), paths[0], "backfill"
    )
    assert len(bronze.archive_old_dates(spark, *paths)) == 1
    assert bronze.archive_old_dates(spark, *paths) == []
    bronze.import_rows(
        make_df(spark, [days_old(91)] * 2), paths[0], "longer than archived"
    )
    with pytest.raises(RuntimeError, match="every old load in full"):
        bronze.archive_old_dates(spark, *paths)
    with pytest.raises(ValueError, match="another folder"):
        bronze.archive_old_dates(spark, paths[0], f"file:{paths[0]}/")
    assert (read_ages(stored), read_ages(archive)) == ([0, 90, 91, 91], [91, 92, 92])


@pytest.mark.parametrize(("day", "files"), [("id div 200", 8), ("id % 4", 4)])
def test_import_shuffles_only_when_not_clustered_by_date(spark, tmp_path, day, files):
    literal_cols = [
        lit(event()[field.name]).cast(field.dataType).alias(field.name)
        for field in BRONZE_SCHEMA
    ]
    date_col = expr(f"date_from_unix_date(int({day}))").alias("ingestion_date")
    input_df = spark.range(800, numPartitions=8).select(*literal_cols[:-1], date_col)
    imported_df = bronze.import_rows(input_df, str(tmp_path)).read()
    assert len(imported_df.inputFiles()) == files
    assert_results_equal(imported_df, input_df)
