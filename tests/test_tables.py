"""Test that tables commit each batch exactly once, regardless of when the writer crashes."""

from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr

from shoptrail.sources.schemas import DATE, LONG, TEXT, columns
from shoptrail.sources.scratch import (
    CHECKPOINT_SETTING,
    scratch_scope,
    scratch_table,
    checkpoint_folder,
)
from shoptrail.sources.state import HistoryTable, KeyedTable
from shoptrail.sources.table import (
    KEEP_REPLACED_SETTING,
    DatedTable,
    Table,
    IncompleteCommitError,
)
from tests.compare import assert_results_equal, data_files, collect_sorted_rows
from tests.samples import make_df
from tests.stops import SimulatedCrash, crash_after, stop_before_rename

COUNTS_SCHEMA = columns(name=TEXT, total=LONG)
DATED_SCHEMA = columns(total=LONG, day=DATE)
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
NEXT_MONDAY = date(2025, 1, 13)


def double_totals(df):
    return df.withColumn("total", col("total") * 2)


WRITE_CASES = {
    "append": (
        lambda table: table.append(double_totals(table.read()), "b/1"),
        [(1, MONDAY), (2, MONDAY), (3, TUESDAY), (6, TUESDAY)],
    ),
    "replace": (
        lambda table: table.replace(double_totals(table.read()), "b/1"),
        [(2, MONDAY), (6, TUESDAY)],
    ),
    "replace dates": (
        lambda table: table.replace_dates(
            double_totals(table.read_dates([MONDAY])), [MONDAY], "b/1"
        ),
        [(2, MONDAY), (3, TUESDAY)],
    ),
}


@pytest.mark.parametrize(("change", "expected"), WRITE_CASES.values(), ids=WRITE_CASES)
def test_write_recovers_from_crash_before_any_rename(spark, tmp_path, change, expected):
    initial_rows = [(1, MONDAY), (3, TUESDAY)]
    for num_renames in count():
        table = DatedTable(spark, tmp_path / str(num_renames), DATED_SCHEMA, "day")
        table.append(make_df(spark, initial_rows, DATED_SCHEMA))
        try:
            with stop_before_rename(crash_after(num_renames)):
                change(table)
            break
        except SimulatedCrash:
            pass
        if len(expected) == len(initial_rows) and table.root.exists():
            assert collect_sorted_rows(spark.read.parquet(str(table.root))) in (
                initial_rows,
                expected,
            )
        try:
            assert collect_sorted_rows(table.read()) == initial_rows
        except IncompleteCommitError:
            table.recover()
        change(table)
        assert collect_sorted_rows(table.read()) == expected
    assert num_renames >= 4
    change(table)
    assert collect_sorted_rows(spark.read.parquet(str(table.root))) == expected


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, COUNTS_SCHEMA)
    table.replace(make_df(spark, [("a", 1), ("b", 0)], COUNTS_SCHEMA))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(table.read().withColumn("total", expr("1 div total")), "b1")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 0)]
    assert table.needs("b1")


def test_replace_retains_previous_version_and_unmanaged_files(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("not data")
    table = Table(spark, tmp_path, COUNTS_SCHEMA)
    table.replace(make_df(spark, [("a", 1)], COUNTS_SCHEMA))
    table.replace(make_df(spark, [("b", 2)], COUNTS_SCHEMA))
    (previous_version_dir,) = table.replaced_folders()
    assert collect_sorted_rows(spark.read.parquet(str(previous_version_dir))) == [
        ("a", 1)
    ]
    assert (tmp_path / "_notes.txt").exists()


def test_replace_rejects_directory_containing_other_tables(spark, tmp_path):
    df = make_df(spark, [("a", 1)], COUNTS_SCHEMA)
    df.write.parquet(str(tmp_path / "input.parquet"))
    with pytest.raises(ValueError, match="did not write there"):
        Table(spark, tmp_path, COUNTS_SCHEMA).replace(df)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Table(spark, tmp_path / "misspelt", COUNTS_SCHEMA).read()


def test_partitioned_append_rejects_unpartitioned_table(spark, tmp_path):
    df = make_df(spark, [(1, MONDAY)], DATED_SCHEMA)
    Table(spark, tmp_path, DATED_SCHEMA).replace(df)
    with pytest.raises(ValueError, match="not stored by day"):
        DatedTable(spark, tmp_path, DATED_SCHEMA, "day").append(df)


@pytest.mark.parametrize("part", ["0", "hash(name) % 3"])
def test_upsert_keeps_latest_row_per_key(spark, tmp_path, part):
    table = KeyedTable(spark, tmp_path, COUNTS_SCHEMA, ["name"], expr(part))
    expected = {}
    for batch_id, names in enumerate(["ab", ["b", None], "", [None, "c"], "ad", "a"]):
        rows = [(name, batch_id) for name in names]
        table.upsert(make_df(spark, rows, COUNTS_SCHEMA), f"b{batch_id}")
        table.upsert(
            make_df(spark, [("repeated batch", 0)], COUNTS_SCHEMA), f"b{batch_id}"
        )
        expected.update(rows)
        assert_results_equal(
            spark.read.parquet(str(tmp_path)),
            make_df(spark, expected.items(), COUNTS_SCHEMA),
        )
    keys_df = make_df(spark, [(None,), ("a",), ("z",)], "name string")
    assert collect_sorted_rows(table.lookup(keys_df)) == [(None, 3), ("a", 5)]


def test_cleanup_deletes_only_replaced_files_written_by_same_instance(
    spark, tmp_path, configure
):
    configure(KEEP_REPLACED_SETTING, "false")
    Table(spark, tmp_path, COUNTS_SCHEMA).replace(
        make_df(spark, [("earlier run", 1)], COUNTS_SCHEMA)
    )
    table = Table(spark, tmp_path, COUNTS_SCHEMA)
    for version in range(3):
        table.replace(make_df(spark, [("this run", version)], COUNTS_SCHEMA))
    retained_df = spark.read.parquet(*map(str, table.replaced_folders()))
    assert (collect_sorted_rows(retained_df), collect_sorted_rows(table.read())) == (
        [("earlier run", 1)],
        [("this run", 2)],
    )


def test_history_reads_only_week_partitions_of_requested_days(spark, tmp_path):
    history = HistoryTable(spark, tmp_path, DATED_SCHEMA, "day")
    history.append(
        make_df(spark, [(1, MONDAY), (2, TUESDAY), (3, NEXT_MONDAY)], DATED_SCHEMA)
    )
    result_df = history.read_days([TUESDAY])
    assert collect_sorted_rows(result_df) == [(2, TUESDAY)]
    assert {Path(uri).parent.name for uri in result_df.inputFiles()} == {
        f"week={MONDAY}"
    }
    assert history.read_days([date(2030, 1, 1)]).isEmpty()


def test_history_compacts_files_after_multiple_appends(spark, tmp_path):
    history = HistoryTable(spark, tmp_path, DATED_SCHEMA, "day")
    history.compact_every = 3
    rows = [(1, MONDAY), (2, TUESDAY), (3, MONDAY)]
    for row in rows * 2:
        history.append(make_df(spark, [row], DATED_SCHEMA), f"b{row[0]}")
    assert collect_sorted_rows(history.read_days([MONDAY, TUESDAY])) == rows
    assert len(data_files(tmp_path)) == 1


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch_table(spark.range(3))
    with scratch_scope():
        scoped_files = scratch_table(outer_df).inputFiles()
    assert not any(Path(urlparse(uri).path).exists() for uri in scoped_files)
    assert outer_df.count() == 3


def test_scratch_tables_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in uri for uri in scratch_table(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
