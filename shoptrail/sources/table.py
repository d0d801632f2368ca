"""Plain Parquet tables with crash-safe, idempotent commits.

A commit is fully written under `_staged` before the table is modified. A commit plan file then
marks it as ready, and renames promote it; recovery completes any interrupted renames. Each commit
leaves a marker under `_applied`, so that a batch is applied only once. By default, replaced files
are backed up under `_replaced` rather than deleted. Parquet readers ignore all three directories.

The table directory is temporarily renamed while files are replaced, so readers see the old table,
the new one or no directory, but never a partial table. A full overwrite takes only a few renames.

A table supports one writer at a time and requires a file system with atomic renames.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id
from pyspark.sql.types import StructType

from shoptrail.operators.dates import on_dates
from shoptrail.sources.locations import Location

# A fully staged commit contains one of these plan files. The file name indicates the next step.
PENDING_BACKUP_FILE = "_set_aside_next.json"
PENDING_PROMOTION_FILE = "_move_in_next.json"

METADATA_FILE = "_note.json"

# A directory that is merged into an existing one must not contain a conflicting _SUCCESS file.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# If "false", a Table instance deletes replaced files that it wrote itself, as in a running stream.
KEEP_REPLACED_SETTING = "spark.shoptrail.keepReplaced"

SMALL_FILE_BYTES = 8 << 20
SMALL_FILE_ROWS = 100_000


class IncompleteCommitError(RuntimeError):
    """Raised when a table is read while a commit is only partially applied."""


class Table:
    """A table stored as a directory of Parquet files."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self._outgoing = self.root.beside("_{}.outgoing")
        self._incoming = self.root.beside("_{}.incoming")
        self._own_files: set[str] = set()

    def read(self) -> DataFrame:
        return self._scan([self.root])

    def append(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Append `rows`, unless `batch_id` has already been committed."""
        if self.needs(batch_id):
            self._change(rows, batch_id, replaced=[])

    def replace(self, rows: DataFrame, batch_id: str | None = None, **note) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself.

        The `note` metadata is committed with the rows and retained until they are replaced.
        """
        if self.needs(batch_id):
            existing_names = self._data_names(self.root)
            if any(
                name.endswith(".parquet") and not name.startswith("part-")
                for name in existing_names
            ):
                raise ValueError(
                    f"{self.root} holds Parquet data that Spark did not write there"
                )
            self._change(rows, batch_id, replaced=existing_names, note=note)

    def note(self) -> dict:
        self.recover()
        return (
            json.loads((self.root / METADATA_FILE).read_text())
            if (self.root / METADATA_FILE).exists()
            else {}
        )

    def read_files(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the named files (all files by default), adding a `file_name` column."""
        paths = [self.root] if names is None else [self.root / name for name in names]
        return self._scan(paths, "_metadata.file_name")

    def replace_files(
        self, rows: DataFrame, names: list[str], batch_id: str | None = None
    ) -> None:
        """Replace the named files with `rows`, leaving other files untouched."""
        if self.needs(batch_id):
            self._change(rows, batch_id, replaced=names)

    def needs(self, batch_id: str | None) -> bool:
        """Run recovery, then return whether the batch still needs to be applied."""
        self.recover()
        return (
            batch_id is None or not (self.root / _batch_marker_path(batch_id)).exists()
        )

    def recover(self) -> None:
        """Create the table if it is missing, and finish commits left pending by an interrupted writer."""
        if self._is_swapping():
            self._finish_swap()
        self.root.make_folder()
        for staging_dir in _list_pending_commits(self.root):
            self._put_in_place(staging_dir)

    def require_columns(self) -> None:
        """Raise if a sample data file lacks a schema column, which Spark would read as all nulls."""
        if (sample_file := self._any_file(self.root)) is not None:
            options = {} if sample_file is self.root else {"basePath": str(self.root)}
            actual_columns = (
                self.spark.read.options(**options).parquet(str(sample_file)).columns
            )
            if missing := [
                name for name in self.schema.names if name not in actual_columns
            ]:
                raise ValueError(f"{self.root} lacks the columns {', '.join(missing)}")

    def change_count(self) -> int:
        return (self.root / "_applied").entry_count()

    def applied_batches(self) -> list[str]:
        return [
            unquote(name.removeprefix("batch-"))
            for name in (self.root / "_applied").names()
        ]

    def replaced_folders(self) -> list[Location]:
        """Return the backup directories of replaced files, oldest first."""
        backup_root = self.root / "_replaced"
        return [backup_root / name for name in backup_root.names()]

    def _holds_data(self, name: str) -> bool:
        return name.endswith(".parquet") or name == METADATA_FILE

    def _write(self, rows: DataFrame, output_dir: Location) -> None:
        rows.write.parquet(str(output_dir))

    def _data_names(self, directory: Location) -> list[str]:
        return [name for name in directory.names() if self._holds_data(name)]

    def _any_file(self, path: Location) -> Location | None:
        if not path.is_folder():
            return path
        candidates = (
            self._any_file(path / name)
            for name in self._data_names(path)
            if name != METADATA_FILE
        )
        return next(filter(None, candidates), None)

    def _scan(
        self, paths: Sequence[Location], *extra_columns: str, **options: str
    ) -> DataFrame:
        if self._is_swapping() or _list_pending_commits(self.root):
            raise IncompleteCommitError(
                f"{self.root} is being changed; retry or rerun its job"
            )
        reader = self.spark.read.schema(self.schema).options(**options)
        return reader.parquet(*map(str, paths)).select(
            *self.schema.names, *extra_columns
        )

    def _change(
        self,
        rows: DataFrame,
        batch_id: str | None,
        replaced: list[str],
        within: str | None = None,
        note: dict | None = None,
        folders: Iterable[str] = (),
    ) -> None:
        attempt_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        staging_dir = self.root / f"_staged/{attempt_id}"
        if within:
            rows.write.options(**NO_SUCCESS_FILE).parquet(str(staging_dir / within))
        else:
            self._write(rows, staging_dir)
        for name in folders:
            (staging_dir / name).make_folder()
        if note:
            staging_dir.add_file(METADATA_FILE, json.dumps(note))
        if self.spark.conf.get(KEEP_REPLACED_SETTING, "true") == "false":
            self._own_files.update(
                name for name in staging_dir.names() if name.endswith(".parquet")
            )
        commit_plan = {
            "attempt": attempt_id,
            "batch_id": batch_id or attempt_id,
            "replaced": replaced,
        }
        staging_dir.add_file(PENDING_BACKUP_FILE, json.dumps(commit_plan))
        self._put_in_place(staging_dir)
        for name in self._own_files.intersection(replaced):
            (self.root / f"_replaced/{attempt_id}/{name}").remove()
            self._own_files.remove(name)

    def _put_in_place(self, staging_dir: Location) -> None:
        if _read_commit_plan(staging_dir)["replaced"]:
            self.root.move_to(self._outgoing)
            self._finish_swap()
        else:
            self._exchange_entries(staging_dir, self.root)

    def _is_swapping(self) -> bool:
        return self._outgoing.exists() or self._incoming.exists()

    def _finish_swap(self) -> None:
        """Finish the commit on a temporarily renamed table, then move it back to its root path."""
        old_dir, new_dir = self._outgoing, self._incoming
        for staging_dir in _list_pending_commits(old_dir):
            is_full_overwrite = set(
                _read_commit_plan(staging_dir)["replaced"]
            ).issuperset(self._data_names(old_dir))
            if is_full_overwrite and (staging_dir / PENDING_BACKUP_FILE).exists():
                staging_dir.move_to(new_dir)
            else:
                self._exchange_entries(staging_dir, old_dir)
        if commit_plan := _read_commit_plan(new_dir):
            if old_dir.exists():
                retained_names = set(old_dir.names()) - {
                    *commit_plan["replaced"],
                    "_SUCCESS",
                }
                old_dir.move_entries(sorted(retained_names), new_dir)
                old_dir.move_to(
                    (new_dir / "_replaced").make_folder() / commit_plan["attempt"]
                )
            (new_dir / "_applied").make_folder()
            (new_dir / PENDING_BACKUP_FILE).move_to(
                new_dir / _batch_marker_path(commit_plan["batch_id"])
            )
        (new_dir if new_dir.exists() else old_dir).move_to(self.root)

    def _exchange_entries(self, staging_dir: Location, table_dir: Location) -> None:
        commit_plan = _read_commit_plan(staging_dir)
        if (staging_dir / PENDING_BACKUP_FILE).exists():
            replaced = set(commit_plan["replaced"])
            if replaced and (
                remaining := sorted(replaced.intersection(table_dir.names()))
            ):
                table_dir.move_entries(
                    remaining,
                    (table_dir / f"_replaced/{staging_dir.name}").make_folder(),
                )
            (staging_dir / PENDING_BACKUP_FILE).move_to(
                staging_dir / PENDING_PROMOTION_FILE
            )
        staging_dir.move_entries(self._data_names(staging_dir), table_dir)
        (table_dir / "_applied").make_folder()
        staging_dir.move_to(table_dir / _batch_marker_path(commit_plan["batch_id"]))


def _batch_marker_path(batch_id: str) -> str:
    return f"_applied/batch-{quote(batch_id, safe='')}"


def _read_commit_plan(staging_dir: Location) -> dict | None:
    """Return the plan of a staged commit, or None if the commit is not ready."""
    plan_files = (
        staging_dir / name for name in (PENDING_BACKUP_FILE, PENDING_PROMOTION_FILE)
    )
    return next(
        (json.loads(file.read_text()) for file in plan_files if file.exists()), None
    )


def _list_pending_commits(table_dir: Location) -> list[Location]:
    staging_root = table_dir / "_staged"
    return [
        staging_root / name
        for name in staging_root.names()
        if _read_commit_plan(staging_root / name)
    ]


class DatedTable(Table):
    """A table partitioned by a date column.

    It can also read an unpartitioned export that stores the date as a regular column. Writes do not
    repartition, so pass rows that span many dates through `clustered` first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str = "ingestion_date",
    ):
        super().__init__(spark, path, schema)
        self.column = partition_col

    def folder(self, day: date) -> Location:
        return self.root / f"{self.column}={day.isoformat()}"

    def folder_dates(self) -> list[date]:
        prefix = f"{self.column}="
        partition_names = [
            name for name in self.root.names() if name.startswith(prefix)
        ]
        return [
            date.fromisoformat(name.removeprefix(prefix)) for name in partition_names
        ]

    def dates(self) -> list[date]:
        """Return the table's sorted dates. Only an unpartitioned export requires a scan."""
        return self.folder_dates() or distinct_dates(self.read(), self.column)

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        """Read the given dates without listing the files of other partitions."""
        requested_dates = set(dates)
        partition_dates = self.folder_dates()
        if not partition_dates:
            return on_dates(self.read(), self.column, requested_dates)
        partition_dirs = [
            self.folder(day) for day in partition_dates if day in requested_dates
        ]
        return self._scan(partition_dirs, basePath=str(self.root))

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by date, splitting skewed dates across tasks."""
        return rows.hint("rebalance", self.column)

    def is_clustered(self, rows: DataFrame) -> bool:
        """Check whether writing `rows` without a shuffle gives enough parallelism and few files."""
        file_counts_df = rows.groupBy(
            spark_partition_id().alias("task"), self.column
        ).count()
        distinct_counts = [count_distinct(name) for name in ("task", self.column)]
        num_files, num_tasks, num_dates, num_rows = file_counts_df.agg(
            count("*"), *distinct_counts, F.sum("count")
        ).first()
        has_enough_tasks = 2 * num_tasks > self.spark.sparkContext.defaultParallelism
        return (
            has_enough_tasks
            and num_files <= 2 * num_dates + num_rows // SMALL_FILE_ROWS
        )

    def read_clustered(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read rows clustered for a write by date. A partitioned source needs no shuffle."""
        df = self.read() if dates is None else self.read_dates(dates)
        return df if self.folder_dates() else self.clustered(df)

    def append_date(
        self, rows: DataFrame, day: date, batch_id: str | None = None
    ) -> None:
        """Append `rows` directly to one date partition, bypassing dynamic partitioning."""
        if self.needs(batch_id):
            output_df = rows.select(
                *[name for name in self.schema.names if name != self.column]
            )
            self._change(output_df, batch_id, replaced=[], within=self.folder(day).name)

    def replace_dates(
        self,
        rows: DataFrame,
        dates: Iterable[date],
        batch_id: str | None = None,
        keep_folders: bool = False,
    ) -> None:
        """Overwrite the given date partitions with `rows`, leaving other partitions untouched.

        With `keep_folders`, a date without rows keeps an empty directory and is still listed.
        """
        if self.needs(batch_id):
            partition_names = [self.folder(day).name for day in dates]
            self._change(
                rows,
                batch_id,
                replaced=partition_names,
                folders=partition_names if keep_folders else (),
            )

    def compact(self, min_files: int = 2) -> list[date]:
        """Compact partitions with at least `min_files` files of small average size; return their dates."""
        self.recover()
        sizes_by_date = {
            day: self.folder(day).file_sizes() for day in self.folder_dates()
        }
        fragmented_dates = [
            day
            for day, sizes in sizes_by_date.items()
            if len(sizes) >= min_files and sum(sizes) < len(sizes) * SMALL_FILE_BYTES
        ]
        if fragmented_dates:
            self.replace_dates(
                self.clustered(self.read_dates(fragmented_dates)), fragmented_dates
            )
        return fragmented_dates

    def _holds_data(self, name: str) -> bool:
        return name.startswith(f"{self.column}=") or super()._holds_data(name)

    def _write(self, rows: DataFrame, output_dir: Location) -> None:
        rows.write.partitionBy(self.column).parquet(str(output_dir))

    def _change(
        self, rows: DataFrame, batch_id: str | None, replaced: list[str], **kwargs
    ) -> None:
        # Spark would silently skip root-level files once partition directories exist alongside them.
        unpartitioned_files = {
            name for name in self.root.names() if name.endswith(".parquet")
        }
        if unpartitioned_files.difference(replaced):
            raise ValueError(
                f"{self.root} is not stored by {self.column}; copy it to a new table"
            )
        super()._change(rows, batch_id, replaced, **kwargs)


def distinct_dates(rows: DataFrame, date_col: str) -> list[date]:
    """Return a column's sorted distinct dates. Their low cardinality makes them safe to collect."""
    return sorted(day for (day,) in rows.select(date_col).distinct().collect())


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()
