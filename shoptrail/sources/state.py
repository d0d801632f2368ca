"""State tables for incremental and streaming jobs."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, pmod, split, xxhash64
from pyspark.sql.types import StructType

from shoptrail.functions.times import MICROS_PER_HOUR, time_bucket, week_start
from shoptrail.operators.dates import on_dates
from shoptrail.operators.frames import cached, null_safe_join
from shoptrail.sources.locations import Location
from shoptrail.sources.schemas import DATE, columns
from shoptrail.sources.table import DatedTable, Table

PARTITION_COLUMN = "_part"
PARTITIONS_PER_HOUR = 16


class KeyedTable(Table):
    """A table with one row per key. Upserts are copy-on-write, so any Parquet reader sees current data.

    Each file belongs to one partition, encoded in its name. An upsert reads and rewrites only the
    affected partitions. The partition expression `part` is evaluated on the incoming rows and must
    never change for a key. The default is a single partition, which suits small tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        part: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.is_small = part is None
        self.part = (
            (lit(0) if part is None else part).cast("long").alias(PARTITION_COLUMN)
        )

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Return the existing rows that an upsert of `rows` would replace."""
        existing_df = self.read_files(self._files_of(rows.select(self.part))).drop(
            "file_name"
        )
        return null_safe_join(
            existing_df, rows.select(*self.key), self.key, "left_semi"
        )

    def upsert(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Insert `rows`, replacing existing rows with the same key. Input keys must be unique."""
        if not self.needs(batch_id):
            return
        with cached(rows.select(*self.schema.names, self.part)) as updates_df:
            affected_files = self._files_of(updates_df)
            file_partition = (
                split("file_name", "_")[1].cast("long").alias(PARTITION_COLUMN)
            )
            existing_df = self.read_files(affected_files).select(
                *self.schema.names, file_partition
            )
            unchanged_df = null_safe_join(
                existing_df, updates_df.select(*self.key), self.key, "left_anti"
            )
            self.replace_files(
                unchanged_df.union(updates_df) if affected_files else updates_df,
                affected_files,
                batch_id,
            )

    def _files_of(self, rows: DataFrame) -> list[str]:
        if not (file_names := self._data_names(self.root)):
            return []
        partition_ids = {
            str(partition_id)
            for (partition_id,) in rows.select(PARTITION_COLUMN).distinct().collect()
        }
        return [name for name in file_names if name.split("_")[1] in partition_ids]

    def _write(self, rows: DataFrame, output_dir: Location) -> None:
        # Stateful streams run without adaptive query execution, so a rebalance hint would be a no-op.
        # Range partitioning writes few files per table partition while still splitting large ones.
        repartitioned_df = (
            rows.repartition(1)
            if self.is_small
            else rows.repartitionByRange(PARTITION_COLUMN, *self.key)
        )
        # Flatten the partition directories, or other readers would discover an extra column.
        temp_dir = output_dir / "_by_part"
        repartitioned_df.write.partitionBy(PARTITION_COLUMN).parquet(str(temp_dir))
        for partition_name in temp_dir.names():
            for name in self._data_names(temp_dir / partition_name):
                partition_id = partition_name.removeprefix(f"{PARTITION_COLUMN}=")
                (temp_dir / partition_name / name).move_to(
                    output_dir / f"keys_{partition_id}_{name}"
                )
        temp_dir.remove()


def with_batch_hour(stream_df: DataFrame) -> DataFrame:
    """Add `hour`, the processing-time hour in which each row's micro-batch started."""
    return stream_df.withColumn(
        "hour", time_bucket(current_timestamp(), MICROS_PER_HOUR)
    )


def first_seen_hour() -> Column:
    """Aggregate `with_batch_hour` output to a key's first-seen hour, which is stable across batches."""
    return F.min("hour").alias("first_hour")


def arrival_partition(key: Sequence[str]) -> Column:
    """Partition by `first_hour` and key hash. Most updates hit new keys, so old partitions rarely change."""
    return col("first_hour") * PARTITIONS_PER_HOUR + pmod(
        xxhash64(*key), lit(PARTITIONS_PER_HOUR)
    )


class HistoryTable(DatedTable):
    """A history table that jobs append to and read a few days at a time.

    Weekly partitions keep the file count low, and rows are sorted by day within them so that
    reads can skip other days' row groups. Small files from appends are compacted periodically.
    """

    compact_every = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str = "event_date",
    ):
        super().__init__(spark, path, columns(schema, week=DATE), "week")
        self.day = day

    def append(self, rows: DataFrame, batch_id: str | None = None) -> None:
        super().append(rows, batch_id)
        if self.change_count() % self.compact_every == 0:
            self.compact(min_files=self.compact_every)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        days = set(days)
        weeks_df = self.read_dates(
            {day - timedelta(days=day.weekday()) for day in days}
        )
        return on_dates(weeks_df, self.day, days).drop(self.column)

    def _write(self, rows: DataFrame, output_dir: Location) -> None:
        clustered_df = self.clustered(
            rows.withColumn(self.column, week_start(self.day))
        )
        super()._write(
            clustered_df.sortWithinPartitions(self.column, self.day), output_dir
        )
