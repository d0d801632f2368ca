"""The bronze layer: raw events exactly as they arrived, partitioned by ingestion date."""

import logging
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shoptrail.operators.skew import lookup_join
from shoptrail.sources.landing import read_landing
from shoptrail.sources.messages import decode_messages
from shoptrail.sources.schemas import BRONZE_SCHEMA, SOURCE_NAMES
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.table import DatedTable, distinct_dates

logger = logging.getLogger(__name__)

# The source_file of rows from the app. It contains slashes, so it cannot collide with a file name.
APP_SOURCE = "app://messages"

# The columns that identify a single load of a file.
LOAD_KEY = ("source_file", "ingestion_date", "ingestion_timestamp")

RETENTION_DAYS = 90


class RowCounts(NamedTuple):
    """The number of rows a job read and wrote."""

    read: int
    written: int


def event_layer(spark: SparkSession, path: str) -> DatedTable:
    """Return the bronze or silver table at `path`. Both layers share the same schema."""
    return DatedTable(spark, path, BRONZE_SCHEMA)


def ingest_files(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    run_time: datetime,
    lookback_days: int = 0,
) -> RowCounts:
    """Append CSV files to bronze, adding only the run time and the source file name.

    Files already ingested on the run date, or up to `lookback_days` before it, are skipped, so
    reruns are idempotent. A naive `run_time` is treated as UTC.
    """
    run_time = run_time.replace(tzinfo=run_time.tzinfo or timezone.utc).astimezone(
        timezone.utc
    )
    bronze = event_layer(spark, bronze_path)
    bronze.recover()
    recent_dates = [
        d
        for d in bronze.folder_dates()
        if 0 <= (run_time.date() - d).days <= lookback_days
    ]
    rows = read_landing(spark, landing_path)
    is_new = lit(True)
    if recent_dates:
        loaded_files = bronze.read_dates(recent_dates).select(
            "source_file", lit(True).alias("loaded")
        )
        rows = lookup_join(rows, loaded_files.distinct(), ["source_file"], "left")
        is_new = col("loaded").isNull()
    observation = Observation()
    rows = rows.observe(
        observation, count("*").alias("read"), count_if(is_new).alias("written")
    )
    new_rows = rows.filter(is_new).withColumn("ingestion_timestamp", lit(run_time))
    bronze.append_date(new_rows, run_time.date())
    counts = RowCounts(**observation.get)
    logger.info("bronze: read %d rows and added %d", *counts)
    return counts


def ingest_messages(messages: DataFrame, bronze_path: str, batch_id: str) -> None:
    """Append a batch of app messages to bronze exactly once, with APP_SOURCE as the source file."""
    bronze = event_layer(messages.sparkSession, bronze_path)
    events = decode_messages(messages).filter("complete")
    rows = events.withColumn("source_file", lit(APP_SOURCE)).select(
        *BRONZE_SCHEMA.names
    )
    bronze.append(bronze.clustered(rows), batch_id)


def import_rows(
    rows: DataFrame, bronze_path: str, batch_id: str = "import"
) -> DatedTable:
    """Append rows that were ingested elsewhere, such as an export, to their date partitions.

    Raw columns may still use the CSV header names. The rows are shuffled unless they are already
    clustered by date.
    """
    bronze = event_layer(rows.sparkSession, bronze_path)
    rows = rows.withColumnsRenamed(
        {header: field for field, header in SOURCE_NAMES.items()}
    )
    rows = rows.select(*BRONZE_SCHEMA.names)
    if bronze.needs(batch_id):
        bronze.append(
            rows if bronze.is_clustered(rows) else bronze.clustered(rows), batch_id
        )
    return bronze


def list_loads(bronze: DataFrame) -> DataFrame:
    """Return one row per load, flagged `superseded` if its file was reloaded later that day."""
    latest_ts = F.max("ingestion_timestamp").over(
        Window.partitionBy("source_file", "ingestion_date")
    )
    return (
        bronze.select(*LOAD_KEY)
        .distinct()
        .withColumn("superseded", col(LOAD_KEY[-1]) < latest_ts)
    )


def keep_latest_loads(spark: SparkSession, bronze_path: str) -> list[date]:
    """Deduplicate loads, keeping only the latest for each file and ingestion date.

    Rewrites only the partitions that contain a reloaded file, and returns their dates.
    """
    bronze = event_layer(spark, bronze_path)
    bronze.recover()
    dedup_keys = ["source_file", "ingestion_date"]
    time_bounds = [
        F.min("ingestion_timestamp").alias("first"),
        F.max("ingestion_timestamp").alias("last"),
    ]
    loads = bronze.read().groupBy(*dedup_keys).agg(*time_bounds)
    reloaded = checkpoint(loads.filter(col("first") < col("last")).drop("first"))
    dates = distinct_dates(reloaded, "ingestion_date")
    if dates:
        rows = lookup_join(bronze.read_dates(dates), reloaded, dedup_keys, "left")
        latest_rows = rows.filter(
            col("last").isNull() | (col("ingestion_timestamp") == col("last"))
        )
        bronze.replace_dates(latest_rows.select(*BRONZE_SCHEMA.names), dates)
    logger.info("bronze: dropped superseded loads on %d dates", len(dates))
    return dates


def archive_old_dates(
    spark: SparkSession,
    bronze_path: str,
    archive_path: str,
    retention_days: int = RETENTION_DAYS,
) -> list[date]:
    """Archive partitions more than `retention_days` older than the latest, and return their dates.

    Loads missing from the archive are copied first. Partitions are removed from bronze only once
    every load has the same row count in both tables, so an interrupted run is safe to retry.
    """
    bronze = event_layer(spark, bronze_path)
    archive = event_layer(spark, archive_path)
    if bronze.root.is_same(archive.root):
        raise ValueError("the archive must be another folder than bronze")
    bronze.recover()
    archive.recover()
    dates = bronze.folder_dates()
    if expired_dates := [
        day for day in dates if (dates[-1] - day).days > retention_days
    ]:
        rows = missing = bronze.read_dates(expired_dates)
        if set(expired_dates).intersection(archive.folder_dates()):
            archived = archive.read_dates(expired_dates).select(*LOAD_KEY).distinct()
            missing = lookup_join(rows, archived, LOAD_KEY, "left_anti").select(
                *BRONZE_SCHEMA.names
            )
        archive.append(missing)
        archived_counts = archive.read_dates(expired_dates).groupBy(*LOAD_KEY).count()
        if not rows.groupBy(*LOAD_KEY).count().subtract(archived_counts).isEmpty():
            raise RuntimeError(f"{archive_path} does not hold every old load in full")
        bronze.replace_dates(rows.limit(0), expired_dates)
    logger.info("bronze: moved %d dates to %s", len(expired_dates), archive_path)
    return expired_dates
