"""Persistent log of pipeline stages, also used to resume interrupted runs."""

import json
import logging
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, explode, lag, regexp_extract

from shoptrail.sources.locations import Location

logger = logging.getLogger(__name__)

ENTRY_SCHEMA = (
    "stage string, started_at timestamp, ended_at timestamp, "
    "rows map<string, bigint>, metrics map<string, bigint>, error string"
)
TIMES = ("started_at", "ended_at")
RUN_TIME_FILE = "_run_time"


class StageResult(NamedTuple):
    """Row counts per output table and data quality metrics for a stage."""

    rows: Mapping[str, int]
    metrics: Mapping[str, int] | None = None


def _now() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="milliseconds")


class RunLog:
    """Records each stage attempt as a JSON file with start and end times and a result or error."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def run_time(self, default_time: datetime | None = None) -> datetime:
        """Return the run timestamp, persisted on the first call so a resumed run keeps its date."""
        if not (self.folder / RUN_TIME_FILE).exists():
            self.folder.add_file(
                RUN_TIME_FILE, default_time.isoformat() if default_time else _now()
            )
        return datetime.fromisoformat((self.folder / RUN_TIME_FILE).read_text())

    def run(self, stage: str, job: Callable[[], StageResult]) -> None:
        """Run a stage and log its outcome, skipping it if it has already completed."""
        file_names = self.folder.names()
        if f"{stage}.json" in file_names:
            logger.info("stage %s is already done", stage)
            return
        entry = {"stage": stage, "started_at": _now()}
        try:
            entry.update(job()._asdict())
        except Exception as error:
            entry.update(ended_at=_now(), error=f"{type(error).__name__}: {error}")
            self.folder.add_file(
                f"{stage}-failed-{len(file_names)}.json", json.dumps(entry)
            )
            raise
        entry["ended_at"] = _now()
        self.folder.add_file(f"{stage}.json", json.dumps(entry))
        logger.info("stage %s finished: %s", stage, entry["rows"])

    def entries(self) -> DataFrame:
        """Return all stage attempts, including failed ones."""
        return self.spark.read.schema(ENTRY_SCHEMA).json(str(self.folder))

    def tables(self) -> DataFrame:
        """Return one row per table written by a completed stage."""
        table_counts = explode("rows").alias("table_name", "row_count")
        return self.entries().select("stage", table_counts, "started_at", "ended_at")


def quality_history(spark: SparkSession, runs_path: str) -> DataFrame:
    """Return every metric logged under `runs_path`, with its change from the previous run.

    Runs are numbered by start time. The window functions only process stage-level log records.
    """
    logs = (
        spark.read.schema(ENTRY_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(runs_path)
    )
    run_dir = regexp_extract("_metadata.file_path", "(.*)/", 1).alias("run")
    previous_value = lag("metric_value").over(
        Window.partitionBy("layer", "metric").orderBy("run_no")
    )
    return (
        logs.select("*", run_dir)
        .withColumn("began", F.min("started_at").over(Window.partitionBy("run")))
        .withColumn("run_no", dense_rank().over(Window.orderBy("began", "run")))
        .selectExpr("*", "stage AS layer", "explode(metrics) AS (metric, metric_value)")
        .withColumn("value_change", col("metric_value") - previous_value)
        .select("run_no", "layer", "metric", "metric_value", "value_change", *TIMES)
    )
