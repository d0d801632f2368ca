"""The silver layer: the bronze rows that pass validation, with their values unchanged."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, nullif, struct, trim

from shoptrail.functions.events import PARSED_METADATA
from shoptrail.functions.parsing import parse_amount, parse_time
from shoptrail.functions.rules import is_valid
from shoptrail.operators.frames import union_all
from shoptrail.operators.skew import measure_skew, apply_per_key
from shoptrail.plans.bronze import RowCounts, event_layer
from shoptrail.session import bulk_session
from shoptrail.sources.inputs import read_input
from shoptrail.sources.schemas import (
    BRONZE_SCHEMA,
    INT,
    LINEAGE_SCHEMA,
    RAW_FIELDS,
    columns,
)
from shoptrail.sources.table import DatedTable

logger = logging.getLogger(__name__)


def filter_valid_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows of a batch or streaming DataFrame that pass all validation rules."""
    return bronze.filter(is_valid())


def parse_events(silver: DataFrame) -> DataFrame:
    """Parse `timestamp` and `amount` to produce the typed events used by gold and all analyses."""
    return silver.select(
        "user_id",
        "session_id",
        "product_id",
        "event_type",
        parse_amount("amount").alias("amount"),
        "outcome",
        parse_time("event_time").alias("timestamp", metadata=PARSED_METADATA),
        *LINEAGE_SCHEMA.names,
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze_events from `data_dir` and return the valid rows as typed events."""
    return parse_events(filter_valid_rows(read_input(spark, data_dir, "bronze_events")))


def trim_and_validate_rows(bronze: DataFrame) -> DataFrame:
    """Apply stricter validation by first trimming raw fields and converting blanks to null."""
    trimmed_columns = {field: nullif(trim(field), lit("")) for field in RAW_FIELDS}
    return filter_valid_rows(bronze.withColumns(trimmed_columns))


def deduplicate_events(silver: DataFrame) -> DataFrame:
    """Deduplicate on the raw fields, keeping the first arrival and the row count as `copies`.

    Most events are unique, so this avoids sorting whole files before the shuffle. Rows are only
    sorted after the shuffle, in tasks of bounded size.
    """
    return apply_per_key(silver, measure_skew(silver, RAW_FIELDS), _keep_first_arrivals)


def _keep_first_arrivals(silver: DataFrame) -> DataFrame:
    events = silver.groupBy(*RAW_FIELDS).agg(
        F.min(struct(*LINEAGE_SCHEMA.names)).alias("arrival"),
        count("*").alias("copies"),
    )
    return events.select(*RAW_FIELDS, "arrival.*", "copies")


def rebuild_silver(
    spark: SparkSession, bronze_paths: Sequence[str], silver_path: str
) -> RowCounts:
    """Overwrite silver with the valid rows from one or more bronze paths, in a single pass.

    Row counts come from Parquet metadata, which is cheaper than counting rows during the write.
    """
    spark = bulk_session(spark)
    sources = [event_layer(spark, path) for path in bronze_paths]
    for source in sources:
        source.require_columns()
    input_count = sum(source.read().count() for source in sources)
    silver = event_layer(spark, silver_path)
    silver.replace(
        filter_valid_rows(union_all(source.read_clustered() for source in sources))
    )
    counts = RowCounts(input_count, silver.read().count())
    logger.info("silver: read %d rows and kept %d", *counts)
    return counts


def silver_with_runs(spark: SparkSession, silver_path: str) -> DatedTable:
    """Return the silver table with `run_no`, the update that wrote each row (null if rewritten)."""
    return DatedTable(spark, silver_path, columns(BRONZE_SCHEMA, run_no=INT))


def update_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, before: date | None = None
) -> list[date]:
    """Validate and append the bronze partitions missing from silver, and return their dates.

    Each date is processed once, so `before` should exclude any date still receiving loads. Progress
    is tracked in silver itself: every processed date has a partition directory, even if empty.
    Every run increments `run_no`, including runs that find no new data.
    """
    bronze = event_layer(spark, bronze_path)
    silver = silver_with_runs(spark, silver_path)
    bronze.require_columns()
    silver.recover()
    processed_dates = set(silver.folder_dates())
    new_dates = [
        day
        for day in bronze.dates()
        if day not in processed_dates and day < (before or date.max)
    ]
    run_no = 1 + sum(batch.startswith("run-") for batch in silver.applied_batches())
    valid_rows = filter_valid_rows(bronze.read_clustered(new_dates))
    silver.append(valid_rows.withColumn("run_no", lit(run_no)), f"run-{run_no}")
    for day in set(new_dates).difference(silver.folder_dates()):
        silver.folder(day).make_folder()
    logger.info("silver: processed %d new dates", len(new_dates))
    return new_dates


def extract_dates(
    spark: SparkSession, silver_path: str, start_date: date, end_date: date
) -> DataFrame:
    """Read only the ingestion date partitions from `start_date` to `end_date`, inclusive."""
    silver = event_layer(spark, silver_path)
    return silver.read_dates(
        day for day in silver.dates() if start_date <= day <= end_date
    )
