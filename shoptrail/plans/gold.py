"""The gold layer: a star schema with five dimensions and the sequentially keyed `events` facts."""

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    dayofweek,
    isnotnull,
    lit,
    month,
    when,
    year,
)

from shoptrail.functions.events import SESSION_KEYS
from shoptrail.functions.times import is_weekend, utc_date
from shoptrail.operators.frames import run_concurrently, union_all
from shoptrail.operators.ordering import add_row_numbers
from shoptrail.plans.bronze import event_layer
from shoptrail.plans.silver import parse_events
from shoptrail.quality.star import DIMENSION_KEYS, verify_star
from shoptrail.session import bulk_session
from shoptrail.sources.schemas import FACT_ORDER, GOLD_SCHEMAS
from shoptrail.sources.table import Table

logger = logging.getLogger(__name__)


def users(events: DataFrame) -> DataFrame:
    """Return each user's first and last activity. total_events excludes null session ids."""
    return events.groupBy("user_id").agg(
        F.min("timestamp").alias("first_seen_date"),
        F.max("timestamp").alias("last_seen_date"),
        count("session_id").alias("total_events"),
    )


def sessions(events: DataFrame, *more_aggregates: Column) -> DataFrame:
    """Return each session's start, end and event count. Null session ids form one row per user."""
    return events.groupBy(*SESSION_KEYS).agg(
        F.min("timestamp").alias("session_start_time"),
        F.max("timestamp").alias("session_end_time"),
        count("*").alias("session_event_count"),
        *more_aggregates,
    )


def users_from_sessions(sessions_df: DataFrame) -> DataFrame:
    """Roll up `sessions` into `users`, which scans far fewer rows than aggregating the events."""
    event_count = when(isnotnull("session_id"), col("session_event_count")).otherwise(0)
    return sessions_df.groupBy("user_id").agg(
        F.min("session_start_time").alias("first_seen_date"),
        F.max("session_end_time").alias("last_seen_date"),
        F.sum(event_count).alias("total_events"),
    )


def products(events: DataFrame) -> DataFrame:
    """Return the distinct non-null product ids across all event types."""
    return events.select("product_id").dropna().distinct()


def event_types(events: DataFrame) -> DataFrame:
    """Return the distinct non-null event types, including unrecognized ones."""
    return events.select("event_type").dropna().distinct()


def time(events: DataFrame) -> DataFrame:
    """Return the UTC calendar attributes of each distinct timestamp, including null."""
    day = utc_date("timestamp")
    return (
        events.select("timestamp")
        .distinct()
        .select(
            "timestamp",
            year(day).alias("year"),
            month(day).alias("month"),
            dayofmonth(day).alias("day_of_month"),
            dayofweek(day).alias("day_of_week"),
            when(is_weekend(dayofweek(day)), 1).otherwise(0).alias("is_weekend"),
        )
    )


def facts(events: DataFrame, first_id: int = 1) -> DataFrame:
    """Build the fact table, assigning consecutive event ids from `first_id` in FACT_ORDER."""
    facts_df = events.select(*FACT_ORDER)
    numbered_df = add_row_numbers(
        facts_df, FACT_ORDER, "event_id", first_id, facts_df.count()
    )
    return numbered_df.select(*GOLD_SCHEMAS["events"].names)


DIMENSIONS = {
    "users": users,
    "sessions": sessions,
    "products": products,
    "event_types": event_types,
    "time": time,
}


class StarSchema:
    """The six gold tables, each stored as a Parquet directory under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = {
            name: Table(spark, f"{path}/{name}", GOLD_SCHEMAS[name])
            for name in GOLD_SCHEMAS
        }

    def write(self, events: DataFrame, batch_ids: Iterable[str] = ()) -> None:
        """Overwrite all six tables, deriving the dimensions from the stored, already typed facts.

        `batch_ids` lists the batches included in `events`, so that incremental updates skip them.
        """
        metadata = {"build": uuid.uuid4().hex, "batch_ids": list(batch_ids)}
        self.tables["events"].replace(facts(events), **metadata)
        run_concurrently(
            self.spark, self._derive, [name for name in DIMENSIONS if name != "users"]
        )

    def _derive(self, name: str) -> None:
        """Write a dimension derived from the stored facts. Users are rolled up after sessions."""
        self.write_dimension(name, DIMENSIONS[name](self.tables["events"].read()))
        if name == "sessions":
            self.write_dimension("users", users_from_sessions(self.tables[name].read()))

    def write_dimension(self, name: str, df: DataFrame) -> None:
        """Overwrite a dimension. Each file is sorted by key so that lookups can skip row groups."""
        self.tables[name].replace(df.sortWithinPartitions(*DIMENSION_KEYS[name]))

    def was_built_with(self, batch_id: str) -> bool:
        return batch_id in self.tables["events"].note().get("batch_ids", ())

    def read(self) -> dict[str, DataFrame]:
        return {name: table.read() for name, table in self.tables.items()}

    def register_views(self) -> dict[str, DataFrame]:
        """Register temp views and return the tables. `time`, a SQL keyword, becomes time_dim."""
        tables = self.read()
        for name, df in tables.items():
            df.createOrReplaceTempView("time_dim" if name == "time" else name)
        return tables

    def sizes(self) -> DataFrame:
        """Return (table_name, row_count) for each stored table."""
        return union_all(
            df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
            for name, df in self.read().items()
        )


def build_star(
    events: DataFrame, gold_path: str, batch_ids: Iterable[str] = ()
) -> dict[str, int]:
    """Write the star schema for `events` and return the metrics from `verify_star`."""
    star = StarSchema(events.sparkSession, gold_path)
    star.write(events, batch_ids)
    metrics = verify_star(star.read())
    logger.info("gold: wrote and verified %s", gold_path)
    return metrics


def rebuild_gold(
    spark: SparkSession, silver_path: str, gold_path: str
) -> dict[str, int]:
    """Rebuild gold from the full silver table and record the ingestion dates it covers."""
    silver = event_layer(bulk_session(spark), silver_path)
    silver.require_columns()
    dates = [day.isoformat() for day in silver.dates()]
    return build_star(parse_events(silver.read()), gold_path, dates)
