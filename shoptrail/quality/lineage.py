"""Data lineage: trace metrics and facts back to their source files and loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from shoptrail.functions.events import is_order, money_sum
from shoptrail.functions.parsing import parse_amount, parse_time
from shoptrail.functions.ratios import percent
from shoptrail.functions.rules import is_valid
from shoptrail.functions.times import MICROS_PER_HOUR, event_date, time_bucket
from shoptrail.operators.frames import null_safe_join, union_all
from shoptrail.operators.ordering import number_duplicates
from shoptrail.operators.skew import measure_skew, apply_per_key
from shoptrail.sources.schemas import FACT_ORDER, LINEAGE_SCHEMA
from shoptrail.sources.scratch import checkpoint

ORIGIN_COLUMNS = (*LINEAGE_SCHEMA.names, "raw_time", "raw_amount")


def file_contributions(bronze: DataFrame) -> DataFrame:
    """Summarize each source file's contribution to bronze and silver per ingestion date."""
    rows = bronze.withColumns(
        {"valid": is_valid(), "timestamp": parse_time("event_time")}
    )
    valid_time = when(col("valid"), col("timestamp"))
    return rows.groupBy("source_file", "ingestion_date").agg(
        count_distinct("ingestion_timestamp").alias("load_count"),
        count("*").alias("bronze_rows"),
        count_if("valid").alias("silver_rows"),
        F.min(valid_time).alias("first_event_time"),
        F.max(valid_time).alias("last_event_time"),
    )


def revenue_by_load(events: DataFrame) -> DataFrame:
    """Return each load's share of daily revenue. Orders with no timestamp get a null date."""
    load_revenue = checkpoint(
        events.filter(is_order())
        .groupBy(event_date(), "source_file", "ingestion_timestamp")
        .agg(count("*").alias("purchases"), money_sum("amount").alias("revenue"))
    )
    daily_revenue = load_revenue.groupBy("event_date").agg(
        money_sum("revenue").alias("day_revenue")
    )
    # Daily totals have one row per date, so they are small enough to broadcast.
    joined = null_safe_join(
        load_revenue, broadcast(daily_revenue), ["event_date"], "inner"
    )
    return joined.withColumn("pct_of_day", percent("revenue", "day_revenue"))


def fact_origins(facts: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the source load, raw time and raw amount per event_id, or nulls if not in silver.

    Facts are matched by value, regardless of how their IDs were assigned. Facts with identical
    values are indistinguishable, so they are paired in ID order with loads in arrival order.
    """
    raw = silver.withColumnsRenamed({"event_time": "raw_time", "amount": "raw_amount"})
    parsed_columns = {
        "timestamp": parse_time("raw_time"),
        "amount": parse_amount("raw_amount"),
    }
    silver_rows = raw.withColumns(parsed_columns).select(
        *FACT_ORDER, *ORIGIN_COLUMNS, lit(False).alias("is_fact")
    )
    fact_rows = facts.select(*FACT_ORDER, "event_id", lit(True).alias("is_fact"))
    # Events for the same user and hour share most string values, so they compress well together.
    rows = union_all([fact_rows, silver_rows]).withColumn(
        "hour", time_bucket("timestamp", MICROS_PER_HOUR)
    )
    return apply_per_key(
        rows, measure_skew(rows, ["user_id", "hour"]), _match_by_sort, _match_by_join
    )


def _match_by_sort(rows: DataFrame) -> DataFrame:
    """Match each fact by sorting it right after the silver row with equal values and `copy_no`."""
    match_window = Window.partitionBy(*FACT_ORDER, "hour")
    is_fact = col("is_fact")
    silver_first_window = match_window.orderBy("is_fact", "event_id", *ORIGIN_COLUMNS)
    running_window = silver_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    copy_no = when(is_fact, count_if(is_fact).over(running_window)).otherwise(
        count("*").over(running_window)
    )
    origin = lag(when(~is_fact, struct(*ORIGIN_COLUMNS))).over(
        match_window.orderBy("copy_no", "is_fact")
    )
    matched = rows.withColumn("copy_no", copy_no).withColumn("origin", origin)
    return matched.filter(is_fact).select("event_id", "origin.*")


def _match_by_join(rows: DataFrame) -> DataFrame:
    """Match like `_match_by_sort`, using extra shuffles so an event's duplicates can span tasks."""
    silver = rows.filter("NOT is_fact").select(*FACT_ORDER, *ORIGIN_COLUMNS)
    facts = rows.filter("is_fact").select(*FACT_ORDER, "event_id")
    numbered_silver = number_duplicates(silver, FACT_ORDER, ORIGIN_COLUMNS)
    numbered_facts = number_duplicates(facts, FACT_ORDER, ["event_id"])
    joined = null_safe_join(
        numbered_facts, numbered_silver, [*FACT_ORDER, "copy_no"], "left"
    )
    return joined.select("event_id", *ORIGIN_COLUMNS)
