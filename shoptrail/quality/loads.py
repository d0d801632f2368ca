"""Completeness checks for landing files and the bronze layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    get,
    lag,
    size,
    sort_array,
    when,
)

from shoptrail.functions.events import with_pushdown_barrier
from shoptrail.functions.parsing import is_blank
from shoptrail.functions.ratios import percent
from shoptrail.operators.frames import create_literal_df
from shoptrail.sources.landing import event_lines, field_count
from shoptrail.sources.schemas import RAW_FIELDS


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return CSV lines without exactly seven fields, which ingestion would pad or truncate."""
    with_field_count = event_lines(lines).withColumn(
        "field_count", with_pushdown_barrier(field_count("line_text"))
    )
    field_count_diff = col("field_count") - len(RAW_FIELDS)
    reason = when(field_count_diff < 0, "too_few_fields").otherwise("too_many_fields")
    return with_field_count.filter(field_count_diff != 0).withColumn("reason", reason)


def profile(bronze: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and completeness per raw field in one scan."""
    unpivoted = bronze.unpivot([], list(RAW_FIELDS), "field_name", "value")
    # Add a zero count per field so that every field appears even when the table is empty.
    zero_counts = create_literal_df(
        bronze.sparkSession,
        [{"field_name": field, "count": 0} for field in RAW_FIELDS],
        "field_name: string, value: string, count: bigint",
    )
    value_counts = (
        unpivoted.groupBy("field_name", "value").count().unionByName(zero_counts)
    )
    frequency = col("count")
    field_stats = value_counts.groupBy("field_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(col("value").isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(when(is_blank("value"), frequency).otherwise(0)).alias("blank_count"),
        count("value").alias("distinct_count"),
    )
    non_null_count = col("row_count") - col("null_count")
    return field_stats.withColumn(
        "completeness_pct", percent(non_null_count, "row_count")
    )


def count_validation(bronze: DataFrame, receipts: DataFrame) -> DataFrame:
    """Reconcile per-file row counts with receipts to find missing, partial or duplicate loads."""
    all_counts_known = count("row_count") == count("*")
    declared_counts = (
        receipts.select("receipt_id", "source_file", "row_count")
        .distinct()
        .groupBy("source_file")
        .agg(when(all_counts_known, F.sum("row_count")).alias("declared_rows"))
    )
    loaded_counts = bronze.groupBy("source_file").agg(
        count("*").alias("loaded_rows"),
        count_distinct("ingestion_timestamp").alias("load_count"),
    )
    file_counts = declared_counts.join(loaded_counts, "source_file", "full").fillna(
        0, ["loaded_rows", "load_count"]
    )
    status = (
        when(col("loaded_rows") == 0, "not_loaded")
        .when(col("declared_rows").isNull(), "unverified")
        .when(col("loaded_rows") < col("declared_rows"), "short")
        .when(col("loaded_rows") > col("declared_rows"), "excess")
        .otherwise("ok")
    )
    return file_counts.withColumn("status", status)


def volume_alerts(bronze: DataFrame, lookback: int = 7, factor: int = 2) -> DataFrame:
    """Flag dates whose row count is more than `factor` times above or below the trailing median."""
    # The unpartitioned window only processes one row per date.
    date_window = Window.orderBy("ingestion_date")
    trailing_counts = sort_array(
        collect_list("row_count").over(date_window.rowsBetween(-lookback, -1))
    )
    previous_date = lag("ingestion_date").over(date_window)
    daily_counts = (
        bronze.groupBy("ingestion_date")
        .agg(count("*").alias("row_count"))
        .withColumn("days_since_previous", datediff("ingestion_date", previous_date))
        .withColumn(
            "baseline",
            when(
                size(trailing_counts) == lookback, get(trailing_counts, lookback // 2)
            ),
        )
    )
    status = (
        when(col("baseline").isNull(), "no_baseline")
        .when(col("row_count") * factor < col("baseline"), "drop")
        .when(col("row_count") > col("baseline") * factor, "spike")
        .otherwise("ok")
    )
    return daily_counts.withColumn("status", status)
