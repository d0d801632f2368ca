"""Storage and build costs of the data lake, with recommended optimizations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, when, zeroifnull

from shoptrail.functions.ratios import ratio
from shoptrail.functions.times import seconds_between
from shoptrail.operators.frames import run_concurrently, union_all
from shoptrail.plans.bronze import RETENTION_DAYS, event_layer
from shoptrail.plans.gold import StarSchema
from shoptrail.plans.lake import Lake
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.table import SMALL_FILE_BYTES, Table


def cost_report(lake: Lake, run_id: str) -> DataFrame:
    """Report rows, files, bytes and build time per layer, table and ingestion date (null in gold).

    Only file listings and Parquet footers are read. estimated_seconds is not measured per date: it
    is the duration of the layer's stage in the given run, prorated by row count. replaced_bytes,
    reported on a row with a null date, is the size of a table's retained previous versions.
    `advice` is the recommended maintenance action, if any.
    """
    spark = lake.spark
    tables = [
        ("bronze", "events", event_layer(spark, lake.bronze)),
        ("silver", "events", event_layer(spark, lake.silver)),
        *[
            ("gold", name, table)
            for name, table in StarSchema(spark, lake.gold).tables.items()
        ],
    ]
    measures = ("row_count", "file_count", "stored_bytes", "replaced_bytes")
    table_stats = checkpoint(
        union_all(
            run_concurrently(spark, lambda entry: _collect_table_stats(*entry), tables)
        )
        .groupBy("layer", "table_name", "ingestion_date")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in measures])
    )
    stages = lake.run_log(run_id).entries().filter(col("error").isNull())
    duration = seconds_between("started_at", "ended_at").alias("seconds")
    layer_stats = (
        table_stats.groupBy("layer")
        .agg(
            F.sum("row_count").alias("layer_rows"),
            F.max("ingestion_date").alias("newest"),
        )
        .join(stages.select(col("stage").alias("layer"), duration), "layer", "left")
    )
    return table_stats.join(layer_stats, "layer").select(
        *table_stats.columns,
        ratio("stored_bytes", "row_count").alias("bytes_per_row"),
        (col("seconds") * ratio("row_count", "layer_rows")).alias("estimated_seconds"),
        _recommended_action().alias("advice"),
    )


def _recommended_action() -> Column:
    is_past_retention = datediff("newest", "ingestion_date") > RETENTION_DAYS
    has_small_files = ratio("stored_bytes", "file_count") < SMALL_FILE_BYTES
    return (
        when(col("replaced_bytes") > 0, "expire_replaced")
        .when((col("layer") == "bronze") & is_past_retention, "archive")
        .when((col("file_count") > 1) & has_small_files, "compact")
    )


def _collect_table_stats(layer: str, table_name: str, table: Table) -> DataFrame:
    """Return additive table statistics: one row per file, plus one row count per date."""
    reader = table.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
    files = reader.load(str(table.root)).drop("content")
    size_cols = {
        "file_count": lit(1),
        "stored_bytes": col("length"),
        "replaced_bytes": lit(0),
    }
    partition_cols = [
        column for column in table.schema.names if column == "ingestion_date"
    ]
    row_counts = (
        table.read().groupBy(*partition_cols).agg(count("*").alias("row_count"))
    )
    stats_dfs = [files.withColumns(size_cols), row_counts]
    if replaced_dirs := table.replaced_folders():
        replaced_files = reader.option("recursiveFileLookup", True).load(
            [str(path) for path in replaced_dirs]
        )
        stats_dfs.append(replaced_files.select(col("length").alias("replaced_bytes")))
    return union_all(stats_dfs).withColumns(
        {"layer": lit(layer), "table_name": lit(table_name)}
    )
