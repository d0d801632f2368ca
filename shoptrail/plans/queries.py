"""The layer jobs, exposed as queries over an input data directory.

Jobs that write use a new directory under spark.checkpoint.dir and return the stored result.
The input directory is never modified.
"""

from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from shoptrail.analytics.customers import aggregate_activity_by_source
from shoptrail.operators.frames import create_literal_df, run_concurrently
from shoptrail.plans import bronze, gold, incremental, silver
from shoptrail.plans.costs import cost_report
from shoptrail.plans.gate import QualityGate
from shoptrail.plans.lake import Lake
from shoptrail.plans.reporting import control_totals, publish_reports
from shoptrail.plans.restatement import DailyTotals
from shoptrail.plans.retraction import retract_loads
from shoptrail.plans.silver import read_events
from shoptrail.plans.warehouse import export_release
from shoptrail.session import bulk_session
from shoptrail.sources.inputs import (
    input_path,
    last_load_date,
    read_input,
    read_prior_dimensions,
    read_prior_facts,
)
from shoptrail.sources.schemas import GOLD_SCHEMAS, TEXT, columns
from shoptrail.sources.scratch import scratch_folder
from shoptrail.sources.table import DatedTable, Table, distinct_dates, publish

RUN_TIME = datetime(2025, 4, 3, 2, tzinfo=timezone.utc)


def _create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_folder(spark, "lake"))


def _rows_to_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(bulk_session(spark), data_dir, "bronze_events")


def _import_bronze(lake: Lake, data_dir: str) -> DatedTable:
    bronze.import_rows(_rows_to_import(lake.spark, data_dir), lake.bronze)
    return bronze.event_layer(lake.spark, lake.bronze)


def _create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = _create_scratch_lake(spark)
    silver.rebuild_silver(spark, [input_path(data_dir, "bronze_events")], lake.silver)
    return lake


def _writable_copy(df: DataFrame) -> Table:
    table = Table(df.sparkSession, scratch_folder(df.sparkSession, "gold"), df.schema)
    table.replace(df)
    return table


def bronze_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the landing CSV files into bronze and return this run's rows."""
    lake = _create_scratch_lake(spark)
    bronze.ingest_files(
        spark, input_path(data_dir, "landing_lines"), lake.bronze, run_time
    )
    return bronze.event_layer(spark, lake.bronze).read()


def bronze_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze, keeping the latest load per source file and ingestion date."""
    lake = _create_scratch_lake(spark)
    bronze_table = _import_bronze(lake, data_dir)
    bronze.keep_latest_loads(spark, lake.bronze)
    return bronze_table.read()


def bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old bronze partitions, then count rows and source files per date and location."""
    lake = _create_scratch_lake(spark)
    live_table = _import_bronze(lake, data_dir)
    archive_path = f"{lake.path}/archive"
    bronze.archive_old_dates(spark, lake.bronze, archive_path)
    archived_df = (
        bronze.event_layer(spark, archive_path)
        .read()
        .withColumn("location", lit("archive"))
    )
    return (
        archived_df.unionByName(live_table.read().withColumn("location", lit("live")))
        .groupBy("ingestion_date", "location")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("source_files"),
        )
    )


def second_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web and app events into one silver table and return each user's activity by source."""
    lake = _create_scratch_lake(spark)
    bronze.ingest_messages(
        read_input(spark, data_dir, "tracker_messages"), lake.bronze, "app"
    )
    silver.rebuild_silver(
        spark, [input_path(data_dir, "bronze_events"), lake.bronze], lake.silver
    )
    events = silver.parse_events(bronze.event_layer(spark, lake.silver).read())
    return aggregate_activity_by_source(events, bronze.APP_SOURCE)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all of bronze and read it back."""
    return bronze.event_layer(
        spark, _create_lake_with_silver(spark, data_dir).silver
    ).read()


def silver_incremental(
    spark: SparkSession, data_dir: str, held_back: int = 7
) -> DataFrame:
    """Return silver after three incremental runs: older dates, the latest dates, then a no-op."""
    source = input_path(data_dir, "bronze_events")
    target = _create_scratch_lake(spark).silver
    latest_dates = bronze.event_layer(spark, source).dates()[-held_back:]
    for cutoff_date in (min(latest_dates, default=None), None, None):
        silver.update_silver(spark, source, target, cutoff_date)
    return silver.silver_with_runs(spark, target).read()


def silver_by_ingestion_date(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 1, 31),
) -> DataFrame:
    """Write silver, then extract a range of ingestion dates from it."""
    return silver.extract_dates(
        spark, _create_lake_with_silver(spark, data_dir).silver, first, last
    )


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bronze row published, rejected or held using configured rules and thresholds."""
    lake = _create_scratch_lake(spark)
    gate = QualityGate(spark, lake.silver, f"{lake.path}/quarantine")
    rules = read_input(spark, data_dir, "validation_rules")
    thresholds = read_input(spark, data_dir, "quality_thresholds")
    gate.run(input_path(data_dir, "bronze_events"), rules, thresholds)
    return gate.read()


def silver_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver with stricter cleaning: trim whitespace and treat blank values as null."""
    return silver.trim_and_validate_rows(read_input(spark, data_dir, "bronze_events"))


def silver_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent or reloaded silver events, keeping the earliest ingested record."""
    return silver.deduplicate_events(
        silver.filter_valid_rows(read_input(spark, data_dir, "bronze_events"))
    )


def gold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users dimension."""
    return gold.users(read_events(spark, data_dir))


def gold_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sessions dimension."""
    return gold.sessions(read_events(spark, data_dir))


def gold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the products dimension."""
    return gold.products(read_events(spark, data_dir))


def gold_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event type dimension."""
    return gold.event_types(read_events(spark, data_dir))


def gold_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension."""
    return gold.time(read_events(spark, data_dir))


def gold_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, with event ids assigned in timestamp order."""
    return gold.facts(read_events(spark, data_dir))


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and verify the star schema from stored silver, and return each table's row count."""
    lake = _create_scratch_lake(spark)
    # A rebuild scans all of silver, so this copy does not need to be partitioned by date.
    publish(
        silver.filter_valid_rows(read_input(spark, data_dir, "bronze_events")),
        lake.silver,
    )
    metrics = gold.rebuild_gold(spark, lake.silver, lake.gold)
    row_counts = [
        {"table_name": name, "row_count": metrics[name]} for name in GOLD_SCHEMAS
    ]
    return create_literal_df(spark, row_counts, "table_name string, row_count long")


def gold_load_retraction(
    spark: SparkSession, data_dir: str, faulty_date: date = date(2025, 1, 30)
) -> DataFrame:
    """Retract superseded and `faulty_date` loads from silver and gold, and count the changes."""
    lake = _create_lake_with_silver(spark, data_dir)
    gold.rebuild_gold(spark, lake.silver, lake.gold)
    loads = bronze.list_loads(read_input(spark, data_dir, "bronze_events"))
    loads_to_retract = loads.filter(
        col("superseded") | (col("ingestion_date") == faulty_date)
    )
    return retract_loads(loads_to_retract, lake.silver, lake.gold)


def analytics_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven reports from stored gold and return their row counts and control totals."""
    lake = _create_scratch_lake(spark)
    gold.StarSchema(spark, lake.gold).write(read_events(spark, data_dir))
    return control_totals(publish_reports(spark, lake.gold, lake.reports))


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landing CSV files and return the run log of the layer tables."""
    lake = _create_scratch_lake(spark)
    _import_bronze(lake, data_dir)
    log = lake.run(input_path(data_dir, "landing_lines"), run_id="first")
    return log.tables().filter(col("stage") != "reports").drop("stage")


def run_quality_log(
    spark: SparkSession, data_dir: str, held_back: int = 7
) -> DataFrame:
    """Return the quality metrics logged by two runs, before and after loading the latest dates."""
    lake = _create_scratch_lake(spark)
    source_df = _rows_to_import(spark, data_dir)
    latest_dates = distinct_dates(source_df, "ingestion_date")[-held_back:]
    is_new = col("ingestion_date") >= min(latest_dates, default=date.max)
    for run_id, batch_df in (
        ("first", source_df.filter(~is_new)),
        ("second", source_df.filter(is_new)),
    ):
        _build_layers(lake, batch_df, run_id)
    return lake.quality_history()


def _build_layers(lake: Lake, batch_df: DataFrame, run_id: str) -> None:
    log = lake.run_log(run_id)
    log.run("bronze", partial(lake.import_stage, batch_df, run_id))
    log.run("silver", lake.silver_stage)
    log.run("gold", lake.gold_stage)


def _merge_dimension(
    dimension: incremental.ActivityDimension, existing_df: DataFrame, events: DataFrame
) -> DataFrame:
    table = _writable_copy(existing_df)
    dimension.merge_into(table, events, "bronze_events")
    return Table(
        table.spark, str(table.root), columns(existing_df.schema, merge_action=TEXT)
    ).read()


def users_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new events into the existing users dimension and return the result."""
    existing_df = read_input(spark, data_dir, "prior_users")
    return _merge_dimension(
        incremental.USERS, existing_df, read_events(spark, data_dir)
    )


def sessions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new events into the existing sessions dimension and return the result."""
    existing_df = read_input(spark, data_dir, "prior_sessions")
    return _merge_dimension(
        incremental.SESSIONS, existing_df, read_events(spark, data_dir)
    )


def products_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new products to the existing products dimension and return the result."""
    existing_df = read_input(spark, data_dir, "prior_products")
    table = _writable_copy(existing_df)
    incremental.append_new_keys(
        table, gold.products(read_events(spark, data_dir)), "bronze_events"
    )
    unchanged_df = existing_df.withColumn("merge_action", lit("kept"))
    return (
        table.read()
        .join(unchanged_df, "product_id", "left")
        .fillna({"merge_action": "inserted"})
    )


def facts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new events to the existing fact table and return the appended rows."""
    existing_df = read_prior_facts(spark, data_dir)
    table = _writable_copy(existing_df)
    incremental.append_facts(table, read_events(spark, data_dir), "bronze_events")
    return table.read().filter(col("event_id") > incremental.max_event_id(existing_df))


def gold_star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new events into all six existing gold tables and return their row counts."""
    facts = read_prior_facts(spark, data_dir)
    existing_dfs = read_prior_dimensions(spark, data_dir)
    existing_dfs.update(
        events=facts, event_types=gold.event_types(facts), time=gold.time(facts)
    )
    star = gold.StarSchema(spark, _create_scratch_lake(spark).gold)
    run_concurrently(
        spark, lambda name: star.tables[name].replace(existing_dfs[name]), existing_dfs
    )
    incremental.update_star(star, read_events(spark, data_dir), "bronze_events")
    return star.sizes()


def daily_totals_restatement(
    spark: SparkSession, data_dir: str, new_days: int = 7
) -> DataFrame:
    """Write daily totals for older loads, then apply recent loads and return the restatements."""
    events = read_events(spark, data_dir)
    is_new = col("ingestion_date") > last_load_date(spark, data_dir) - timedelta(
        days=new_days
    )
    totals = DailyTotals(spark, scratch_folder(spark, "daily-totals"))
    totals.apply(events.filter(~is_new), "older loads")
    return totals.apply(events.filter(is_new), "latest loads")


def layer_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three layers, then report their bytes, files and build time per ingestion date."""
    lake = _create_scratch_lake(spark)
    _build_layers(lake, _rows_to_import(spark, data_dir), "first")
    return cost_report(lake, "first")


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, export it as a warehouse release, and return the manifest."""
    lake = _create_scratch_lake(spark)
    star = gold.StarSchema(spark, lake.gold)
    star.write(read_events(spark, data_dir))
    return export_release(star, f"{lake.path}/releases/first")
