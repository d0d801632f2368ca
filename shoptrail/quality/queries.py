"""Queries that run the data quality checks against a data directory.

Quarantined rows and alerts are written to a new directory under spark.checkpoint.dir and read back.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import gold
from shoptrail.plans.silver import read_events, filter_valid_rows
from shoptrail.quality import arrival, configured, lineage, loads, star, validation
from shoptrail.sources.inputs import read_input, read_prior_dimensions, read_prior_facts
from shoptrail.sources.scratch import scratch_folder
from shoptrail.sources.table import publish


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_events")


def bronze_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landing CSV lines that have too few or too many fields."""
    malformed = loads.malformed_lines(read_input(spark, data_dir, "landing_lines"))
    return publish(malformed, scratch_folder(spark, "quarantine"))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field for nulls, blanks, distinct values and completeness."""
    return loads.profile(_read_bronze(spark, data_dir))


def bronze_count_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's loaded row count with its upload receipts."""
    receipts = read_input(spark, data_dir, "upload_receipts")
    return loads.count_validation(_read_bronze(spark, data_dir), receipts)


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ingestion date's row count with the median of the previous seven dates."""
    return loads.volume_alerts(_read_bronze(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows that fail validation, with their rejection reasons."""
    rejected = validation.rejected_rows(_read_bronze(spark, data_dir))
    return publish(rejected, scratch_folder(spark, "quarantine"))


def silver_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows, valid rows and remaining quality issues per ingestion date."""
    return validation.rule_metrics(_read_bronze(spark, data_dir))


def configured_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each rule in validation_rules."""
    rules = read_input(spark, data_dir, "validation_rules")
    return configured.rule_violations(_read_bronze(spark, data_dir), rules)


def dq_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for each ingestion date and breached threshold in quality_thresholds."""
    thresholds = read_input(spark, data_dir, "quality_thresholds")
    breaches = configured.daily_breaches(_read_bronze(spark, data_dir), thresholds)
    return publish(breaches, scratch_folder(spark, "alerts"))


def gold_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored dimension's cardinality with the foreign keys in the stored facts."""
    dimensions = read_prior_dimensions(spark, data_dir)
    return star.cardinality(read_prior_facts(spark, data_dir), dimensions)


def gold_fact_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored facts have unique, gapless IDs and pass silver validation."""
    return star.fact_integrity(read_prior_facts(spark, data_dir))


def gold_fk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the stored facts that have no matching dimension row."""
    dimensions = read_prior_dimensions(spark, data_dir)
    return star.missing_keys(read_prior_facts(spark, data_dir), dimensions)


def gold_sessions_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored sessions with the stored facts and return the mismatches."""
    sessions = read_input(spark, data_dir, "prior_sessions")
    return star.session_differences(read_prior_facts(spark, data_dir), sessions)


def lineage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each source file contributed to bronze and silver."""
    return lineage.file_contributions(_read_bronze(spark, data_dir))


def revenue_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily revenue by source load."""
    return lineage.revenue_by_load(read_events(spark, data_dir))


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each fact row to its source load and raw values."""
    facts = publish(
        gold.facts(read_events(spark, data_dir)), scratch_folder(spark, "facts")
    )
    return lineage.fact_origins(facts, filter_valid_rows(_read_bronze(spark, data_dir)))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that arrived over a day late or were future-dated at ingestion."""
    return arrival.mistimed_events(read_events(spark, data_dir))


def out_of_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose events were ingested out of event-time order."""
    return arrival.out_of_order_sessions(read_events(spark, data_dir))
