"""A data quality gate for the silver layer, driven entirely by configured rules and thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    when,
)

from shoptrail.operators.frames import union_all
from shoptrail.operators.skew import lookup_join
from shoptrail.plans.bronze import event_layer
from shoptrail.quality.configured import (
    find_threshold_breaches,
    null_counts,
    with_failed_rules,
)
from shoptrail.sources.schemas import BRONZE_SCHEMA, TEXT, columns
from shoptrail.sources.scratch import scratch_scope
from shoptrail.sources.table import DatedTable

LOAD_KEY = ("source_file", "ingestion_timestamp")
GATE_RESULT_SCHEMA = columns(
    BRONZE_SCHEMA, status=TEXT, failed_rules=TEXT, breached_thresholds=TEXT
)
PUBLISHED = "published"


def classify_rows(
    bronze: DataFrame, rules: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Label each row with its status and the ids of any failed rules and breached thresholds.

    If a load breaches a critical threshold, all of its rows are held. In other loads, rows that
    fail a rule are rejected and the rest are published.
    """
    critical_thresholds = thresholds.filter(col("severity") == "critical")
    threshold_ids = array_join(
        sort_array(collect_set("threshold_id")).cast("array<string>"), ","
    )
    breaches = find_threshold_breaches(
        null_counts(bronze, LOAD_KEY), critical_thresholds, LOAD_KEY
    )
    held_loads = breaches.groupBy(*LOAD_KEY).agg(
        threshold_ids.alias("breached_thresholds")
    )
    status = (
        when(isnotnull("breached_thresholds"), "held")
        .when(isnotnull("failed_rules"), "rejected")
        .otherwise(PUBLISHED)
    )
    checked_df = lookup_join(
        with_failed_rules(bronze, rules), held_loads, LOAD_KEY, "left"
    )
    return checked_df.withColumn("status", status).select(*GATE_RESULT_SCHEMA.names)


class QualityGate:
    """Routes each bronze row to either the silver table or the quarantine table."""

    def __init__(self, spark: SparkSession, silver_path: str, quarantine_path: str):
        self.silver = event_layer(spark, silver_path)
        self.quarantine = DatedTable(spark, quarantine_path, GATE_RESULT_SCHEMA)

    def run(self, bronze_path: str, rules: DataFrame, thresholds: DataFrame) -> None:
        """Revalidate all bronze rows and overwrite the silver and quarantine tables."""
        bronze = event_layer(self.silver.spark, bronze_path)
        bronze.require_columns()
        with scratch_scope():
            classified_df = classify_rows(bronze.read(), rules, thresholds)
            is_published = col("status") == PUBLISHED
            self.quarantine.replace(
                self.quarantine.clustered(classified_df.filter(~is_published))
            )
            self.silver.replace(
                self.silver.clustered(
                    classified_df.filter(is_published).select(*BRONZE_SCHEMA.names)
                )
            )

    def read(self) -> DataFrame:
        published_df = self.silver.read().withColumn("status", lit(PUBLISHED))
        return union_all([self.quarantine.read(), published_df])
