"""Reports on rows rejected by silver validation and on quality issues in the rows that pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from shoptrail.functions.parsing import parse_amount, parse_time
from shoptrail.functions.rules import violated_rules, first_violated_rule, is_valid


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that fail silver validation, with all violated rules in `reasons`."""
    return bronze.filter(~is_valid()).withColumn("reasons", violated_rules())


def rule_counts() -> list[Column]:
    """Return aggregates counting rejected rows by first violated rule, and issues in valid rows."""
    first_violation = first_violated_rule()
    is_valid_row = is_valid()
    issue_conditions = {
        "null_sessions": col("session_id").isNull(),
        "bad_times": parse_time("event_time").isNull(),
        "bad_amounts": col("amount").isNotNull() & parse_amount("amount").isNull(),
    }
    return [
        count("*").alias("bronze_rows"),
        count_if(first_violation.isin("missing_user", "missing_type")).alias(
            "missing_user_or_type"
        ),
        count_if(first_violation == "missing_product").alias("missing_product"),
        count_if(first_violation == "missing_amount").alias("missing_amount"),
        count_if(is_valid_row).alias("silver_rows"),
        *[
            count_if(is_valid_row & condition).alias(name)
            for name, condition in issue_conditions.items()
        ],
    ]


def rule_metrics(bronze: DataFrame) -> DataFrame:
    """Compute `rule_counts` for each ingestion date."""
    return bronze.groupBy("ingestion_date").agg(*rule_counts())
