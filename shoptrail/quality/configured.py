"""Table-driven data quality checks, whose rules and thresholds can change without code changes."""

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from shoptrail.functions.ratios import percent
from shoptrail.operators.frames import union_all
from shoptrail.sources.schemas import LONG, RAW_FIELDS, TEXT, columns
from shoptrail.sources.scratch import checkpoint, scratch_table

# Larger rule sets are evaluated in multiple passes to keep each query plan small.
RULES_PER_PASS = 250
RULE_RESULT_SCHEMA = columns(
    rule_id=LONG, rule_name=TEXT, checked_rows=LONG, failed_rows=LONG
)


def rule_violations(bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the checked and failed rows for each configured rule.

    Rules are compiled to aggregate expressions, so bronze is scanned without a join. Both counts
    are null for a rule with an unknown field or check kind.
    """

    def count_violations(rule_batch: list[Row]) -> DataFrame:
        results = array(*map(_rule_result, rule_batch)).cast(
            ArrayType(RULE_RESULT_SCHEMA)
        )
        return checkpoint(bronze.agg(results.alias("results"))).select(
            inline("results")
        )

    return union_all(map(count_violations, _batch_rules(rules)))


def with_failed_rules(bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `failed_rules`: each row's failed rule IDs, sorted and comma-separated, or null if none."""
    df = bronze.withColumn("failed_rules", lit(None).cast("string"))
    for batch_index, rule_batch in enumerate(_batch_rules(rules)):
        failed_ids = [
            when(_applicability_condition(rule) & is_violation, str(rule.rule_id))
            for rule in rule_batch
            if (is_violation := _failure_condition(rule)) is not None
        ]
        failed_rules = nullif(concat_ws(",", "failed_rules", *failed_ids), lit(""))
        df = (scratch_table(df) if batch_index else df).withColumn(
            "failed_rules", failed_rules
        )
    return df


def _batch_rules(rules: DataFrame) -> Iterator[list[Row]]:
    """Yield rules in ID order, in batches of up to RULES_PER_PASS. Yields at least one batch."""
    rule_iter = rules.orderBy("rule_id").toLocalIterator()
    yield list(islice(rule_iter, RULES_PER_PASS))
    while rule_batch := list(islice(rule_iter, RULES_PER_PASS)):
        yield rule_batch


def _applicability_condition(rule: Row) -> Column:
    return (
        lit(True)
        if rule.event_types is None
        else _is_in("event_type", rule.event_types)
    )


def _rule_result(rule: Row) -> Column:
    checked_count = failed_count = lit(None)
    if (is_violation := _failure_condition(rule)) is not None:
        is_applicable = _applicability_condition(rule)
        checked_count = count_if(is_applicable)
        failed_count = count_if(is_applicable & is_violation)
    return struct(
        lit(rule.rule_id).alias("rule_id"),
        lit(rule.rule_name).alias("rule_name"),
        checked_count.alias("checked_rows"),
        failed_count.alias("failed_rows"),
    )


def _failure_condition(rule: Row) -> Column | None:
    if rule.field_name not in RAW_FIELDS:
        return None
    match rule.check_kind:
        case "not_null":
            return isnull(rule.field_name)
        case "one_of":
            return isnotnull(rule.field_name) & ~_is_in(
                rule.field_name, rule.allowed_values
            )
        case "max_length":
            return length(rule.field_name) > lit(rule.max_chars)
    return None


def _is_in(field: str, values: Sequence[str | None] | None) -> Column:
    return col(field).isin([value for value in values or () if value is not None])


def null_counts(bronze: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    """Count total rows and each raw field's nulls, per group and event type (`row_type`)."""
    null_aggs = [count_if(isnull(field)).alias(field) for field in RAW_FIELDS]
    grouped = bronze.groupBy(*group_cols, col("event_type").alias("row_type"))
    return grouped.agg(count("*").alias("rows"), *null_aggs)


def find_threshold_breaches(
    counts: DataFrame, thresholds: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum `null_counts` per group and threshold, keeping null rates strictly above the limit."""
    is_applicable = isnull("event_type") | (col("event_type") == col("row_type"))
    return (
        counts.unpivot(
            [*group_cols, "row_type", "rows"], list(RAW_FIELDS), "field_name", "nulls"
        )
        .join(thresholds, "field_name")
        .filter(is_applicable)
        .groupBy("threshold_id", *group_cols, "field_name", "severity", "max_null_pct")
        .agg(F.sum("rows").alias("checked_rows"), F.sum("nulls").alias("null_rows"))
        .filter(col("null_rows") * 100 > col("max_null_pct") * col("checked_rows"))
        .drop("max_null_pct")
    )


def daily_breaches(bronze: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one alert per ingestion date and breached null-rate threshold."""
    alerts = find_threshold_breaches(
        null_counts(bronze, ["ingestion_date"]), thresholds, ["ingestion_date"]
    )
    return alerts.withColumn("null_pct", percent("null_rows", "checked_rows"))
