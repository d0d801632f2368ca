"""The audit job: publish data quality metrics for the stored bronze and gold layers as tables."""

from pyspark.sql import DataFrame

from shoptrail.operators.frames import run_concurrently
from shoptrail.plans.gold import StarSchema
from shoptrail.plans.silver import parse_events, filter_valid_rows
from shoptrail.quality import arrival, configured, lineage, loads, star, validation
from shoptrail.sources.table import publish


def audit_layers(
    bronze: DataFrame,
    gold: StarSchema,
    audits_path: str,
    rules: DataFrame | None = None,
    thresholds: DataFrame | None = None,
    receipts: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write each audit to its own directory under `audits_path` and return the stored tables.

    Audits that require `rules`, `thresholds` or `receipts` run only if that table is provided.
    """
    events = parse_events(filter_valid_rows(bronze))
    dimensions = gold.read()
    facts = dimensions.pop("events")
    audits = {
        "profile": loads.profile(bronze),
        "volumes": loads.volume_alerts(bronze),
        "rule_metrics": validation.rule_metrics(bronze),
        "files": lineage.file_contributions(bronze),
        "revenue_by_load": lineage.revenue_by_load(events),
        "mistimed_events": arrival.mistimed_events(events),
        "out_of_order_sessions": arrival.out_of_order_sessions(events),
        "cardinality": star.cardinality(facts, dimensions),
        "fact_integrity": star.fact_integrity(facts),
        "missing_keys": star.missing_keys(facts, dimensions),
        "session_differences": star.session_differences(facts, dimensions["sessions"]),
    }
    if rules is not None:
        audits["rule_violations"] = configured.rule_violations(bronze, rules)
    if thresholds is not None:
        audits["breaches"] = configured.daily_breaches(bronze, thresholds)
    if receipts is not None:
        audits["file_counts"] = loads.count_validation(bronze, receipts)

    def publish_audit(name: str) -> DataFrame:
        return publish(audits[name], f"{audits_path}/{name}")

    return dict(zip(audits, run_concurrently(gold.spark, publish_audit, audits)))
