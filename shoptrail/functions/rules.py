"""Silver layer validation rules, shared by batch jobs, streams and audits.

Only nulls count as missing: blank IDs and unparseable timestamps or amounts pass validation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, when

# Maps each rule name to its violation condition, in reporting order.
VALIDATION_RULES = {
    "missing_user": "user_id IS NULL",
    "missing_type": "event_type IS NULL",
    "missing_product": (
        "event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_id IS NULL"
    ),
    "missing_amount": "event_type = 'purchase' AND amount IS NULL",
}


def is_valid() -> Column:
    """Return true if a row passes all rules, otherwise false. Never null."""
    return expr(
        " AND ".join(
            f"NOT ({violation_sql})" for violation_sql in VALIDATION_RULES.values()
        )
    )


def _rule_violation_columns() -> list[Column]:
    return [
        when(expr(violation_sql), name)
        for name, violation_sql in VALIDATION_RULES.items()
    ]


def first_violated_rule() -> Column:
    """Return the name of the first violated rule, or null for a valid row."""
    return coalesce(*_rule_violation_columns())


def violated_rules() -> Column:
    """Return the names of all violated rules as a comma-separated string."""
    return concat_ws(",", *_rule_violation_columns())
