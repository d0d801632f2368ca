"""Parse timestamps and amounts from raw strings. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trim, when

# Accepted formats. Spark's casts alone are too lenient: they parse '10:22:00' using today's date.
TIME_PATTERN = (
    r"^ *+\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)? *+\z"
)
AMOUNT_PATTERN = r"^ *+[+-]?\d++(?:\.\d++)? *+\z"

FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


def parse_time(col_name: str) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC regardless of the session time zone.

    Returns null if the UTC offset moves the timestamp outside the supported date range.
    """
    trimmed_sql = f"trim(`{col_name}`)"
    with_zone_sql = f"""
        CASE WHEN length({trimmed_sql}) = length('yyyy-MM-dd') THEN {trimmed_sql} || 'T00:00:00Z'
             WHEN endswith({trimmed_sql}, 'Z') OR substr({trimmed_sql}, -6, 1) IN ('+', '-') THEN {trimmed_sql}
             ELSE {trimmed_sql} || 'Z'
        END"""
    # Spark is several times slower at parsing strings with a time zone. UTC sessions don't need
    # the suffix, and the optimizer eliminates the unused branch.
    normalized = expr(
        f"if(current_timezone() IN ('UTC', 'Etc/UTC'), `{col_name}`, {with_zone_sql})"
    )
    raw = col(col_name)
    parsed = normalized.try_cast("timestamp")
    bounds = (
        f"TIMESTAMP'{FIRST_DAY}T00:00:00Z'",
        f"TIMESTAMP'{LAST_DAY}T23:59:59.999999Z'",
    )
    is_boundary_date = raw.contains(FIRST_DAY) | raw.contains(LAST_DAY)
    is_in_range = ~is_boundary_date | parsed.between(*map(expr, bounds))
    return when(raw.rlike(TIME_PATTERN) & is_in_range, parsed)


def parse_amount(col_name: str) -> Column:
    """Parse a plain decimal string, rounding half away from zero to two decimal places."""
    raw = col(col_name)
    return when(raw.rlike(AMOUNT_PATTERN), raw.try_cast("decimal(18,2)"))


def is_blank(col_name: str) -> Column:
    """Return true for strings that are empty or only spaces (U+0020), and null for null input."""
    return trim(col_name) == ""
