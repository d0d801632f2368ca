from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from shoptrail.functions.parsing import parse_amount, parse_time
from shoptrail.functions.ratios import percent, rounded_percent, rounded_ratio
from shoptrail.functions.rules import violated_rules, first_violated_rule, is_valid
from shoptrail.functions.times import add_days_clamped, utc_date
from tests.compare import collect_sorted_rows
from tests.samples import event, make_df

# The malformed values in both sets of test cases are synthetic.
TIMESTAMP_CASES = {
    "2025-01-31": datetime(2025, 1, 31),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "  2025-01-31T10:22:05.1 ": datetime(2025, 1, 31, 10, 22, 5, 100000),
    "2025-01-31 10:22:05.123456Z": datetime(2025, 1, 31, 10, 22, 5, 123456),
    "2025-01-01T03:00:00+05:30": datetime(2024, 12, 31, 21, 30),
    "2024-02-29T23:00:00-05:00 ": datetime(2024, 3, 1, 4),
    "9999-12-31T12:00:00-05:00": datetime(9999, 12, 31, 17),
    "9999-12-31T23:59:59-05:00": None,
    "0001-01-01T00:00:00+01:00": None,
    "2025-02-29": None,
    "2025-01-31 24:00:00": None,
    "2025-01-31 10:22:05.1234567": None,
    "2025-01-31 10:22:05 Europe/Paris": None,
    "2025-01-31 10:22:05\n": None,
    "\t2025-01-31": None,
    "0000-00-00 00:00:00": None,
    "31/01/2025 10:22": None,
    "10:22:05": None,
    "now": None,
    "": None,
    None: None,
}

AMOUNT_CASES = {
    "12": "12.00",
    " +0.5 ": "0.50",
    "1.005": "1.01",
    "-1.005": "-1.01",
    "1.004" + "9" * 50: "1.00",
    "0" * 50 + "7": "7.00",
    "9999999999999999.99": "9999999999999999.99",
    "9999999999999999.995": None,
    "12,50": None,
    "€10.00": None,
    "10\t": None,
    "NaN": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_timestamp_parsing_ignores_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    df = make_df(spark, zip(TIMESTAMP_CASES), "text string")
    assert (
        dict(collect_sorted_rows(df.select("text", parse_time("text"))))
        == TIMESTAMP_CASES
    )


def test_amounts_are_rounded_to_cents_or_null_if_invalid(spark):
    df = make_df(spark, zip(AMOUNT_CASES), "text string")
    assert (
        dict(
            collect_sorted_rows(df.select("text", parse_amount("text").cast("string")))
        )
        == AMOUNT_CASES
    )


@pytest.mark.usefixtures("far_from_utc")
def test_dates_are_extracted_in_utc(spark):
    dates = {
        "1969-12-31 23:59:59.9": date(1969, 12, 31),
        "2025-01-01": date(2025, 1, 1),
    }
    df = make_df(spark, zip(dates), "text string")
    assert (
        dict(collect_sorted_rows(df.select("text", utc_date(parse_time("text")))))
        == dates
    )


def test_date_arithmetic_clamps_to_min_and_max_dates():
    assert add_days_clamped(date(2024, 2, 28), 2) == date(2024, 3, 1)
    assert (add_days_clamped(date.min, -1), add_days_clamped(date.max, 1)) == (
        date.min,
        date.max,
    )


def test_ratios_round_once_and_half_away_from_zero(spark):
    decimal_strings = [
        "0",
        "1",
        "2.01",
        "-2.01",
        "201",
        "49999999.99",
        "123456789012.35",
        "1e20",
    ]
    numerators = map(Decimal, decimal_strings)
    pairs_df = make_df(
        spark, product(numerators, [1, 2, 3, 8, 200, 10**10]), "n decimal(28,2), d long"
    )
    for numerator, divisor, rounded in collect_sorted_rows(
        pairs_df.select("*", rounded_ratio("n", "d"))
    ):
        assert rounded == float(
            (numerator / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_ratios_are_null_on_division_by_zero(spark):
    one, zero = lit(1), col("id")
    ratios_df = spark.range(1).select(percent(one, zero), rounded_percent(one, zero))
    assert collect_sorted_rows(ratios_df) == [(None, None)]


def test_rules_treat_only_null_as_missing_and_match_event_types_exactly(spark):
    cases = [
        (event(), ""),
        (event("", " "), ""),
        (event("ann", "Purchase"), ""),
        (event("ann", "purchase", product_id="", amount="n/a"), ""),
        (event("ann", None), "missing_type"),
        (event(None, None), "missing_user,missing_type"),
        (event("ann", "add_to_cart"), "missing_product"),
        (event(None, "purchase"), "missing_user,missing_product,missing_amount"),
    ]
    df = make_df(spark, [row | {"outcome": violations} for row, violations in cases])
    validated_df = df.select(
        "outcome", violated_rules(), first_violated_rule(), is_valid()
    )
    for violations, *actual in collect_sorted_rows(validated_df):
        assert actual == [violations, violations.split(",")[0] or None, not violations]
