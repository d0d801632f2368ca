from datetime import date, timedelta

import pytest

from shoptrail.operators.dates import on_dates, without_dates

NEW_YEAR = date(2025, 1, 1)
STORED_DATES = [date.min, *(NEW_YEAR + timedelta(n) for n in range(5)), date.max, None]
DATE_FILTER_CASES = {
    "none": [],
    "without gaps": STORED_DATES[1:4] * 2,
    "with gaps": [date.min, STORED_DATES[2], STORED_DATES[4], date.max],
    "very many": [NEW_YEAR + timedelta(2 * n) for n in range(200_000)],
}


@pytest.mark.parametrize("dates", DATE_FILTER_CASES.values(), ids=DATE_FILTER_CASES)
def test_date_filters_include_or_exclude_listed_dates(spark, dates):
    df = spark.createDataFrame(list(enumerate(STORED_DATES)), "number int, day date")
    filter_dates = set(dates)
    for filter_fn, is_listed in ((on_dates, True), (without_dates, False)):
        expected = [
            (n, day)
            for n, day in enumerate(STORED_DATES)
            if (day in filter_dates) == is_listed
        ]
        assert sorted(map(tuple, filter_fn(df, "day", dates).collect())) == expected
