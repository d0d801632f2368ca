"""Filter rows by a set of dates.

Faulty clocks can produce arbitrary dates, so the set is joined as a table of epoch days instead of
being inlined in a predicate. The supported date range limits that table to under four million rows.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    explode,
    from_json,
    lit,
    unix_date,
)

EPOCH = date(1970, 1, 1)


def on_dates(rows: DataFrame, column: str, dates: Iterable[date]) -> DataFrame:
    """Return the rows whose `column` is in `dates`.

    The date range filter is pushed down to the scan, and contiguous dates need no join.
    """
    if not (epoch_days := _to_epoch_days(dates)):
        return rows.limit(0)
    min_date, max_date = (date_from_unix_date(lit(epoch_days[i])) for i in (0, -1))
    in_range = rows.filter(col(column).between(min_date, max_date))
    has_gaps = epoch_days[-1] - epoch_days[0] >= len(epoch_days)
    return (
        _join_on_epoch_days(in_range, column, epoch_days, "left_semi")
        if has_gaps
        else in_range
    )


def without_dates(rows: DataFrame, column: str, dates: Iterable[date]) -> DataFrame:
    """Return the rows that `on_dates` filters out, including those with a null date."""
    return _join_on_epoch_days(rows, column, _to_epoch_days(dates), "left_anti")


def _to_epoch_days(dates: Iterable[date]) -> list[int]:
    return sorted({(day - EPOCH).days for day in dates})


def _join_on_epoch_days(
    rows: DataFrame, column: str, epoch_days: list[int], how: str
) -> DataFrame:
    day_col = explode(from_json(lit(str(epoch_days)), "array<int>")).alias("number")
    days_df = rows.sparkSession.range(1, numPartitions=1).select(day_col)
    return rows.join(
        broadcast(days_df), unix_date(rows[column]) == days_df["number"], how
    )
