"""Exact order statistics for groups of any size.

Spark's `median` and `percentile` collect a group's values in one task. Here the occurrences of each
value are counted first, and a cumulative sum of those counts locates the requested positions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from shoptrail.operators.ordering import (
    PrecedingAggregate,
    GroupAggregate,
    add_window_measures,
)
from shoptrail.operators.skew import measure_skew
from shoptrail.sources.scratch import checkpoint


def ranked_values(
    rows: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct non-null value, as input to `value_at` and `median`.

    `ties` counts the rows with that value, `below` those with a smaller one and `total` all rows
    of the group. Additional `aggregates` are computed over the tied rows.
    """
    non_null = rows.filter(col(value_col).isNotNull())
    counts = checkpoint(
        non_null.groupBy(*keys, value_col).agg(count("*").alias("ties"), *aggregates)
    )
    return add_window_measures(
        counts,
        measure_skew(counts, keys),
        [value_col],
        below=PrecedingAggregate(F.sum, "ties"),
        total=GroupAggregate(F.sum, "ties"),
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate `ranked_values` output to the group's value at a 1-based position."""
    contains_position = (col("below") < position) & (
        position <= col("below") + col("ties")
    )
    return F.max(when(contains_position, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate `ranked_values` output to the middle value, or the mean of the middle two."""
    lower = expr("(total + 1) div 2")
    upper = expr("total div 2 + 1")
    return (value_at(value_col, lower) + value_at(value_col, upper)) / 2
