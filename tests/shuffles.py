"""Helpers for inspecting shuffles in a physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def hash_shuffles(df: DataFrame) -> list[tuple[str, int]]:
    """Return the keys (as a string) and partition count of each hash shuffle in the plan of `df`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\),", plan.getvalue()
    )
    return [
        (re.sub(r"#\d+L?", "", keys), int(num_partitions))
        for keys, num_partitions in exchanges
    ]
