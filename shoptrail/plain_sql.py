"""Reference implementations of the queries in plain DuckDB SQL, not optimised for scale.

Each query's SQL is in `sql/<query>.sql` next to its module, and the tests compare the two results.
Statements can use the input tables and the relations defined in `plans/sql/layers.sql`.
"""

from collections.abc import Callable
from importlib.resources import files


def plain_sql(query: Callable) -> str | None:
    """Return the full SQL statement for a function in a `queries` module, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    query_file = files(package) / "sql" / f"{query.__name__}.sql"
    if not query_file.is_file():
        return None
    layers_file = files("shoptrail.plans") / "sql" / "layers.sql"
    return f"{layers_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
