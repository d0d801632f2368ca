"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import queries as analytics
from shoptrail.models import queries as models
from shoptrail.plans import queries as plans
from shoptrail.quality import queries as quality
from shoptrail.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the `queries` modules, keyed by name.

    Each takes a SparkSession and a data directory.
    """
    return {
        name: function
        for module in (plans, analytics, quality, streaming, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
