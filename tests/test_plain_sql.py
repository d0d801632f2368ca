"""Test that every query with a plain SQL equivalent matches that SQL's result in DuckDB."""

import pytest

from shoptrail.catalog import discover_queries
from shoptrail.plain_sql import plain_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if plain_sql(query)
}

pytestmark = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL
)


def test_matches_sql_on_sample_data(spark, test_data, query):
    data_dir = str(test_data / "sf0.001")
    assert_matches_sql(query(spark, data_dir), query, data_dir)


@pytest.mark.usefixtures("as_if_large", "far_from_utc")
def test_matches_sql_on_edge_cases_with_hot_keys_split(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), query, awkward_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), query, empty_dir)
