"""Tests comparing every query that has a SQL equivalent with its DuckDB result."""

import pytest

from logweir.plans.plain_sql import SQL_FOLDER, build_sql
from logweir.plans.registry import get_named_queries
from tests.comparing import assert_matches_sql

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if (SQL_FOLDER / f"{name}.sql").exists()
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), build_sql(name), data_dir)
