"""Tests for the catalog table jobs, using Spark's in-memory catalog. Malformed lines are synthetic test data."""

from uuid import uuid4

import pytest

from logweir.jobs.catalog_runs import load_lines_into_table, seed_table, snapshot_table
from logweir.schemas import ACCESS_LOGS, EVENTS, SNAPSHOTS
from tests.builders import at, make_log_lines_df
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def namespace():
    return f"space_{uuid4().hex}"


def test_creates_missing_namespaces_and_tables_and_appends_on_each_run(
    spark, namespace
):
    events_table = f"{namespace}.events"
    snapshots_table = f"{namespace}.snapshots"
    assert_rows_equal(snapshot_table(spark, events_table, snapshots_table), [])
    assert (spark.table(events_table).schema, spark.table(snapshots_table).schema) == (
        EVENTS,
        SNAPSHOTS,
    )
    seed_table(spark, events_table, count=500, seed=4)
    for seconds in 30, 330:
        snapshot_table(spark, events_table, snapshots_table, at(seconds))
    snapshots_df = spark.table(snapshots_table).select(
        "snapshot_at", "count_all", "max_digit"
    )
    assert_rows_equal(snapshots_df, [(at(60), 500, 9), (at(360), 500, 9)] * 26)


def test_appends_events_by_column_name_and_preserves_existing_rows(spark, namespace):
    spark.sql(f"CREATE NAMESPACE {namespace}")
    spark.sql(
        f"CREATE TABLE {namespace}.events USING orc AS SELECT 0L AS random_digit, 'old' AS random_character"
    )
    appended_df = seed_table(spark, f"{namespace}.events").select(
        "random_digit", "random_character"
    )
    assert_rows_equal(
        spark.table(f"{namespace}.events"), [(0, "old"), *collect_rows(appended_df)]
    )
