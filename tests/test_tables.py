"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from logweir.schemas import EVENTS
from logweir.sources import workspace
from logweir.sources.filesystem import FileSystem
from logweir.sources.keyed_tables import KeyedTable
from logweir.sources.tables import Table
from tests.builders import make_dataframe
from tests.comparing import assert_rows_equal
from tests.faults import SimulatedCrash, crash_on_call


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "events"), EVENTS)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "keyed"), EVENTS, ["random_character"], max_changes=2
    )


def make_failing_df(spark):
    digit = when(col("id") == 7, raise_error("broken row")).otherwise(col("id"))
    return spark.range(8).select(
        lit("x").alias("random_character"), digit.alias("random_digit")
    )


def test_empty_table_schema_is_readable_from_parquet(spark, table):
    assert_rows_equal(table.read(), [])
    table.create_if_absent()
    assert spark.read.parquet(table.path).schema == EVENTS


def test_create_if_absent_leaves_existing_files_unchanged(spark, table):
    table.append(make_dataframe(spark, [("a", 1)], EVENTS))
    files_before = sorted(Path(table.path).iterdir())
    table.create_if_absent()
    assert sorted(Path(table.path).iterdir()) == files_before


def test_append_by_name_and_by_position_preserves_duplicates(spark, table):
    table.append(
        spark.sql("SELECT 1 AS random_digit, 'a' AS random_character, 'x' AS other")
    )
    table.append(spark.sql("SELECT 'a' AS letter, 1 AS number"), by_name=False)
    assert_rows_equal(spark.read.parquet(table.path), [("a", 1), ("a", 1)])


def test_failed_appends_add_no_rows_and_can_be_retried(spark, table):
    for append in (table.append, lambda df: table.append_once(df, "first")):
        with pytest.raises(SparkRuntimeException):
            append(make_failing_df(spark))
    assert_rows_equal(table.read(), [])
    table.append_once(make_dataframe(spark, [("a", 1)], EVENTS), "first")
    assert_rows_equal(table.read(), [("a", 1)])


@pytest.mark.parametrize("files", [4, 80])
def test_named_batch_is_written_exactly_once_after_interrupted_publish(
    spark, table, files
):
    rows = [("a", digit) for digit in range(800)]
    with crash_on_call(FileSystem, "move", 2), pytest.raises(SimulatedCrash):
        table.append_once(
            make_dataframe(spark, rows, EVENTS).repartition(files), "first"
        )
    for _ in range(2):
        table.append_once(make_dataframe(spark, [("other", 0)], EVENTS), "first")
    table.append_once(make_dataframe(spark, [("b", 1)], EVENTS), "first-and-more")
    assert_rows_equal(spark.read.parquet(table.path), [*rows, ("b", 1)])
    assert_rows_equal(table.read_batch("first"), rows)


@pytest.mark.parametrize("name", ["", "../up", "_hidden", "a.b", "a*"])
def test_rejects_unsafe_batch_names(spark, table, name):
    with pytest.raises(ValueError, match="batch name"):
        table.append_once(make_dataframe(spark, [], EVENTS), name)


def test_upsert_merges_by_key_and_ignores_replayed_batch(spark, keyed):
    keyed.upsert(make_dataframe(spark, [("a", 1), (None, 1)], EVENTS), "one")
    keyed.upsert(make_dataframe(spark, [("b", 2), (None, 2)], EVENTS), "two")
    keyed.upsert(make_dataframe(spark, [("a", 9)], EVENTS), "one")
    assert_rows_equal(
        keyed.read_with_outcome("two"),
        [("a", 1, "kept"), ("b", 2, "inserted"), (None, 2, "updated")],
    )
    assert_rows_equal(
        keyed.read_with_outcome("one"), [("a", 1, "inserted"), (None, 1, "inserted")]
    )


def test_compaction_preserves_deletes_and_batch_names(spark, keyed):
    changes = [
        ("a", 1),
        ("b", 1),
        ("a", None),
        ("c", 1),
        ("b", 2),
        ("c", None),
        ("c", 3),
    ]
    for batch_id, change in list(enumerate(changes)) * 2:
        keyed.upsert(
            make_dataframe(spark, [change], EVENTS),
            f"b{batch_id}",
            delete_if=col("random_digit").isNull(),
        )
    assert_rows_equal(keyed.read(), [("b", 2), ("c", 3)])
    assert_rows_equal(
        keyed.read_with_outcome("b6"), [("b", 2, "kept"), ("c", 3, "inserted")]
    )
    assert len({Path(file).parent for file in keyed.read().inputFiles()}) <= 3


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, keyed):
    keyed.upsert(make_dataframe(spark, [("a", 1)], EVENTS), "one")
    with crash_on_call(FileSystem, "touch", 1), pytest.raises(SimulatedCrash):
        keyed.upsert(make_dataframe(spark, [("a", 2)], EVENTS), "two")
    assert_rows_equal(keyed.read(), [("a", 1)])
    keyed.upsert(make_dataframe(spark, [("a", 3)], EVENTS), "two")
    assert_rows_equal(keyed.read(), [("a", 3)])


def make_stub_session(master, shared_folder):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=spark_context,
        conf={workspace.SHARED_FOLDER_SETTING: shared_folder},
    )


def test_cluster_requires_shared_folder_setting():
    assert (
        workspace.get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(make_stub_session("yarn", None))


def test_scratch_scope_removes_only_tables_created_inside_it(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        inner_file = workspace.materialize(spark.range(3)).inputFiles()[0]
    assert not FileSystem(spark, inner_file).exists(inner_file)
    assert outer_df.count() == 3
