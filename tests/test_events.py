"""Tests for event seeding and snapshots."""

import math
from collections import Counter
from datetime import UTC, datetime
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.errors import AnalysisException

from logweir.jobs import snapshots
from logweir.operators.events import generate_events
from logweir.plans import events as queries
from logweir.schemas import EVENTS, SNAPSHOTS
from logweir.sources.tables import Table
from tests.builders import at, make_dataframe
from tests.comparing import assert_rows_equal, records, collect_rows, read_table_records


@pytest.fixture
def paths(spark, tmp_path):
    events = [
        ("a", 2),
        ("A", 3),
        ("b", 9),
        ("b", None),
        ("c", None),
        (None, 4),
        ("ß", 1),
    ]
    Table(spark, str(tmp_path / "events"), EVENTS).append(
        make_dataframe(spark, events, EVENTS)
    )
    return str(tmp_path / "events"), str(tmp_path / "snapshots")


def make_snapshot_rows(seconds):
    return [
        (at(seconds), *row, 9, 5)
        for row in [("A", 5), ("B", 9), ("C", None), (None, 4), ("SS", 1)]
    ]


@pytest.mark.parametrize(
    "seconds, rounding, stamp",
    [
        (29.999, "nearest", 0),
        (30, "nearest", 60),
        (90, "nearest", 120),
        (59, "floor", 0),
    ],
)
def test_snapshot_has_group_sums_global_totals_and_rounded_timestamp(
    spark, paths, seconds, rounding, stamp
):
    assert_rows_equal(
        snapshots.take_snapshot(spark, *paths, at(seconds), rounding=rounding),
        make_snapshot_rows(stamp),
    )


def test_snapshot_appends_unless_run_id_is_repeated(spark, paths):
    for run_id in (None, None, "nightly", "nightly"):
        snapshots.take_snapshot(spark, *paths, at(0), run_id)
    snapshots_df = spark.read.parquet(paths[1])
    assert snapshots_df.schema == SNAPSHOTS
    assert snapshots_df.count() == 3 * len(make_snapshot_rows(0))


def test_snapshot_timestamp_defaults_to_now(spark, paths):
    (snapshot_at,) = {
        row["snapshot_at"] for row in records(snapshots.take_snapshot(spark, *paths))
    }
    assert abs((snapshot_at - datetime.now(UTC)).total_seconds()) < 120


def test_first_run_creates_empty_source_and_destination_tables(spark, tmp_path):
    source = str(tmp_path / "events")
    destination = str(tmp_path / "snapshots")
    assert_rows_equal(snapshots.take_snapshot(spark, source, destination), [])
    assert (
        spark.read.parquet(source).schema,
        spark.read.parquet(destination).schema,
    ) == (EVENTS, SNAPSHOTS)


def test_dry_run_does_not_write_to_data_dir(spark, tmp_path):
    Table(
        spark, str(tmp_path / "aggregated_events.parquet"), SNAPSHOTS
    ).create_if_absent()
    with pytest.raises(AnalysisException, match="char_events"):
        queries.event_snapshot(spark, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 1


def test_upsert_ignores_snapshots_with_equal_or_older_timestamp(spark, tmp_path):
    current_table = snapshots.current_table(spark, str(tmp_path / "current"))
    rows = [(at(60), "A", 1, 2, 3), (at(60), None, 4, 2, 3)]
    stale_rows = [(at(60), None, 9, 9, 9), (at(0), "A", 9, 9, 9)]
    snapshots.upsert_current(
        current_table, make_dataframe(spark, rows, SNAPSHOTS), "one"
    )
    snapshots.upsert_current(
        current_table, make_dataframe(spark, stale_rows, SNAPSHOTS), "two"
    )
    assert_rows_equal(current_table.read(), rows)


def test_seeding_appends_twenty_events_by_default(spark, paths):
    initial_counts = Counter(collect_rows(spark.read.parquet(paths[0])))
    new_rows = [row[1:] for row in collect_rows(snapshots.seed_events(spark, paths[0]))]
    assert len(new_rows) == 20
    assert Counter(
        collect_rows(spark.read.parquet(paths[0]))
    ) == initial_counts + Counter(new_rows)


def test_seed_query_row_count_scales_with_table_size(spark, data_dir):
    row_count = len(read_table_records(data_dir, "char_events"))
    assert_rows_equal(
        queries.seed_events(spark, data_dir).select("event_no"),
        zip(range(math.ceil(row_count / 20) * 20)),
    )


def test_letters_and_digits_are_uniform_and_independent(spark):
    def assert_uniform(samples, expected_values):
        counts = Counter(samples)
        expected = counts.total() / len(counts)
        assert set(counts) == set(expected_values)
        assert all(
            abs(observed - expected) < 5 * math.sqrt(expected)
            for observed in counts.values()
        )

    _, letters, digits = zip(*collect_rows(generate_events(spark, 200_000, seed=3)))
    assert_uniform(letters, ascii_lowercase)
    assert_uniform(digits, range(1, 10))
    assert_uniform(zip(letters, digits), product(ascii_lowercase, range(1, 10)))


def test_events_depend_on_seed_but_not_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    expected = collect_rows(generate_events(spark, 100, seed=1))
    assert_rows_equal(generate_events(other_session, 100, seed=1), expected)
    assert collect_rows(generate_events(spark, 100, seed=2)) != expected
