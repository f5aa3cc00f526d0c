"""Queries on ``char_events`` and on its snapshot history, ``aggregated_events``."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from logweir.jobs import snapshots
from logweir.operators import events, snapshot_history
from logweir.operators.rows import with_table_totals
from logweir.sources.datasets import read_table, get_table_path
from logweir.sources.tables import Table
from logweir.sources.workspace import materialize, new_scratch_path

# Use a fixed run timestamp so that dry runs are reproducible.
DRY_RUN_TIME = datetime(2024, 3, 4, 0, 0, 30, tzinfo=UTC)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "char_events")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aggregated_events")


def _copy_to_scratch_table(rows: DataFrame) -> Table:
    table = Table(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "copy"), rows.schema
    )
    table.append(rows)
    return table


def event_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Return the rows one snapshot run appends to the history: digit sums per character, with table-wide totals."""
    # Fail fast if the event table is missing; otherwise the job would create it in the data directory.
    _read_events(spark, data_dir)
    history = _copy_to_scratch_table(_read_history(spark, data_dir))
    return snapshots.take_snapshot(
        spark, get_table_path(data_dir, "char_events"), history.path, as_of
    )


def seed_events(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate enough random events to double the event table, rounded up to whole batches."""
    table = _copy_to_scratch_table(_read_events(spark, data_dir))
    num_batches = max(1, math.ceil(table.read().count() / snapshots.SEED_BATCH_SIZE))
    return snapshots.seed_events(
        spark, table.path, num_batches * snapshots.SEED_BATCH_SIZE, seed
    )


def character_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts, digit sum and maximum digit per upper-cased character."""
    return events.aggregate_character_stats(_read_events(spark, data_dir))


def sum_by_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the digits per upper-cased character."""
    return character_stats(spark, data_dir).select("event_character", "sum_digits")


def max_by_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum digit per upper-cased character."""
    return character_stats(spark, data_dir).select("event_character", "max_digit")


def events_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the global maximum digit and non-null digit count to every event."""
    return events.with_digit_totals(_read_events(spark, data_dir))


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the global maximum digit to every event."""
    return with_table_totals(
        _read_events(spark, data_dir), max_digit=F.max("random_digit")
    )


def global_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the global non-null digit count to every event."""
    return with_table_totals(
        _read_events(spark, data_dir), count_all=count("random_digit")
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table with its declared schema."""
    return _read_events(spark, data_dir)


def snapshot_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-character deltas between consecutive snapshots."""
    return snapshot_history.compute_snapshot_deltas(_read_history(spark, data_dir))


def snapshot_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed, delayed and duplicate runs in the five-minute schedule."""
    return snapshot_history.audit_runs(_read_history(spark, data_dir))


def snapshot_current_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Return the latest metrics per character after upserting the history and then a new snapshot."""
    current = snapshots.current_table(spark, new_scratch_path(spark, "current"))
    snapshots.upsert_current(current, _read_history(spark, data_dir), "history")
    snapshots.upsert_current(
        current,
        events.build_snapshot(materialize(character_stats(spark, data_dir)), as_of),
        "new",
    )
    columns = [
        "event_character",
        "snapshot_at",
        "sum_digits",
        "max_digit",
        "count_all",
        "outcome",
    ]
    return current.read_with_outcome("new").select(columns)
