"""Snapshot, seed and log load jobs for catalog tables. Each job creates any missing tables."""

import random
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.log_loads import parse_access_logs, raise_for_bad_envelope
from logweir.jobs.snapshots import SEED_BATCH_SIZE
from logweir.operators.events import (
    aggregate_character_stats,
    generate_events,
    build_snapshot,
)
from logweir.operators.log_parsing import filter_valid_lines, filter_rejected_lines
from logweir.schemas import ACCESS_LOGS, EVENTS, REJECTS, SNAPSHOTS
from logweir.sources.catalog import CatalogTable
from logweir.sources.workspace import materialize


def seed_table(
    spark: SparkSession,
    table: str,
    count: int = SEED_BATCH_SIZE,
    seed: int | None = None,
) -> DataFrame:
    """Append ``count`` random events to a catalog table and return them. Deterministic for a given seed."""
    events = generate_events(
        spark, count, random.getrandbits(63) if seed is None else seed
    )
    CatalogTable(spark, table, EVENTS).create_if_absent().append(events)
    return events


def snapshot_table(
    spark: SparkSession, source: str, destination: str, as_of: datetime | None = None
) -> DataFrame:
    """Append a snapshot of ``source`` events to ``destination``, stamped with the ``as_of`` minute (default: now)."""
    events_table = CatalogTable(spark, source, EVENTS).create_if_absent()
    snapshot = materialize(
        build_snapshot(
            materialize(aggregate_character_stats(events_table.read())), as_of
        )
    )
    CatalogTable(spark, destination, SNAPSHOTS).create_if_absent().append(snapshot)
    return snapshot


def load_lines_into_table(
    lines: DataFrame,
    table: str,
    rejects_table: str | None = None,
    fail_on_bad_envelope: bool = False,
) -> DataFrame:
    """Insert a bucket's valid access-log lines into a catalog table by column position and return the rejects.

    Rejects are also appended to ``rejects_table``, if given. Not idempotent: every call inserts all lines again.
    """
    spark = lines.sparkSession
    logs_table = CatalogTable(spark, table, ACCESS_LOGS).create_if_absent()
    parsed = materialize(parse_access_logs(lines))
    if fail_on_bad_envelope:
        raise_for_bad_envelope(filter_rejected_lines(parsed))
    if rejects_table:
        CatalogTable(spark, rejects_table, REJECTS).create_if_absent().append(
            filter_rejected_lines(parsed)
        )
    logs_table.append(
        filter_valid_lines(parsed).select(ACCESS_LOGS.names), by_name=False
    )
    return filter_rejected_lines(parsed)
