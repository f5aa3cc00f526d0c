"""Jobs that seed the event table and maintain its snapshots."""

import logging
import random
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logweir.functions.times import Rounding
from logweir.operators.events import (
    aggregate_character_stats,
    generate_events,
    build_snapshot,
)
from logweir.operators.snapshot_history import get_latest_per_character
from logweir.schemas import EVENTS, SNAPSHOTS
from logweir.sources.keyed_tables import KeyedTable
from logweir.sources.tables import Table
from logweir.sources.workspace import cached

logger = logging.getLogger(__name__)

SEED_BATCH_SIZE = 20


def seed_events(
    spark: SparkSession,
    table: str,
    count: int = SEED_BATCH_SIZE,
    seed: int | None = None,
) -> DataFrame:
    """Append ``count`` random events to the event table and return them.

    Deterministic for a given seed. If none is given, a random seed is generated and logged.
    """
    seed = random.getrandbits(63) if seed is None else seed
    events = generate_events(spark, count, seed)
    Table(spark, table, EVENTS).append(events)
    logger.info("appended %d events with seed %d to %s", count, seed, table)
    return events


def append_snapshot(
    stats: DataFrame,
    table: Table,
    batch_id: str,
    as_of: datetime | None = None,
    rounding: Rounding = "nearest",
) -> DataFrame:
    """Append a snapshot of cached ``aggregate_character_stats`` output once per batch and return the stored rows."""
    snapshot = build_snapshot(stats, as_of, rounding)
    table.append_once(snapshot.hint("rebalance"), batch_id)
    return table.read_batch(batch_id).select(snapshot.columns)


def take_snapshot(
    spark: SparkSession,
    source: str,
    destination: str,
    as_of: datetime | None = None,
    run_id: str | None = None,
    rounding: Rounding = "nearest",
) -> DataFrame:
    """Append a snapshot of all events, stamped with the ``as_of`` minute (default: now), and return it.

    Both tables are created if missing. Every run appends, even if the events are unchanged, unless it reuses
    an earlier ``run_id``. A failed run appends nothing.
    """
    events_table = Table(spark, source, EVENTS).create_if_absent()
    snapshots_table = Table(spark, destination, SNAPSHOTS).create_if_absent()
    with cached(aggregate_character_stats(events_table.read())) as stats:
        return append_snapshot(
            stats, snapshots_table, run_id or uuid4().hex, as_of, rounding
        )


def current_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds only the latest statistics for each character."""
    return KeyedTable(spark, path, SNAPSHOTS, ["event_character"])


def upsert_current(table: KeyedTable, snapshots: DataFrame, batch_id: str) -> None:
    """Upsert each character's latest row from ``snapshots``, unless the stored row is at least as recent."""
    candidates = table.with_stored(get_latest_per_character(snapshots))
    is_newer = col("stored").isNull() | (col("snapshot_at") > col("stored.snapshot_at"))
    table.upsert(candidates.filter(is_newer), batch_id)
