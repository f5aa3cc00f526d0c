"""Cumulative snapshots of a growing event table."""

import time
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.jobs.snapshots import append_snapshot
from logweir.operators.events import aggregate_character_stats
from logweir.schemas import EVENTS, LONG, SNAPSHOTS, STRING, build_schema
from logweir.sources.keyed_tables import KeyedTable
from logweir.sources.tables import Table
from logweir.streaming.runner import Schedule, start, watch_table

# Takes an interval and yields the timestamp of each tick when it is due.
Clock = Callable[[timedelta], Iterable[datetime]]

_TOTALS_SCHEMA = build_schema(
    event_character=STRING, digit_count=LONG, sum_digits=LONG, max_digit=LONG
)


def stream_snapshots(
    spark: SparkSession, source: str, destination: str, schedule: Schedule
) -> StreamingQuery:
    """Append a cumulative snapshot after each micro-batch, timestamped with the batch's minute.

    The streaming state holds one row per character, so old events are never reread. Missed intervals are not
    backfilled, and intervals without new events append nothing; use ``run_periodic_snapshots`` to get a
    snapshot for idle intervals too.
    """
    snapshot_table = Table(spark, destination, SNAPSHOTS).create_if_absent()
    stats_df = aggregate_character_stats(watch_table(spark, source, EVENTS, schedule))
    return start(
        stats_df,
        "complete",
        lambda batch_df, batch_id: append_snapshot(batch_df, snapshot_table, batch_id),
        schedule,
    )


def wall_clock(interval: timedelta) -> Iterator[datetime]:
    """Sleep until each interval boundary and yield its timestamp, skipping ticks missed while the caller is busy."""
    interval_seconds = interval.total_seconds()
    while True:
        next_tick = (time.time() // interval_seconds + 1) * interval_seconds
        time.sleep(max(next_tick - time.time(), 0))
        yield datetime.fromtimestamp(next_tick, UTC)


def run_periodic_snapshots(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    interval: timedelta = timedelta(minutes=5),
    clock: Clock = wall_clock,
    state_partitions: int | None = None,
) -> None:
    """Append a cumulative snapshot on every clock tick, even if no new events have arrived.

    On each tick, a streaming query aggregates new events and upserts the per-character totals into a table next
    to its checkpoint. The totals are then appended with a batch ID derived from the tick, so replaying a tick is
    idempotent. Ticks before the first event append nothing, and ticks missed during downtime are not backfilled.
    Returns when the clock is exhausted.
    """
    snapshot_table = Table(spark, destination, SNAPSHOTS).create_if_absent()
    schedule = Schedule(
        f"{checkpoint}/stream", interval=None, state_partitions=state_partitions
    )
    stats_df = aggregate_character_stats(watch_table(spark, source, EVENTS, schedule))
    totals_table = KeyedTable(
        spark, f"{checkpoint}/totals", _TOTALS_SCHEMA, ["event_character"]
    )
    for tick in clock(interval):
        start(stats_df, "update", totals_table.upsert, schedule).awaitTermination()
        append_snapshot(
            totals_table.read(),
            snapshot_table,
            f"tick-{round(tick.timestamp())}",
            as_of=tick,
        )
