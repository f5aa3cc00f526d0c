"""Query, audit and backfill cumulative snapshot histories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    struct,
    upper,
    when,
    zeroifnull,
)

from logweir.functions.times import (
    DAY,
    MINUTE,
    seconds_between,
    time_slot_index,
    slot_start,
)
from logweir.operators.rows import with_table_totals
from logweir.operators.sequences import fill_gaps, with_previous, with_range
from logweir.sources.workspace import materialize

SNAPSHOT_INTERVAL = 5 * MINUTE


def _drop_null_timestamps(history: DataFrame) -> DataFrame:
    return history.filter(col("snapshot_at").isNotNull())


def get_latest_per_character(history: DataFrame) -> DataFrame:
    """Return the latest row for each character. For duplicate runs, keep the row with the highest metrics."""
    latest = F.max(struct("snapshot_at", "count_all", "sum_digits", "max_digit"))
    return (
        _drop_null_timestamps(history)
        .groupBy("event_character")
        .agg(latest.alias("it"))
        .select("event_character", "it.*")
    )


def compute_snapshot_deltas(history: DataFrame) -> DataFrame:
    """Compute each character's change in ``sum_digits`` since its previous snapshot.

    A decrease in ``count_all`` means the source was truncated, so the entire sum counts as new. For duplicate
    runs, the row with the highest metrics is kept.
    """
    deduplicated = (
        _drop_null_timestamps(history)
        .groupBy("snapshot_at", "event_character")
        .agg(F.max(struct("count_all", "sum_digits")).alias("it"))
        .select("snapshot_at", "event_character", "it.*")
    )
    lag_cols = ["snapshot_at", "count_all", "sum_digits"]
    lagged = with_previous(
        deduplicated, ["event_character"], ["snapshot_at"], lag_cols, DAY
    )
    was_reset = coalesce(col("count_all") < col("previous.count_all"), lit(False))
    previous_sum = when(was_reset, 0).otherwise(zeroifnull("previous.sum_digits"))
    return lagged.select(
        "snapshot_at",
        "event_character",
        "sum_digits",
        col("previous.snapshot_at").alias("previous_at"),
        was_reset.alias("was_reset"),
        (zeroifnull("sum_digits") - previous_sum).alias("digits_added"),
    )


def audit_runs(history: DataFrame, interval: int = SNAPSHOT_INTERVAL) -> DataFrame:
    """Classify each scheduled slot as "missed", "ok" or "repeated", and report the delay of its first run."""
    per_character = (
        _drop_null_timestamps(history)
        .groupBy(
            time_slot_index("snapshot_at", interval).alias("slot"), "event_character"
        )
        .agg(count("*").alias("rows"), F.min("snapshot_at").alias("first_at"))
    )
    slots = per_character.groupBy("slot").agg(
        F.sum("rows").alias("row_count"),
        F.max("rows").alias("runs"),
        F.min("first_at").alias("first_at"),
    )
    run_count = zeroifnull("runs")
    start = slot_start("slot", interval)
    return fill_gaps(materialize(slots), "slot").select(
        start.alias("slot_start"),
        zeroifnull("row_count").alias("row_count"),
        run_count.alias("runs"),
        when(run_count == 0, "missed")
        .when(run_count == 1, "ok")
        .otherwise("repeated")
        .alias("outcome"),
        seconds_between(start, "first_at").alias("delay_seconds"),
    )


def backfill_traffic_snapshots(
    logs: DataFrame, interval: int = SNAPSHOT_INTERVAL
) -> DataFrame:
    """Backfill a snapshot of cumulative bytes sent per uppercased HTTP method at every schedule tick.

    Each snapshot covers the requests strictly before its tick. The logs are scanned once: per-tick increments
    are summed into running totals, which are forward-filled over ticks where a method had no new requests.
    """
    increments = materialize(
        logs.filter(col("time_local").isNotNull())
        .groupBy(
            (time_slot_index("time_local", interval) + 1).alias("tick"),
            upper("http_method").alias("http_method"),
        )
        .agg(
            F.sum("body_bytes_sent").alias("bytes"),
            F.max("body_bytes_sent").alias("largest"),
            count("body_bytes_sent").alias("sized"),
        )
    )
    running_window = Window.partitionBy("http_method").orderBy("tick")
    running_totals = with_table_totals(increments, last_tick=F.max("tick")).select(
        "http_method",
        col("tick").alias("since"),
        coalesce(lead("tick").over(running_window) - 1, "last_tick").alias("until"),
        F.sum("bytes").over(running_window).alias("sum_bytes"),
        F.max("largest").over(running_window).alias("largest"),
        F.sum("sized").over(running_window).alias("sized"),
    )
    tick_window = Window.partitionBy("tick")
    return with_range(running_totals, "tick", "since", "until").select(
        slot_start("tick", interval).alias("snapshot_at"),
        "http_method",
        "sum_bytes",
        F.max("largest").over(tick_window).alias("max_bytes"),
        F.sum("sized").over(tick_window).alias("count_all"),
    )
