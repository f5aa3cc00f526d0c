"""Generate character events and aggregate them into snapshots."""

from datetime import datetime
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import char, col, current_timestamp, lit, upper

from logweir.functions.columns import seeded_random_int
from logweir.functions.times import Rounding, timestamp_literal, round_to_minute
from logweir.operators.rows import with_table_totals

MAX_DIGIT = 9


def generate_events(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate ``count`` numbered events, each with a letter a-z and digit 1-9 sampled uniformly and independently."""
    if count < 0:
        raise ValueError(f"cannot generate {count} events")
    letter_index = seeded_random_int(len(ascii_lowercase), seed, lit("letter"), "id")
    return spark.range(count).select(
        col("id").alias("event_no"),
        char(letter_index + ord("a")).alias("random_character"),
        (seeded_random_int(MAX_DIGIT, seed, lit("digit"), "id") + 1).alias(
            "random_digit"
        ),
    )


def with_digit_totals(events: DataFrame) -> DataFrame:
    """Add the table-wide maximum digit and non-null digit count to every event."""
    return with_table_totals(
        events, max_digit=F.max("random_digit"), count_all=F.count("random_digit")
    )


def aggregate_character_stats(events: DataFrame) -> DataFrame:
    """Compute counts, digit sum and maximum digit per upper-cased character. Supports streaming DataFrames."""
    return events.groupBy(upper("random_character").alias("event_character")).agg(
        F.count("*").alias("event_count"),
        F.count("random_digit").alias("digit_count"),
        F.sum("random_digit").alias("sum_digits"),
        F.max("random_digit").alias("max_digit"),
    )


def build_snapshot(
    stats: DataFrame, as_of: datetime | None = None, rounding: Rounding = "nearest"
) -> DataFrame:
    """Build a snapshot from ``aggregate_character_stats`` output, at the minute of ``as_of`` (default: now).

    ``sum_digits`` is per character. ``max_digit`` and ``count_all`` are table-wide, and are computed
    from the aggregated rows to avoid a second scan of the events.
    """
    run_time = current_timestamp() if as_of is None else timestamp_literal(as_of)
    stats_with_totals = with_table_totals(
        stats, max_digit=F.max("max_digit"), count_all=F.sum("digit_count")
    )
    return stats_with_totals.select(
        round_to_minute(run_time, rounding).alias("snapshot_at"),
        "event_character",
        "sum_digits",
        "max_digit",
        "count_all",
    )
