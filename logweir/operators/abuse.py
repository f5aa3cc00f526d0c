"""Rule-based abuse detection: request floods, vulnerability scans and brute-force attempts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    unix_micros,
    when,
)

from logweir.functions.columns import most_frequent, total
from logweir.functions.requests import is_injection_attempt, is_auth_error
from logweir.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, utc_day
from logweir.functions.urls import url_path
from logweir.operators.rows import drop_nulls
from logweir.operators.sequences import with_time_blocks


def compute_peak_rates(
    logs: DataFrame, period_seconds: int = MINUTE, limit: int = 20
) -> DataFrame:
    """Compute each IP address's peak load and how many of its requests exceed a sliding-window rate ``limit``.

    A request's load is the number of requests from the same address in the window ending at that request.
    """
    timestamp_counts = (
        drop_nulls(logs, "remote_addr", "time_local")
        .groupBy("remote_addr", "time_local")
        .agg(count("*").alias("rows"))
    )
    blocks = with_time_blocks(
        timestamp_counts, "time_local", max(HOUR, period_seconds), period_seconds
    )
    sliding_window = (
        Window.partitionBy("remote_addr", "block")
        .orderBy(unix_micros("time_local"))
        .rangeBetween(1 - period_seconds * MICROS_PER_SECOND, 0)
    )
    loads = blocks.withColumn("load", F.sum("rows").over(sliding_window)).filter(
        "is_own"
    )
    return loads.groupBy("remote_addr").agg(
        F.sum("rows").alias("requests"),
        F.max("load").alias("peak_load"),
        most_frequent("time_local", "load").alias("peak_at"),
        total(when(col("load") > limit, col("rows"))).alias("over_limit"),
    )


def detect_scanners(logs: DataFrame, min_missing_paths: int = 5) -> DataFrame:
    """Find IP addresses that got 404s on many distinct paths or sent an injection attempt, per UTC day."""
    daily_stats = (
        drop_nulls(logs, "remote_addr", "time_local")
        .groupBy("remote_addr", utc_day("time_local").alias("log_day"))
        .agg(
            count("*").alias("requests"),
            count_distinct(when(col("status") == 404, url_path("request_url"))).alias(
                "missing_paths"
            ),
            count_if(is_injection_attempt("request_url")).alias("injection_requests"),
            F.min("time_local").alias("first_seen"),
            F.max("time_local").alias("last_seen"),
        )
    )
    return daily_stats.filter(
        (col("missing_paths") >= min_missing_paths) | (col("injection_requests") > 0)
    )


def detect_access_denied_bursts(
    logs: DataFrame, window: str = "5 minutes", threshold: int = 5
) -> DataFrame:
    """Find IP addresses with at least ``threshold`` auth errors in a tumbling window. Also supports streaming."""
    error_counts = (
        drop_nulls(logs, "remote_addr", "time_local")
        .filter(is_auth_error())
        .groupBy("remote_addr", F.window("time_local", window))
        .agg(
            count("*").alias("refusals"),
            F.min("time_local").alias("first_at"),
            F.max("time_local").alias("last_at"),
        )
    )
    return error_counts.filter(col("refusals") >= threshold).select(
        "remote_addr",
        col("window.start").alias("window_start"),
        "refusals",
        "first_at",
        "last_at",
    )
