"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from logweir.functions.times import utc_day
from logweir.operators.rows import drop_nulls

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2000

# URL sketches are large, so per-task sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 1024


def build_daily_client_sketches(logs: DataFrame) -> DataFrame:
    """Compute the exact request count and a mergeable HLL sketch of distinct IP addresses per UTC day."""
    return (
        drop_nulls(logs, "remote_addr", "time_local")
        .groupBy(utc_day("time_local").alias("log_day"))
        .agg(
            count("*").alias("requests"),
            # Hash the address because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("remote_addr"), _HLL_LOG_REGISTERS).alias(
                "clients"
            ),
        )
    )


def estimate_active_clients(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct clients from ``build_daily_client_sketches`` output."""
    exploded = sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
    is_same_day = col("days_later") == 0
    daily_stats = exploded.groupBy(
        date_add("log_day", "days_later").alias("log_day")
    ).agg(
        F.sum(when(is_same_day, col("requests"))).alias("requests"),
        hll_sketch_estimate(
            hll_union_agg(when(is_same_day, col("clients")), True)
        ).alias("daily_clients"),
        hll_sketch_estimate(hll_union_agg("clients")).alias("weekly_clients"),
    )
    return drop_nulls(daily_stats, "requests")


def estimate_clients_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct clients in an inclusive date range as one row, from ``build_daily_client_sketches`` output."""
    in_range = sketches.filter(col("log_day").between(first_day, last_day))
    return in_range.agg(hll_sketch_estimate(hll_union_agg("clients")).alias("clients"))


def estimate_size_percentiles(logs: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentile response size per UTC day and status."""
    percentiles = percentile_approx(
        "body_bytes_sent", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY
    )
    max_bytes = F.max("body_bytes_sent")
    names = ("p50_bytes", "p95_bytes", "p99_bytes")
    return (
        drop_nulls(logs, "time_local", "body_bytes_sent")
        .groupBy(utc_day("time_local").alias("log_day"), "status")
        .agg(
            count("*").alias("responses"),
            max_bytes.alias("max_bytes"),
            *(
                least(percentiles[index], max_bytes).alias(name)
                for index, name in enumerate(names)
            ),
        )
    )


def find_frequent_urls(
    logs: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every URL with at least ``share`` of all requests, and none with less than ``share - error``.

    Builds a frequent-items sketch in a single pass. With k counters, the count error is at most 3.5 / k of all
    requests, so k is chosen to keep that below half of ``error``.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    num_counters = math.ceil(10 / error)
    num_candidates = min(num_counters, math.ceil(1 / (share - error)))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("request_url"), lit(num_counters)
    )
    combined_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(num_counters)
    )
    merged = (
        drop_nulls(logs, "request_url")
        .withColumn("merger", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merger")
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant so empty input yields no rows; a global aggregate would yield an unusable sketch.
        .groupBy(lit("all"))
        .agg(combined_sketch.alias("sketch"), F.sum("rows").alias("total_requests"))
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(num_candidates))
    urls = merged.select(
        inline(top_k).alias("request_url", "estimated_requests"), "total_requests"
    )
    return urls.filter(
        col("estimated_requests") >= col("total_requests") * (share - error / 2)
    )
