"""Time-based traffic aggregations, cubes and outage detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    lit,
    sequence,
    try_divide,
    upper,
    window,
    zeroifnull,
)

from logweir.functions.columns import total
from logweir.functions.requests import is_client_error, is_server_error
from logweir.functions.times import (
    HOUR,
    MINUTE,
    round_to_minute,
    time_slot_index,
    slot_start,
    utc_day,
)
from logweir.operators.lookups import lookup_join
from logweir.operators.rows import drop_nulls
from logweir.operators.sequences import fill_gaps, with_running_totals
from logweir.sources.workspace import materialize


def aggregate_minute_totals(logs: DataFrame) -> DataFrame:
    """Aggregate requests, rounded-up requests and bytes by nearest minute. Null timestamps form one group."""
    rounded_logs = logs.withColumn("minute_at", round_to_minute("time_local"))
    return rounded_logs.groupBy("minute_at").agg(
        count("*").alias("requests"),
        count_if(col("time_local") < col("minute_at")).alias("rounded_up"),
        total("body_bytes_sent").alias("bytes_sent"),
    )


def aggregate_daily_traffic(logs: DataFrame) -> DataFrame:
    """Aggregate requests, bytes and latest request time by UTC day and status, including null keys."""
    return logs.groupBy(utc_day("time_local").alias("log_day"), "status").agg(
        count("*").alias("requests"),
        total("body_bytes_sent").alias("bytes_sent"),
        F.max("time_local").alias("last_seen"),
    )


def aggregate_hourly_traffic(logs: DataFrame) -> DataFrame:
    """Aggregate requests, clients, bytes and errors by UTC hour, with a rolling 24-hour request count.

    Hours without traffic are zero-filled.
    """
    measures = {
        "requests": count("*"),
        "client_count": count_distinct("remote_addr"),
        "bytes_sent": F.sum("body_bytes_sent"),
        "client_errors": count_if(is_client_error()),
        "server_errors": count_if(is_server_error()),
    }
    by_hour = drop_nulls(logs, "time_local").groupBy(
        time_slot_index("time_local", HOUR).alias("hour")
    )
    hourly_totals = materialize(
        by_hour.agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    rolling_totals = (
        hourly_totals.select(
            explode(sequence("hour", col("hour") + 23)).alias("hour"), "requests"
        )
        .groupBy("hour")
        .agg(F.sum("requests").alias("requests_24h"))
    )
    return (
        fill_gaps(hourly_totals, "hour")
        .join(rolling_totals, "hour", "left")
        .select(
            slot_start("hour", HOUR).alias("hour_start"),
            *(zeroifnull(name).alias(name) for name in measures),
            try_divide("server_errors", "requests").alias("error_rate"),
            zeroifnull("requests_24h").alias("requests_24h"),
        )
    )


def aggregate_sliding_windows(
    logs: DataFrame,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Aggregate requests, server errors and bytes over sliding event-time windows. Supports streaming input."""
    windows = logs.groupBy(window("time_local", window_duration, slide_duration)).agg(
        count("*").alias("requests"),
        count_if(is_server_error()).alias("server_errors"),
        total("body_bytes_sent").alias("bytes_sent"),
        F.max("body_bytes_sent").alias("max_bytes"),
    )
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    return windows.select(
        *bounds, "requests", "server_errors", "bytes_sent", "max_bytes"
    )


def build_traffic_cube(logs: DataFrame) -> DataFrame:
    """Build a cube of traffic totals over day, upper-cased method and status.

    ``rolled_up`` is the grouping ID, a bitmask that distinguishes rolled-up dimensions from actual nulls: 4 for
    day, 2 for method and 1 for status. Requests are pre-aggregated per client because the cube expands each
    input row into eight.
    """
    per_client = logs.groupBy(
        utc_day("time_local").alias("log_day"),
        upper("http_method").alias("http_method"),
        "status",
        "remote_addr",
    ).agg(count("*").alias("rows"), F.sum("body_bytes_sent").alias("bytes"))
    dimensions = ["log_day", "http_method", "status"]
    cube = per_client.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("requests"),
        count_distinct("remote_addr").alias("client_count"),
        total("bytes").alias("bytes_sent"),
    )
    return cube.select(
        "rolled_up", *dimensions, "requests", "client_count", "bytes_sent"
    )


def outage_episodes(
    logs: DataFrame,
    window_seconds: int = 5 * MINUTE,
    min_errors: int = 3,
    min_error_percent: int = 20,
) -> DataFrame:
    """Group consecutive windows with a high server error rate into outages and count the affected clients."""
    requests = drop_nulls(logs, "time_local").withColumn(
        "slot", time_slot_index("time_local", window_seconds)
    )
    windows = requests.groupBy("slot").agg(
        count("*").alias("requests"), count_if(is_server_error()).alias("errors")
    )
    errors = col("errors")
    outage_windows = windows.filter(
        (errors >= min_errors) & (errors * 100 >= col("requests") * min_error_percent)
    )
    # Gaps and islands: window index minus rank is constant across consecutive windows.
    outage_windows = with_running_totals(
        outage_windows, ["slot"], rank=lit(1)
    ).withColumn("episode", col("slot") - col("rank"))
    affected_clients = (
        lookup_join(
            requests.filter(is_server_error()),
            outage_windows.select("slot", "episode"),
            ["slot"],
        )
        .groupBy("episode")
        .agg(count_distinct("remote_addr").alias("clients_hit"))
    )
    outages = outage_windows.groupBy("episode").agg(
        slot_start(F.min("slot"), window_seconds).alias("started_at"),
        slot_start(F.max("slot") + 1, window_seconds).alias("ended_at"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("server_errors"),
    )
    return outages.join(affected_clients, "episode").drop("episode")
