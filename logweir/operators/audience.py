"""Audience analytics: client subnets, user agents and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    desc,
    lit,
    try_divide,
)

from logweir.functions.columns import total
from logweir.functions.requests import (
    agent_major_version,
    agent_product,
    is_bot_agent,
    ipv4_network,
)
from logweir.functions.times import utc_day
from logweir.operators.rows import drop_nulls
from logweir.operators.sequences import with_running_totals


def rank_subnets_by_bandwidth(logs: DataFrame) -> DataFrame:
    """Rank client subnets by bytes sent, with the cumulative share of total bytes.

    IPv4 addresses are grouped by /24; any other address is treated as its own subnet.
    """
    clients = (
        drop_nulls(logs, "remote_addr")
        .groupBy("remote_addr")
        .agg(count("*").alias("rows"), F.sum("body_bytes_sent").alias("bytes"))
    )
    subnet = coalesce(concat(ipv4_network("remote_addr"), lit("/24")), "remote_addr")
    subnets = clients.groupBy(subnet.alias("network")).agg(
        count("*").alias("client_count"),
        F.sum("rows").alias("requests"),
        total("bytes").alias("bytes_sent"),
    )
    ranked = with_running_totals(
        subnets,
        [desc("bytes_sent"), asc("network")],
        network_rank=lit(1),
        bytes=col("bytes_sent"),
    )
    share = try_divide("bytes", "bytes_total")
    return ranked.select(
        *subnets.columns, "network_rank", share.alias("cumulative_share")
    )


def aggregate_user_agents(logs: DataFrame) -> DataFrame:
    """Aggregate traffic by user agent product and major version, grouping self-declared bots separately."""
    # Clients repeat their user agent on every request, so pre-aggregate before parsing it.
    agent_stats = logs.groupBy("http_user_agent", "remote_addr").agg(
        count("*").alias("rows"), F.sum("body_bytes_sent").alias("bytes")
    )
    return agent_stats.groupBy(
        agent_product("http_user_agent").alias("product"),
        agent_major_version("http_user_agent").alias("major_version"),
        is_bot_agent("http_user_agent").alias("declared_bot"),
    ).agg(
        F.sum("rows").alias("requests"),
        count_distinct("remote_addr").alias("client_count"),
        total("bytes").alias("bytes_sent"),
    )


def compute_client_retention(logs: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of IP addresses first seen on the same UTC day."""
    # After deduplication, each address has at most one row per calendar day.
    client_days = drop_nulls(logs, "remote_addr", "time_local").select(
        "remote_addr", utc_day("time_local").alias("day")
    )
    visits = client_days.distinct().withColumn(
        "cohort_day", F.min("day").over(Window.partitionBy("remote_addr"))
    )
    active_counts = visits.groupBy(
        "cohort_day", datediff("day", "cohort_day").alias("days_later")
    ).agg(count("*").alias("active_clients"))
    cohorts = active_counts.withColumn(
        "cohort_size", F.max("active_clients").over(Window.partitionBy("cohort_day"))
    )
    return cohorts.withColumn("retention", col("active_clients") / col("cohort_size"))
