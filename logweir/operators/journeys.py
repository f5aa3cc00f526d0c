"""Clickstream analysis: sessions, page transitions, funnels and retries.

A single proxy address can account for a large share of all requests. To avoid skew, raw requests are never
sorted by visitor alone: they are first pre-aggregated or partitioned by time slot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from logweir.functions.columns import total
from logweir.functions.requests import is_server_error
from logweir.functions.times import (
    HOUR,
    MINUTE,
    is_within,
    seconds_between,
    time_slot_index,
    utc_day,
)
from logweir.functions.urls import STATIC_PREFIX, url_path
from logweir.operators.lookups import apply_bloom_filter
from logweir.operators.rows import drop_nulls
from logweir.operators.sequences import (
    with_previous,
    with_span_numbers,
    with_time_blocks,
)
from logweir.sources.workspace import materialize

VISITOR_KEY = ("remote_addr", "http_user_agent")
SESSION_GAP = 30 * MINUTE

_BLOCK_SECONDS = 10 * MINUTE


def sessionize(logs: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Group each visitor's requests into sessions that end after more than ``gap_seconds`` of inactivity.

    Requests in one time slot of that length always share a session, so only per-slot aggregates are merged.
    """
    url = col("request_url")
    first_request = struct("time_local", url.isNull().alias("nulls_last"), url)
    last_request = struct("time_local", url)
    slots = (
        drop_nulls(logs, "remote_addr", "time_local")
        .groupBy(*VISITOR_KEY, time_slot_index("time_local", gap_seconds))
        .agg(
            F.min("time_local").alias("started_at"),
            F.max("time_local").alias("ended_at"),
            count("*").alias("requests"),
            total("body_bytes_sent").alias("bytes_sent"),
            F.min(first_request).alias("entry"),
            F.max(last_request).alias("exit"),
        )
    )
    sessions = (
        with_span_numbers(slots, VISITOR_KEY, gap_seconds)
        .groupBy(*VISITOR_KEY, "span_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("bytes_sent").alias("bytes_sent"),
            F.min("entry")["request_url"].alias("entry_url"),
            F.max("exit")["request_url"].alias("exit_url"),
        )
    )
    return sessions.drop("span_no")


def compute_session_changes(
    requests: DataFrame, sessions: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Compute changes to each address's existing ``sessions`` from new ``requests``, which may be arbitrarily late.

    Returns new and updated sessions. Existing sessions that a late request merged into an earlier-starting
    session are also returned, flagged as ``absorbed``.
    """
    metric_columns = ["requests", "failed_requests", "bytes_sent"]
    new_spans = (
        drop_nulls(requests, "remote_addr", "time_local")
        .groupBy(
            "remote_addr", time_slot_index("time_local", gap_seconds).alias("slot")
        )
        .agg(
            F.min("time_local").alias("started_at"),
            F.max("time_local").alias("ended_at"),
            count("*").alias("requests"),
            count_if(col("status").between(400, 599)).alias("failed_requests"),
            total("body_bytes_sent").alias("bytes_sent"),
        )
    )
    new_spans = materialize(new_spans.drop("slot"))
    existing = sessions.join(new_spans, "remote_addr", "semi")
    spans = new_spans.withColumn("is_new", lit(True)).unionByName(
        existing.withColumn("is_new", lit(False))
    )
    session_window = Window.partitionBy("remote_addr", "span_no")
    merged = with_span_numbers(spans, ["remote_addr"], gap_seconds).select(
        "remote_addr",
        "started_at",
        F.max("ended_at").over(session_window).alias("ended_at"),
        *(F.sum(name).over(session_window).alias(name) for name in metric_columns),
        (row_number().over(session_window.orderBy("started_at", "is_new")) > 1).alias(
            "absorbed"
        ),
        "is_new",
        F.max("is_new").over(session_window).alias("has_changed"),
    )
    return merged.filter("has_changed AND NOT (absorbed AND is_new)").drop(
        "is_new", "has_changed"
    )


def _get_page_views(logs: DataFrame) -> DataFrame:
    views = drop_nulls(logs, "remote_addr", "time_local", "request_url").filter(
        col("status") == 200
    )
    return views.select(
        *VISITOR_KEY, "time_local", url_path("request_url").alias("path")
    )


def compute_page_transitions(
    logs: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Compute transition counts and probabilities between consecutively viewed paths."""
    views = (
        _get_page_views(logs).filter(~col("path").startswith(STATIC_PREFIX)).distinct()
    )
    sort_columns = ["time_local", "path"]
    transitions = with_previous(
        views, VISITOR_KEY, sort_columns, sort_columns, _BLOCK_SECONDS
    ).filter(
        (col("previous.path") != col("path"))
        & is_within("previous.time_local", "time_local", gap_seconds)
    )
    pair_counts = materialize(
        transitions.groupBy(
            col("previous.path").alias("from_path"), col("path").alias("to_path")
        ).agg(count("*").alias("transitions"))
    )
    outgoing_totals = materialize(
        pair_counts.groupBy("from_path").agg(F.sum("transitions").alias("departures"))
    )
    probability = col("transitions") / col("departures")
    return pair_counts.join(outgoing_totals, "from_path").select(
        *pair_counts.columns, probability.alias("probability")
    )


def page_funnel(
    logs: DataFrame, stages: dict[str, str], within_seconds: int = HOUR
) -> DataFrame:
    """Count the visitors who reached each funnel stage, grouped by the UTC day they entered the funnel.

    ``stages`` maps output columns to paths, in order. Every view of the first path starts an attempt. Later
    stages must follow at strictly increasing timestamps, at most ``within_seconds`` after the attempt starts.
    """
    paths = list(stages.values())
    views = _get_page_views(logs).filter(col("path").isin(paths)).distinct()
    blocks = with_time_blocks(views, "time_local", within_seconds, -within_seconds)
    descending_window = Window.partitionBy(*VISITOR_KEY, "block").orderBy(
        unix_micros("time_local").desc()
    )
    lookahead_window = descending_window.rangeBetween(Window.unboundedPreceding, -1)

    def with_earliest_completion(
        df: DataFrame, name: str, stage_paths: Sequence[str]
    ) -> DataFrame:
        """Add column ``name``: the earliest time the visitor completed ``stage_paths`` in order after each view."""
        df = df.withColumn(name, col("time_local"))
        for path in reversed(stage_paths):
            df = df.withColumn(
                name, F.min(when(col("path") == path, col(name))).over(lookahead_window)
            )
        return df

    for index, name in enumerate(stages):
        blocks = with_earliest_completion(blocks, name, paths[1 : index + 1])
    visitors = (
        blocks.filter(col("is_own") & (col("path") == paths[0]))
        .groupBy(utc_day("time_local").alias("log_day"), *VISITOR_KEY)
        .agg(
            *(
                bool_or(is_within("time_local", name, within_seconds)).alias(name)
                for name in stages
            )
        )
    )
    return visitors.groupBy("log_day").agg(
        *(count_if(name).alias(name) for name in stages)
    )


def find_failed_request_retries(
    logs: DataFrame, within_seconds: int = 5 * MINUTE
) -> DataFrame:
    """For each server error, find the same client's first successful retry at most ``within_seconds`` later, if any."""
    request_key = ["remote_addr", "http_method", "request_url"]
    logs = drop_nulls(logs, *request_key, "time_local")
    failures = materialize(
        logs.filter(is_server_error())
        .groupBy(*request_key, "time_local")
        .agg(count("*").alias("failures"))
    )
    # Failures are rare, so a Bloom filter avoids shuffling most successful requests.
    successes = apply_bloom_filter(
        logs.filter(col("status").between(200, 399)), failures.select(request_key)
    )
    successes = successes.select(*request_key, "time_local").distinct()
    attempts = failures.unionByName(successes, allowMissingColumns=True)
    blocks = with_time_blocks(
        attempts, "time_local", max(HOUR, within_seconds), -within_seconds
    )
    lookahead_window = Window.partitionBy(*request_key, "block").orderBy(
        desc("time_local")
    )
    next_success = F.min(when(col("failures").isNull(), col("time_local"))).over(
        lookahead_window
    )
    recovered_at = when(
        is_within("time_local", "next_success", within_seconds), col("next_success")
    )
    return (
        blocks.withColumn("next_success", next_success)
        .filter(col("is_own") & col("failures").isNotNull())
        .select(
            *request_key,
            col("time_local").alias("failed_at"),
            "failures",
            recovered_at.alias("recovered_at"),
            seconds_between("time_local", recovered_at).alias("wait_seconds"),
        )
    )
