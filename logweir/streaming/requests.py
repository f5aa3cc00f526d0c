"""Streaming jobs that incrementally update result tables from the typed log table.

Late requests are always included, so state never expires.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.abuse import detect_access_denied_bursts
from logweir.operators.journeys import SESSION_GAP, compute_session_changes
from logweir.operators.traffic import aggregate_sliding_windows
from logweir.schemas import ACCESS_LOGS, LONG, STRING, TIMESTAMP, build_schema
from logweir.sources.keyed_tables import KeyedTable
from logweir.streaming.runner import Schedule, start, watch_table

_WINDOW_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    requests=LONG,
    server_errors=LONG,
    bytes_sent=LONG,
    max_bytes=LONG,
)
_ALERT_SCHEMA = build_schema(
    remote_addr=STRING,
    window_start=TIMESTAMP,
    refusals=LONG,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
)
_SESSION_SCHEMA = build_schema(
    remote_addr=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    requests=LONG,
    failed_requests=LONG,
    bytes_sent=LONG,
)


def _read_request_stream(
    spark: SparkSession, source: str, schedule: Schedule
) -> DataFrame:
    return watch_table(spark, source, ACCESS_LOGS, schedule)


def window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of ``stream_traffic_windows``."""
    return KeyedTable(spark, path, _WINDOW_SCHEMA, ["window_start"])


def stream_traffic_windows(
    spark: SparkSession, source: str, destination: str, schedule: Schedule
) -> StreamingQuery:
    """Aggregate traffic over ten-minute windows sliding every five minutes, upserting only changed windows."""
    totals_df = aggregate_sliding_windows(_read_request_stream(spark, source, schedule))
    return start(totals_df, "update", window_table(spark, destination).upsert, schedule)


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of ``stream_refusal_alerts``."""
    return KeyedTable(spark, path, _ALERT_SCHEMA, ["remote_addr", "window_start"])


def stream_refusal_alerts(
    spark: SparkSession, source: str, destination: str, schedule: Schedule
) -> StreamingQuery:
    """Insert an alert as soon as an IP address reaches five denied requests in a window, and keep it updated."""
    alerts_df = detect_access_denied_bursts(
        _read_request_stream(spark, source, schedule)
    )
    return start(alerts_df, "update", alert_table(spark, destination).upsert, schedule)


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of ``stream_sessions``."""
    return KeyedTable(spark, path, _SESSION_SCHEMA, ["remote_addr", "started_at"])


def stream_sessions(
    spark: SparkSession, source: str, destination: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain sessions per IP address, including open ones, merging them when a late request bridges a gap.

    The output table serves as the state. Built-in session windows would either delay sessions until the
    watermark passes, or rewrite all of them in every batch.
    """
    table = session_table(spark, destination)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        (cutoff_seconds,) = batch_df.agg(
            unix_seconds(F.min("time_local")) - SESSION_GAP
        ).first()
        candidate_sessions_df = table.read(
            col("ended_at") >= timestamp_seconds(lit(cutoff_seconds))
        )
        table.upsert(
            compute_session_changes(batch_df, candidate_sessions_df),
            batch,
            delete_if=col("absorbed"),
        )

    requests_df = _read_request_stream(spark, source, schedule).select(
        "remote_addr", "time_local", "status", "body_bytes_sent"
    )
    return start(requests_df, "append", write_batch, schedule)
