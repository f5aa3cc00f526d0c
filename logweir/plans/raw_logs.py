"""Queries on raw logs: numbered lines from one bucket (``log_lines``) and whole files (``log_files``)."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, unix_seconds

from logweir.jobs import bucket_loads, incremental_loads, log_loads, log_upkeep
from logweir.jobs.log_store import LogStore
from logweir.operators import log_parsing, log_quality
from logweir.schemas import ACCESS_LOGS, LINE_LOCATION
from logweir.sources.datasets import read_table
from logweir.sources.log_files import ACCESS_FOLDER, is_under, split_lines
from logweir.sources.workspace import new_scratch_path

# Cutoffs for a dry run of the incremental load. The last run has no cutoff and loads all remaining lines.
DRY_RUN_CUTOFFS = (
    datetime(2024, 2, 28, tzinfo=UTC),
    datetime(2024, 3, 2, tzinfo=UTC),
    None,
)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def _read_access_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files").filter(is_under(ACCESS_FOLDER))


def _create_scratch_store(spark: SparkSession) -> LogStore:
    return LogStore(spark, new_scratch_path(spark, "log-store"))


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-empty access-log lines from all buckets, with their line numbers and payloads."""
    lines = log_parsing.extract_payload(
        split_lines(_read_access_files(spark, data_dir))
    )
    byte_count = octet_length("line_bytes").cast("bigint").alias("byte_count")
    return lines.select(
        "bucket_name", *LINE_LOCATION.names, byte_count, "line_text", "payload"
    )


def drop_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access-log lines that a load processes, dropping zero-length lines."""
    lines = _read_lines(spark, data_dir).filter(
        is_under(ACCESS_FOLDER) & (col("line_text") != "")
    )
    return lines.select(*LINE_LOCATION.names, "line_text")


def unwrap_log_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the insert ID and payload from each access-log line's envelope."""
    return log_parsing.extract_payload(
        drop_empty_lines(spark, data_dir), with_insert_id=True
    ).drop("line_text")


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each access-log line into typed columns where possible, with a reject reason for invalid lines."""
    parsed = log_parsing.parse_access_lines(drop_empty_lines(spark, data_dir))
    return parsed.select(*LINE_LOCATION.names, *ACCESS_LOGS.names, "reason")


def filter_valid_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid access-log lines as typed records with their file path and line number."""
    return log_parsing.parse_valid_requests(
        _read_lines(spark, data_dir), *LINE_LOCATION.names
    )


def _get_matching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_logs(spark, data_dir).filter(col("remote_addr").isNotNull())


def parse_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and epoch seconds of each line matching the log pattern. Invalid times become null."""
    epoch_seconds = unix_seconds("time_local").alias("epoch_seconds")
    return _get_matching_lines(spark, data_dir).select(
        *LINE_LOCATION.names, "time_local", epoch_seconds
    )


def cast_log_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and byte count of each line matching the log pattern. Non-integer values become null."""
    return _get_matching_lines(spark, data_dir).select(
        *LINE_LOCATION.names, "status", "body_bytes_sent"
    )


def union_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid requests from every file in the main bucket and all other buckets, keeping duplicates."""
    other_lines = split_lines(_read_access_files(spark, data_dir))
    return log_parsing.parse_valid_requests(
        _read_lines(spark, data_dir).unionByName(other_lines, allowMissingColumns=True)
    )


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejects table: every rejected line with its source location and reason."""
    return log_loads.record_rejects(
        _read_lines(spark, data_dir), _create_scratch_store(spark)
    )


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected lines with lenient parsing and return those recovered."""
    store = _create_scratch_store(spark)
    log_loads.record_rejects(_read_lines(spark, data_dir), store)
    return log_loads.replay_rejects(store)


def access_log_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each bucket's files atomically and return the outcome."""
    return bucket_loads.load_buckets(
        read_table(spark, data_dir, "log_files"), _create_scratch_store(spark)
    )


def access_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw lines into a copy of ``access_logs`` and report inserted and skipped rows per day."""
    store = _create_scratch_store(spark)
    store.logs.append(read_table(spark, data_dir, "access_logs"))
    return log_loads.merge_lines(_read_lines(spark, data_dir), store)


def access_log_incremental_load(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = DRY_RUN_CUTOFFS,
) -> DataFrame:
    """Run one incremental load per cutoff and return the load ledger."""
    store = _create_scratch_store(spark)
    lines = _read_lines(spark, data_dir)
    for cutoff in cutoffs:
        incremental_loads.load_new_lines(lines, store, cutoff)
    return store.ledger.read()


def error_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the server's error log into a typed table."""
    return log_loads.load_error_lines(
        _read_lines(spark, data_dir), _create_scratch_store(spark)
    )


def daily_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary of ``access_logs`` after merging in the valid raw lines."""
    summary = log_upkeep.daily_summary_table(
        spark, new_scratch_path(spark, "daily-summary")
    )
    log_upkeep.merge_into_daily_summary(
        summary, read_table(spark, data_dir, "access_logs"), "history"
    )
    log_upkeep.merge_into_daily_summary(
        summary, log_parsing.parse_valid_requests(_read_lines(spark, data_dir)), "new"
    )
    return summary.read_with_outcome("new")


def log_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between request time and delivery to the bucket, per day."""
    return log_quality.compute_delivery_lag(
        log_parsing.parse_valid_requests(_read_lines(spark, data_dir), "delivered_at")
    )


def envelope_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile envelope keys by JSON type, including when each was first seen."""
    return log_quality.envelope_key_profile(_read_lines(spark, data_dir))


def reject_pattern_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring patterns in rejected lines and count the lines a replay would recover for each."""
    parsed = log_parsing.parse_access_lines(drop_empty_lines(spark, data_dir))
    return log_quality.mine_reject_patterns(log_parsing.filter_rejected_lines(parsed))
