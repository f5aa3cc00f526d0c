"""CLI commands. Each takes a Spark session, followed by paths and then options."""

import os
from datetime import date, datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from logweir import schemas
from logweir.jobs import (
    bucket_loads,
    catalog_runs,
    incremental_loads,
    log_loads,
    log_upkeep,
    retention,
    rewrites,
    snapshots,
    specs,
)
from logweir.jobs.log_store import LogStore
from logweir.operators.log_parsing import GRAMMARS
from logweir.operators.sketches import estimate_clients_between
from logweir.plans.registry import get_named_queries
from logweir.sources.datasets import read_parquet
from logweir.sources.log_files import ERROR_FOLDER, read_log_folder
from logweir.streaming import raw_logs, requests
from logweir.streaming.runner import Schedule
from logweir.streaming.snapshots import run_periodic_snapshots, stream_snapshots

SECRET_ENV_VAR = "LOGWEIR_EXPORT_SECRET"

_STREAMS = {
    "snapshots": stream_snapshots,
    "access-logs": raw_logs.stream_access_logs,
    "distinct-entries": raw_logs.stream_distinct_entries,
    "lines": raw_logs.stream_lines,
    "error-matches": raw_logs.stream_error_matches,
    "traffic-windows": requests.stream_traffic_windows,
    "refusal-alerts": requests.stream_refusal_alerts,
    "sessions": requests.stream_sessions,
}

_KEYED_TABLES = {
    "current-snapshot": snapshots.current_table,
    "daily-summary": log_upkeep.daily_summary_table,
    "spec-catalog": lambda spark, path: specs.SpecCatalog(spark, path).current,
    "error-matches": raw_logs.match_table,
    "traffic-windows": requests.window_table,
    "refusal-alerts": requests.alert_table,
    "sessions": requests.session_table,
}


def _read_access_logs(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.ACCESS_LOGS).select(
        schemas.ACCESS_LOGS.names
    )


def _write_or_preview(df: DataFrame, output: str | None) -> DataFrame | None:
    """Write the DataFrame as Parquet to a new directory, or return it for preview if ``output`` is None."""
    return df if output is None else df.write.parquet(output)


def upsert_current_snapshot(
    spark: SparkSession, source: str, destination: str, batch: str
) -> None:
    """Upsert the latest row for each character from the snapshot history into the current snapshot table."""
    history_df = read_parquet(spark, source, schemas.SNAPSHOTS)
    snapshots.upsert_current(
        snapshots.current_table(spark, destination), history_df, batch
    )


def load_logs(
    spark: SparkSession,
    bucket: str,
    destination: str,
    on_bad_envelope: Literal["fail", "reject"] = "fail",
    grammar: Literal[*GRAMMARS] = "strict",
    load_id: str | None = None,
) -> None:
    """Append the access logs under a bucket's stdout/ to a log store, routing invalid lines to its rejects table."""
    log_loads.load_folder(
        spark,
        bucket,
        destination,
        on_bad_envelope == "fail",
        GRAMMARS[grammar],
        load_id,
    )


def load_logs_into_table(
    spark: SparkSession,
    bucket: str,
    table: str,
    rejects_table: str | None = None,
    on_bad_envelope: Literal["fail", "reject"] = "fail",
) -> DataFrame:
    """Insert the access logs under a bucket's stdout/ into a catalog table, and preview the rejected lines."""
    lines_df = read_log_folder(spark, bucket)
    return catalog_runs.load_lines_into_table(
        lines_df, table, rejects_table, on_bad_envelope == "fail"
    )


def load_error_logs(
    spark: SparkSession, bucket: str, destination: str, load_id: str | None = None
) -> None:
    """Append the error logs under a bucket's stderr/ to a log store."""
    log_loads.load_error_lines(
        read_log_folder(spark, bucket, ERROR_FOLDER),
        LogStore(spark, destination),
        load_id,
    )


def load_buckets(
    spark: SparkSession,
    source: str,
    destination: str,
    report: str | None = None,
    load_id: str | None = None,
) -> DataFrame | None:
    """Load a table of whole log files from multiple buckets into a log store, atomically per bucket."""
    files_df = read_parquet(spark, source, schemas.LOG_FILES, spread=True)
    return _write_or_preview(
        bucket_loads.load_buckets(files_df, LogStore(spark, destination), load_id),
        report,
    )


def load_new_files(
    spark: SparkSession, bucket: str, destination: str, cutoff: datetime | None = None
) -> None:
    """Load the files under a bucket's stdout/ that arrived before the cutoff and are not in the ledger."""
    incremental_loads.load_new_files(
        spark, bucket, LogStore(spark, destination), cutoff
    )


def load_new_lines(
    spark: SparkSession, source: str, destination: str, cutoff: datetime | None = None
) -> None:
    """From a table of log lines, load the files that arrived before the cutoff and are not in the ledger."""
    lines_df = read_parquet(spark, source, schemas.LOG_LINES, spread=True)
    incremental_loads.load_new_lines(lines_df, LogStore(spark, destination), cutoff)


def merge_logs(
    spark: SparkSession, bucket: str, destination: str, report: str | None = None
) -> DataFrame | None:
    """Load the requests under a bucket's stdout/ that are not already in the log store."""
    return _write_or_preview(
        log_loads.merge_lines(
            read_log_folder(spark, bucket), LogStore(spark, destination)
        ),
        report,
    )


def replay_rejects(spark: SparkSession, store: str) -> None:
    """Reprocess a log store's rejected lines and load those that parse with the lenient grammar."""
    log_loads.replay_rejects(LogStore(spark, store))


def compact_logs(spark: SparkSession, source: str, output: str) -> None:
    """Compact a log table into daily partitions, deduplicating identical rows."""
    log_upkeep.compact(_read_access_logs(spark, source), output)


def export_anonymized(spark: SparkSession, source: str, output: str) -> None:
    """Export an anonymized log table for sharing. The secret for user tokens is read from LOGWEIR_EXPORT_SECRET."""
    if not os.environ.get(SECRET_ENV_VAR):
        raise ValueError(f"set {SECRET_ENV_VAR} to the secret for user tokens")
    log_upkeep.export_anonymized(
        _read_access_logs(spark, source), output, os.environ[SECRET_ENV_VAR].encode()
    )


def update_daily_summary(
    spark: SparkSession, source: str, destination: str, load_id: str
) -> None:
    """Merge a table of newly loaded requests into the daily traffic summary, once per load id."""
    summary_table = log_upkeep.daily_summary_table(spark, destination)
    log_upkeep.merge_into_daily_summary(
        summary_table, _read_access_logs(spark, source), load_id
    )


def update_client_sketches(
    spark: SparkSession, source: str, destination: str, load_id: str
) -> None:
    """Merge a table of newly loaded requests into the daily sketches of distinct clients, once per load id."""
    sketch_table = log_upkeep.client_sketch_table(spark, destination)
    log_upkeep.merge_into_client_sketches(
        sketch_table, _read_access_logs(spark, source), load_id
    )


def count_clients(
    spark: SparkSession, sketches: str, first_day: date, last_day: date
) -> DataFrame:
    """Estimate the distinct client count for a date range using only the stored sketches."""
    return estimate_clients_between(
        log_upkeep.client_sketch_table(spark, sketches).read(), first_day, last_day
    )


def update_spec_catalog(
    spark: SparkSession, source: str, destination: str, batch: str
) -> None:
    """Merge a table of uploaded API documents into the catalog of each service's current spec."""
    specs.SpecCatalog(spark, destination).apply(
        read_parquet(spark, source, schemas.API_SPECS), batch
    )


def stream(
    spark: SparkSession,
    name: Literal[*_STREAMS],
    source: str,
    destination: str,
    checkpoint: str,
    interval: str = "5 minutes",
    once: bool = False,
    max_files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming query until it is stopped or, with --once, until all available data is processed."""
    schedule = Schedule(
        checkpoint, None if once else interval, max_files_per_batch, state_partitions
    )
    _STREAMS[name](spark, source, destination, schedule).awaitTermination()


def schedule_snapshots(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    minutes: int = 5,
) -> None:
    """Append a cumulative snapshot of an event table at a fixed interval until stopped, even with no new events."""
    run_periodic_snapshots(
        spark, source, destination, checkpoint, timedelta(minutes=minutes)
    )


def current_rows(
    spark: SparkSession,
    kind: Literal[*_KEYED_TABLES],
    table: str,
    output: str | None = None,
) -> DataFrame | None:
    """Preview the current rows of a table maintained by upserts, or write them as plain Parquet."""
    return _write_or_preview(_KEYED_TABLES[kind](spark, table).read(), output)


def query(
    spark: SparkSession,
    name: Literal[*get_named_queries()],
    data_dir: str,
    output: str | None = None,
) -> DataFrame | None:
    """Preview a named query on a data directory, or write its full result as Parquet."""
    return _write_or_preview(get_named_queries()[name](spark, data_dir), output)


COMMANDS = (
    snapshots.seed_events,
    snapshots.take_snapshot,
    catalog_runs.seed_table,
    catalog_runs.snapshot_table,
    upsert_current_snapshot,
    load_logs,
    load_logs_into_table,
    log_loads.load_bucket_folders,
    load_error_logs,
    load_buckets,
    load_new_files,
    load_new_lines,
    merge_logs,
    replay_rejects,
    compact_logs,
    retention.expire_logs,
    export_anonymized,
    update_daily_summary,
    update_client_sketches,
    count_clients,
    specs.write_parameter_examples,
    specs.annotate_documents,
    specs.quarantine_documents,
    update_spec_catalog,
    rewrites.rewrite_columns,
    rewrites.rewrite_literals,
    stream,
    schedule_snapshots,
    current_rows,
    query,
)
