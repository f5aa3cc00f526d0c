"""Move expired requests from the log table to an archive."""

from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from logweir.functions.times import timestamp_literal, utc_day
from logweir.schemas import LONG, LOGS_WITH_LOCATION, STRING, build_schema
from logweir.sources.tables import DailyTable, Table

_PLAN_SCHEMA = build_schema(file=STRING, limit_micros=LONG, batch=STRING)


def _execute_plan(
    plans_table: Table, run_id: str, logs_table: DailyTable, archive_table: DailyTable
) -> None:
    """Split a staged plan's files into expired and retained rows, staging both first. Every step is idempotent."""
    if plan := plans_table.staged(run_id).collect():
        files = [row.file for row in plan]
        batch_id = plan[0].batch
        if logs_table.staged(batch_id) is None:
            logs = logs_table.read_files(files)
            is_expired = unix_micros("time_local") < plan[0].limit_micros
            archive_table.stage(logs.filter(is_expired), batch_id)
            logs_table.stage(logs.filter(~is_expired), batch_id)
        archive_table.publish(batch_id)
        logs_table.retire(files, batch_id)
        logs_table.publish(batch_id)
    plans_table.publish(run_id)


def expire_logs(
    spark: SparkSession,
    table: str,
    archive: str,
    as_of: datetime | None = None,
    keep_days: int = 14,
) -> None:
    """Move the requests that are more than ``keep_days`` older than ``as_of`` (default: now) to an archive.

    Requests with a null timestamp are retained. Only files containing expired requests are read; they are then moved
    to the table's ``_retired`` directory, which readers ignore. An interrupted run is completed by the next one, and
    reruns are idempotent.
    """
    logs_table = DailyTable(spark, table, LOGS_WITH_LOCATION)
    archive_table = DailyTable(spark, archive, LOGS_WITH_LOCATION).create_if_absent()
    plans_table = Table(spark, f"{logs_table.path}/_expiries/plans", _PLAN_SCHEMA)
    _, run_id = plans_table.next_run()
    if plans_table.staged(run_id) is not None:
        _execute_plan(plans_table, run_id, logs_table, archive_table)
        _, run_id = plans_table.next_run()
    cutoff = timestamp_literal((as_of or datetime.now(UTC)) - timedelta(days=keep_days))
    files = logs_table.files_where(
        (col("log_day") <= utc_day(cutoff)) & (col("time_local") < cutoff)
    )
    plans_table.stage(
        files.withColumns(
            {"limit_micros": unix_micros(cutoff), "batch": lit(f"expiry-{uuid4().hex}")}
        ),
        run_id,
    )
    _execute_plan(plans_table, run_id, logs_table, archive_table)
