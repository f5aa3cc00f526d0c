"""Incremental log loads, tracked in a ledger that accounts for every line.

The ledger has one row per run and file read, recording the end offset. If the file grows, the next run resumes from
that offset. A run's ledger rows are staged first and published last, so an interrupted run resumes with the same
lines, regardless of newly arrived data, and loads each of them exactly once.

Each store tracks a single source: either a bucket or a table of lines.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from logweir.functions.times import timestamp_literal
from logweir.jobs.log_store import LogStore, staging_valid_lines
from logweir.operators.log_parsing import (
    EMPTY,
    parse_access_lines,
    filter_rejected_lines,
)
from logweir.operators.lookups import lookup_join, apply_bloom_filter
from logweir.sources.log_files import ACCESS_FOLDER, is_under, read_file_lines
from logweir.sources.raw_files import Folder, list_files, with_fingerprints
from logweir.sources.workspace import materialize

# The range of a file that a run reads: byte offsets for a bucket source, line numbers for a table source.
_FILE_RANGE_COLUMNS = [
    "file_path",
    "delivered_at",
    "read_from",
    "read_to",
    "fingerprint",
]


def _with_last_run(
    files: DataFrame, store: LogStore, cutoff: datetime | None
) -> DataFrame:
    """Return the files delivered before ``cutoff``, each with its latest loaded range, if any, in ``last``."""
    last_ranges = (
        store.progress.read()
        .groupBy("file_path")
        .agg(max_by(struct(*_FILE_RANGE_COLUMNS), "run_no").alias("last"))
    )
    eligible_files = (
        files
        if cutoff is None
        else files.filter(col("delivered_at") < timestamp_literal(cutoff))
    )
    return eligible_files.join(last_ranges, "file_path", "left")


def _load_file_ranges(
    ranges: DataFrame, lines: DataFrame, store: LogStore, run_no: int, batch_id: str
) -> None:
    reason = col("reason")
    if store.logs.create_if_absent().staged(batch_id) is None:
        with staging_valid_lines(
            parse_access_lines(lines), store.placed_logs, batch_id
        ) as (valid, invalid):
            by_file = (
                valid.select("file_path")
                .unionByName(invalid, allowMissingColumns=True)
                .groupBy("file_path")
            )
            ledger_entries = by_file.agg(
                lit(run_no).alias("run_no"),
                count("*").alias("total_lines"),
                count_if(reason == EMPTY).alias("empty_lines"),
                count_if(reason.isNull()).alias("loaded_rows"),
                count_if(reason != EMPTY).alias("rejected_lines"),
            )
            store.progress.stage(
                ledger_entries.join(ranges.select(_FILE_RANGE_COLUMNS), "file_path"),
                batch_id,
            )
            store.rejects.stage(filter_rejected_lines(invalid), batch_id)
    for table in store.rejects, store.logs, store.ledger:
        table.publish(batch_id)


def load_new_lines(
    lines: DataFrame, store: LogStore, cutoff: datetime | None = None
) -> None:
    """Incrementally load a table of lines, including only files whose latest ``delivered_at`` is before ``cutoff``."""
    run_no, batch_id = store.ledger.next_run()
    lines = lines.filter(is_under(ACCESS_FOLDER))
    files = lines.groupBy("file_path").agg(
        F.min("delivered_at").alias("began"),
        F.max("delivered_at").alias("delivered_at"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("read_to"),
    )
    if (staged_ranges := store.progress.staged(batch_id)) is not None:
        ranges = staged_ranges.join(files.select("file_path", "began"), "file_path")
    else:
        range_cols = {
            "read_from": coalesce("last.read_to", col("first_line") - 1),
            "fingerprint": lit(""),
        }
        ranges = (
            _with_last_run(files, store, cutoff)
            .withColumns(range_cols)
            .filter("read_from < read_to")
        )
    ranges = materialize(ranges.select(*_FILE_RANGE_COLUMNS, "began"))
    # A lower bound on delivered_at lets the scan skip the text of files that were loaded long ago.
    min_delivered_at = timestamp_micros(
        lit(ranges.agg(unix_micros(F.min("began"))).first()[0])
    )
    candidates = apply_bloom_filter(
        lines.filter(col("delivered_at") >= min_delivered_at),
        ranges.select("file_path"),
    )
    joined = lookup_join(
        candidates, ranges.select("file_path", "read_from", "read_to"), ["file_path"]
    )
    _load_file_ranges(
        ranges,
        joined.filter("read_from < line_no AND line_no <= read_to"),
        store,
        run_no,
        batch_id,
    )


def load_new_files(
    spark: SparkSession, bucket: str, store: LogStore, cutoff: datetime | None = None
) -> None:
    """Incrementally load a bucket, including only files last modified before ``cutoff``.

    Files that are neither newer nor larger than at their last load are not opened. A file whose previously loaded
    content has changed, e.g. after log rotation, is treated as new.
    """
    run_no, batch_id = store.ledger.next_run()
    if (ranges := store.progress.staged(batch_id)) is None:
        folder = Folder.at(spark, bucket)
        files = list_files(spark, folder, ACCESS_FOLDER).withColumnRenamed(
            "byte_count", "read_to"
        )
        changed_files = _with_last_run(files, store, cutoff).filter(
            "last IS NULL OR delivered_at > last.delivered_at OR read_to > last.read_to"
        )
        fingerprinted = with_fingerprints(
            folder, changed_files, fingerprint="read_to", old_part="last.read_to"
        )
        read_from = expr("if(old_part = last.fingerprint, last.read_to, 0)")
        ranges = materialize(
            fingerprinted.withColumn("read_from", read_from).select(_FILE_RANGE_COLUMNS)
        )
    _load_file_ranges(
        ranges,
        read_file_lines(bucket, ranges.withColumnRenamed("read_to", "byte_count")),
        store,
        run_no,
        batch_id,
    )
