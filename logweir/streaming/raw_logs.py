"""Streaming jobs over raw log lines. Lines may arrive out of order and arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from logweir.jobs.log_loads import load_parsed
from logweir.jobs.log_store import LogStore
from logweir.operators.error_matching import FAILURE_COLUMNS, match_failures_to_errors
from logweir.operators.log_parsing import parse_access_lines, extract_payload
from logweir.operators.rows import drop_nulls, with_evaluated
from logweir.schemas import (
    LINE_LOCATION,
    LOG_LINES,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from logweir.sources.keyed_tables import KeyedTable
from logweir.sources.log_files import ACCESS_FOLDER, read_file_lines
from logweir.sources.tables import Table
from logweir.streaming.deliveries import watch_bucket
from logweir.streaming.runner import Schedule, start, watch_table

_ENTRY_SCHEMA = build_schema(insert_id=STRING, payload=STRING)
_MATCH_KEY_SCHEMA = build_schema(LINE_LOCATION, error_file=STRING, error_line=LONG)
_MATCH_SCHEMA = build_schema(
    _MATCH_KEY_SCHEMA,
    remote_addr=STRING,
    time_local=TIMESTAMP,
    status=LONG,
    message=STRING,
)


def stream_access_logs(
    spark: SparkSession, bucket: str, destination: str, schedule: Schedule
) -> StreamingQuery:
    """Load each new line under the bucket's ``stdout/`` into the log or the rejects table, exactly once."""
    store = LogStore(spark, destination)
    tables = store.placed_logs.create_if_absent(), store.rejects.create_if_absent()

    def write_batch(files_df: DataFrame, batch: str) -> None:
        load_parsed(
            parse_access_lines(read_file_lines(bucket, files_df)),
            *tables,
            batch,
            check=None
        )

    return start(
        watch_bucket(spark, bucket, ACCESS_FOLDER, schedule),
        "append",
        write_batch,
        schedule,
        source_can_end=False,
    )


def get_entry_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of ``stream_distinct_entries``."""
    return Table(spark, path, _ENTRY_SCHEMA)


def stream_distinct_entries(
    spark: SparkSession, bucket: str, destination: str, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate the entries under the bucket's ``stdout/``, appending the first occurrence of each.

    The deduplication key is the ID and payload, and only their SHA-256 digest is kept in state. Lines without an
    ID are all retained and need no state. Deduplication runs per input partition first and then globally, so a
    heavily duplicated entry does not cause skew. Lines with and without an ID branch only after a shared first
    shuffle, so each file is read and parsed once.
    """
    table = get_entry_table(spark, destination).create_if_absent()
    lines_df = read_file_lines(
        bucket, watch_bucket(spark, bucket, ACCESS_FOLDER, schedule)
    )
    entries_df = drop_nulls(
        extract_payload(lines_df, with_insert_id=True), "payload"
    ).select(_ENTRY_SCHEMA.names)
    digest = unhex(
        sha2(concat_ws(":", octet_length("insert_id"), *_ENTRY_SCHEMA.names), 256)
    )
    shuffled_df = entries_df.withColumns(
        {"digest": digest, "reader": spark_partition_id()}
    ).repartition("digest", "reader")
    # A filter on insert_id itself would be pushed below the shuffle, and each branch would read the files again.
    shuffled_df = with_evaluated(shuffled_df, "has_id", col("insert_id").isNotNull())
    deduped_df = (
        shuffled_df.filter("has_id")
        .dropDuplicates(["digest", "reader"])
        .dropDuplicates(["digest"])
    )
    output_df = deduped_df.select(_ENTRY_SCHEMA.names).union(
        shuffled_df.filter("NOT has_id").select(_ENTRY_SCHEMA.names)
    )
    return start(output_df, "append", table.append_once, schedule, source_can_end=False)


def stream_lines(
    spark: SparkSession, bucket: str, destination: str, schedule: Schedule
) -> StreamingQuery:
    """Append new lines from all files in the bucket to a log lines table, with their line numbers."""
    table = Table(spark, destination, LOG_LINES).create_if_absent()

    def write_batch(files_df: DataFrame, batch: str) -> None:
        table.append_once(read_file_lines(bucket, files_df), batch)

    return start(
        watch_bucket(spark, bucket, "", schedule),
        "append",
        write_batch,
        schedule,
        source_can_end=False,
    )


def match_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of ``stream_error_matches``."""
    return KeyedTable(spark, path, _MATCH_SCHEMA, _MATCH_KEY_SCHEMA.names)


def stream_error_matches(
    spark: SparkSession, source: str, destination: str, schedule: Schedule
) -> StreamingQuery:
    """Join failed requests to their error lines, streaming from a table of numbered log lines.

    An unmatched failure is written immediately as a placeholder with null error columns, which is deleted when
    its first match arrives. Lines from both logs are buffered in the state of a stream-stream join.
    """
    table = match_table(spark, destination)
    is_match = col("error_file").isNotNull()

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        placeholders_df = batch_df.groupBy(*FAILURE_COLUMNS).agg(
            bool_or(is_match).alias("withdrawn")
        )
        matches_df = batch_df.filter(is_match).withColumn("withdrawn", lit(False))
        table.upsert(
            matches_df.unionByName(placeholders_df, allowMissingColumns=True),
            batch,
            col("withdrawn"),
        )

    return start(
        match_failures_to_errors(watch_table(spark, source, LOG_LINES, schedule)),
        "append",
        write_batch,
        schedule,
    )
