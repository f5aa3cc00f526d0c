"""Shared streaming utilities: scheduling, the table source and exactly-once micro-batch writes to tables."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logweir.sources.filesystem import FileSystem
from logweir.sources.workspace import cached, scratch_scope

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a streaming query.

    With an ``interval``, the query runs until stopped. With None, it processes the available data and stops.
    ``max_files_per_batch`` splits a backlog into several micro-batches. ``state_partitions`` overrides the
    session's shuffle partition count; every batch commits each state partition, and the count cannot be changed
    after the first run.
    """

    checkpoint: str
    interval: str | None = "5 minutes"
    max_files_per_batch: int | None = None
    state_partitions: int | None = None

    @property
    def source_options(self) -> dict[str, str]:
        """File source options. By default, Spark would skip files more than a week older than the newest one."""
        rate_limit = (
            {"maxFilesPerTrigger": str(self.max_files_per_batch)}
            if self.max_files_per_batch
            else {}
        )
        return {"maxFileAge": "36500d", **rate_limit}


def watch_table(
    spark: SparkSession, path: str, schema: StructType, schedule: Schedule
) -> DataFrame:
    """Stream the rows of each new Parquet file in a table's directory."""
    FileSystem(spark, path).make_folder(path)
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **schedule.source_options)
        .parquet(path)
    )


def start(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, str], object],
    schedule: Schedule,
    source_can_end: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with the cached rows and the name of each non-empty micro-batch.

    A batch replayed after a failure keeps its name, which tables use to make writes idempotent. The name
    includes the query ID, so a query with a new checkpoint is not mistaken for a replay.
    Python sources cannot terminate a query themselves (``source_can_end=False``); without an interval, this call
    blocks until the available data is processed and then stops the query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Caching also commits the state of every partition, even if ``write_batch`` skips a replayed batch.
        with cached(batch_df), scratch_scope(spark):
            if not batch_df.isEmpty():
                write_batch(batch_df, f"stream-{UUID(query_id).hex}-{batch_id:09d}")

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    needs_manual_stop = not schedule.interval and not source_can_end
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", schedule.checkpoint
    )
    # A streaming query copies the session config when it starts.
    conf = stream_df.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, schedule.state_partitions or original_partitions)
    try:
        query = (
            (writer if needs_manual_stop else writer.trigger(**trigger))
            .foreachBatch(process_batch)
            .start()
        )
    finally:
        conf.set(_SHUFFLE_PARTITIONS, original_partitions)
    if needs_manual_stop:
        query.processAllAvailable()
        query.stop()
    return query
