"""Jobs that build derived tables from parsed requests. None of them overwrites an existing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, hll_union, zeroifnull

from logweir.operators.log_tables import anonymize, deduplicate_with_counts
from logweir.operators.sketches import build_daily_client_sketches
from logweir.operators.traffic import aggregate_daily_traffic
from logweir.schemas import BINARY, DATE, LONG, TIMESTAMP, build_schema
from logweir.sources.keyed_tables import KeyedTable
from logweir.sources.tables import write_new_table

_DAILY_SUMMARY_SCHEMA = build_schema(
    log_day=DATE, status=LONG, requests=LONG, bytes_sent=LONG, last_seen=TIMESTAMP
)
_CLIENT_SKETCHES_SCHEMA = build_schema(log_day=DATE, requests=LONG, clients=BINARY)


def compact(logs: DataFrame, output: str) -> DataFrame:
    """Write deduplicated requests with a ``copies`` count to a new table partitioned by day, and return it.

    Deduplication spreads a large day over many files and coalesces a small one into one. Each file is sorted by time.
    """
    sorted_logs = deduplicate_with_counts(logs).sortWithinPartitions(
        "log_day", "time_local"
    )
    return write_new_table(sorted_logs, output, partition_by=["log_day"])


def export_anonymized(logs: DataFrame, output: str, secret: bytes) -> DataFrame:
    """Write an anonymized copy of the requests for sharing and return it. The secret is not written."""
    return write_new_table(anonymize(logs, secret), output)


def daily_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of traffic totals, keyed by UTC day and status."""
    return KeyedTable(spark, path, _DAILY_SUMMARY_SCHEMA, ["log_day", "status"])


def merge_into_daily_summary(
    summary: KeyedTable, new_logs: DataFrame, load_id: str
) -> None:
    """Add new requests, including late-arriving ones, to the stored totals. Idempotent per ``load_id``."""
    sum_cols = {
        name: col(name) + zeroifnull(f"stored.{name}")
        for name in ("requests", "bytes_sent")
    }
    merged = summary.with_stored(aggregate_daily_traffic(new_logs)).withColumns(
        {**sum_cols, "last_seen": greatest("last_seen", "stored.last_seen")}
    )
    summary.upsert(merged, load_id)


def client_sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of HLL sketches, one per UTC day, used to estimate distinct clients over any date range."""
    return KeyedTable(spark, path, _CLIENT_SKETCHES_SCHEMA, ["log_day"])


def merge_into_client_sketches(
    sketches: KeyedTable, new_logs: DataFrame, load_id: str
) -> None:
    """Merge the clients in ``new_logs`` into the stored daily sketches. Idempotent per ``load_id``."""
    merged_cols = {
        "requests": col("requests") + zeroifnull("stored.requests"),
        "clients": coalesce(hll_union("clients", "stored.clients"), "clients"),
    }
    sketches.upsert(
        sketches.with_stored(build_daily_client_sketches(new_logs)).withColumns(
            merged_cols
        ),
        load_id,
    )
