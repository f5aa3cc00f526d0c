"""Maintenance and export operations for the typed log table."""

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from logweir.functions.requests import (
    escape_apostrophes,
    ipv4_network,
    is_present,
    hmac_sha256,
)
from logweir.functions.times import DAY, time_slot_index, utc_day
from logweir.functions.urls import url_path
from logweir.operators.rows import get_shuffle_partitions
from logweir.operators.sequences import with_range
from logweir.schemas import ACCESS_LOGS

# Fields that downstream consumers of the escaped format expect to be escaped.
ESCAPED_FIELDS = ("http_method", "request_url", "http_protocol", "http_user_agent")

_COPIES_PER_TASK = 1_000_000

# Bounds on the target partition size (total rows / shuffle partitions) used to split each day.
_LEAST_PART_ROWS = 100_000
_MOST_PART_ROWS = 1_000_000


def _deal_by_day(rows: DataFrame, day: Column, parts: dict[int, int]) -> DataFrame:
    """Repartition each day into ``parts[day]`` dedicated partitions. Duplicate requests get the same ``_part``."""

    def lookup(mapping: dict[int, int]) -> Column:
        return create_map(*(lit(x) for pair in mapping.items() for x in pair)).cast(
            "map<bigint,int>"
        )[day]

    offsets = dict(zip(parts, accumulate(parts.values(), initial=0)))
    partition_id = lookup(offsets) + pmod(F.hash(*ACCESS_LOGS.names), lookup(parts))
    return rows.withColumn("_part", partition_id).repartitionById(
        max(sum(parts.values()), 1), "_part"
    )


def deduplicate_with_counts(logs: DataFrame) -> DataFrame:
    """Return one row per distinct request, with its ``log_day`` and its occurrence count in ``copies``.

    Duplicates fall on the same day, so a single shuffle co-locates them and partitions by day, and a single sort
    deduplicates and orders by time. An initial scan of only the timestamps sets each day's partition count.
    Days with a hot timestamp are pre-aggregated so that a heavily duplicated request does not overload one task.
    """
    columns = ACCESS_LOGS.names
    day = zeroifnull(
        time_slot_index("time_local", DAY)
    )  # Null timestamps are partitioned with day 0.
    counts = logs.groupBy("time_local").count()
    stats = (
        counts.groupBy(day.alias("day"))
        .agg(F.sum("count").alias("rows"), F.max("count").alias("peak"))
        .collect()
    )
    avg_partition_rows = sum(row.rows for row in stats) // get_shuffle_partitions(logs)
    target_rows = min(max(avg_partition_rows, _LEAST_PART_ROWS), _MOST_PART_ROWS)

    is_skewed = day.isin([row.day for row in stats if row.peak > target_rows / 10])
    pre_aggregated = (
        logs.filter(is_skewed).groupBy(columns).agg(F.count("*").alias("copies"))
    )
    counted = pre_aggregated.unionByName(
        logs.filter(~is_skewed).select(*columns, lit(1).alias("copies"))
    )
    partitioned = _deal_by_day(
        counted, day, {row.day: ceil(row.rows / target_rows) for row in stats}
    )

    other_columns = [name for name in columns if name != "time_local"]
    window = Window.partitionBy(
        "log_day", "time_local", *other_columns, "_part"
    ).orderBy("copies")
    total = F.sum("copies").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = partitioned.withColumn("log_day", utc_day("time_local")).withColumns(
        {"_nth": row_number().over(window), "_total": total}
    )
    return numbered.filter("_nth = 1").select(
        *columns, "log_day", col("_total").alias("copies")
    )


def count_overlap(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count the copies of each distinct ``source`` row that ``target`` lacks (``missing``) and contains (``held``).

    Both sides are counted in a single aggregation, which combines duplicates map-side before the shuffle.
    """
    combined = source.withColumn("is_new", lit(True)).unionByName(
        target.withColumn("is_new", lit(False))
    )
    n_source = count_if("is_new")
    n_target = count_if(~col("is_new"))
    counts = combined.groupBy(source.columns).agg(
        greatest(n_source - n_target, lit(0)).alias("missing"),
        least(n_source, n_target).alias("held"),
    )
    return counts.filter(col("missing") + col("held") > 0)


def repeat_rows(
    rows: DataFrame, count_col: str, per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row ``count_col`` times. Counts above ``per_task`` are first chunked and repartitioned."""
    count = col(count_col)
    chunks = (
        rows.filter(count > per_task)
        .withColumn("_done", explode(sequence(lit(0), count - 1, lit(per_task))))
        .withColumn(count_col, least(count - col("_done"), lit(per_task)))
        .repartition(rows.sparkSession.sparkContext.defaultParallelism, "_done")
        .drop("_done")
    )
    all_chunks = rows.filter(count.between(1, per_task)).unionByName(chunks)
    return with_range(all_chunks, "_copy", lit(1), count_col).drop("_copy", count_col)


def with_escaped_apostrophes(logs: DataFrame) -> DataFrame:
    """Escape apostrophes in the ``ESCAPED_FIELDS`` columns with a backslash."""
    return logs.withColumns(
        {field: escape_apostrophes(field) for field in ESCAPED_FIELDS}
    )


def anonymize(logs: DataFrame, secret: bytes) -> DataFrame:
    """Remove full IP addresses, usernames, query strings, referers and user agents from the logs.

    Each username is replaced by an HMAC token that can only be linked back to it with ``secret``.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    signed_in = is_present("remote_user")
    return logs.select(
        ipv4_network("remote_addr").alias("network"),
        signed_in.alias("signed_in"),
        when(signed_in, hmac_sha256("remote_user", secret)).alias("user_token"),
        "time_local",
        "http_method",
        url_path("request_url").alias("request_path"),
        "status",
        "body_bytes_sent",
    )
