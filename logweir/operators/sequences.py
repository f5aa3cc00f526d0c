"""Order-dependent transformations that avoid sorting an entire table or key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    floor,
    get,
    lag,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    split,
    struct,
    unix_seconds,
)

from logweir.functions.columns import ColumnOrName, as_column, total
from logweir.functions.times import is_within, time_slot_index
from logweir.sources.workspace import materialize

_RANGE_CHUNK = 4096


def with_range(
    df: DataFrame, name: str, first: ColumnOrName, last: ColumnOrName
) -> DataFrame:
    """Explode the integers ``first`` to ``last`` inclusive into column ``name``, in chunks to bound array size."""
    first, last = as_column(first), as_column(last)
    chunks = df.withColumn("_chunk", explode(sequence(first, last, lit(_RANGE_CHUNK))))
    chunk_end = least(col("_chunk") + (_RANGE_CHUNK - 1), last)
    return chunks.withColumn(name, explode(sequence("_chunk", chunk_end))).drop(
        "_chunk"
    )


def fill_gaps(series: DataFrame, slot_col: str) -> DataFrame:
    """Add a row of nulls for every integer missing between the minimum and maximum of ``slot_col``."""
    bounds = series.agg(F.min(slot_col).alias("first"), F.max(slot_col).alias("last"))
    chunk_starts = bounds.withColumn(
        "first", explode(sequence("first", "last", lit(_RANGE_CHUNK)))
    )
    chunks = chunk_starts.repartition(
        series.sparkSession.sparkContext.defaultParallelism, "first"
    )
    slots = with_range(
        chunks, slot_col, "first", least(col("first") + (_RANGE_CHUNK - 1), "last")
    )
    return slots.select(slot_col).join(series, slot_col, "left")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Sequence[str],
    block_seconds: int,
) -> DataFrame:
    """Add a ``previous`` struct with the ``lag_cols`` of the key's preceding row, or null for its first row.

    ``order_by`` must start with a timestamp and be unique within a key. Rows are sorted within time blocks to
    spread hot keys across tasks; only the first and last row of each block are then shuffled by key.
    """
    lag_struct = struct(*lag_cols)
    block_window = Window.partitionBy(
        *keys, time_slot_index(order_by[0], block_seconds)
    ).orderBy(*order_by)
    lagged = df.withColumns(
        {
            "previous": lag(lag_struct).over(block_window),
            "_ends_block": lead(order_by[0]).over(block_window).isNull(),
        }
    )
    is_block_start = col("previous").isNull()
    block_starts = (
        lagged.filter(is_block_start | col("_ends_block"))
        .withColumn(
            "_before",
            lag(lag_struct).over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
        .filter(is_block_start)
        .select(*df.columns, col("_before").alias("previous"))
    )
    return lagged.filter(~is_block_start).drop("_ends_block").unionByName(block_starts)


def with_time_blocks(
    df: DataFrame, time_col: str, block_seconds: int, overlap_seconds: int
) -> DataFrame:
    """Assign rows to overlapping time blocks, for windows with a short lookback or lookahead.

    Each row is assigned to its own ``block`` and flagged ``is_own``. If the time ``overlap_seconds`` later
    (earlier, if negative) falls in another block, the row is replicated there for that block's windows.
    """
    if abs(overlap_seconds) > block_seconds:
        raise ValueError("a block must be at least as long as the reach")
    own_block = time_slot_index(time_col, block_seconds)
    overlap_block = floor((unix_seconds(time_col) + overlap_seconds) / block_seconds)
    blocks = df.withColumn(
        "block", explode(array_distinct(array(own_block, overlap_block)))
    )
    return blocks.withColumn("is_own", col("block") == own_block)


def with_span_numbers(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Assign the same ``span_no`` to a key's spans that overlap or are within ``gap_seconds`` of each other.

    Spans run from ``started_at`` to ``ended_at``. Callers pre-aggregate raw rows into one span per time slot,
    so the number of spans per key is bounded by the time range rather than by traffic volume.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_opens", ~is_within(previous_max_end, "started_at", gap_seconds)
    )
    return flagged.withColumn("span_no", count_if("_opens").over(window)).drop("_opens")


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], **amounts: Column
) -> DataFrame:
    """Add a running total for each named integer amount. ``order_by`` must define a unique global ordering.

    The table is range-partitioned and summed in parallel. One subtotal per partition is collected to compute
    each partition's starting offset. ``NAME_total`` holds the grand total.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sums = partitioned.groupBy("_range").agg(
        *(total(amount).alias(name) for name, amount in amounts.items())
    )
    subtotals = {row["_range"]: row for row in sums.collect()}
    partition_ids = range(max(subtotals, default=0) + 1)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {}
    for name, amount in amounts.items():
        offsets = list(
            accumulate(
                (subtotals[i][name] if i in subtotals else 0 for i in partition_ids),
                initial=0,
            )
        )
        offsets_array = split(lit(" ".join(map(str, offsets))), " ").cast(
            "array<bigint>"
        )
        columns[name] = get(offsets_array, "_range") + F.sum(amount).over(
            running_window
        )
        columns[f"{name}_total"] = lit(offsets[-1])
    return partitioned.withColumns(columns).drop("_range")
