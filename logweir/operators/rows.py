"""General-purpose DataFrame helpers that filter rows or add columns without shuffling the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct

# Spark's default lets each task hold 64 MB Arrow batches off-heap, once in the JVM and again in Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def with_evaluated(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expr`` exactly once per row.

    Predicate pushdown inlines a regular column's expression into every filter pushed past it, which would
    parse the same text several times. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, explode(array(expr)))


def with_table_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row.

    Uses a scalar subquery, because an unpartitioned window would shuffle all rows to a single task.
    """
    totals = df.agg(
        struct(*(expr.alias(name) for name, expr in aggregates.items()))
    ).scalar()
    return df.withColumns({name: totals[name] for name in aggregates})


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that can be pushed down to the scan."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE coalescing small but costly partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(df: DataFrame) -> None:
    """Limit the size of the Arrow batches the session sends to Python, unless a limit is already configured."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
