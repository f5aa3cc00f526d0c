"""Small general-purpose expressions and aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

ColumnOrName = Column | str

_INTEGER = r"\A[+-]?[0-9]+\z"


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def parse_integer(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, returning null on overflow or any other text."""
    text = as_column(text)
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of ``pattern`` from ``text``, or null if it is unmatched or empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def total(col: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return zeroifnull(F.sum(col))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate function: return the non-null value with the highest ``count``, breaking ties by smallest value."""
    value = as_column(value)
    sort_key = struct((-as_column(count)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def seeded_random_int(
    num_values: Column | int, seed: int, *key_cols: ColumnOrName
) -> Column:
    """Return a uniform integer from 0 to ``num_values - 1``, determined only by ``seed`` and ``key_cols``.

    Unlike ``rand(seed)``, the result is stable across repartitioning and task retries.
    """
    return pmod(xxhash64(lit(seed).cast("bigint"), *key_cols), lit(num_values))
