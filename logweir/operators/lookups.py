"""Joins between a large, possibly skewed DataFrame and a lookup table with few rows per key."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from logweir.operators.rows import get_shuffle_partitions
from logweir.sources.datasets import get_input_size_bytes

JoinType = Literal["inner", "left", "semi", "anti"]

MAX_BROADCAST_BYTES = 8 << 20

_ROWS_PER_SALT = 200

# Maximum number of 64-bit words in a Bloom filter, and the number of bits each key sets within one word.
_BLOOM_WORDS, _BLOOM_BITS = 1 << 20, 4


def _salt_bucket_count(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return each join key's salt bucket count: a power of two based on its row count, capped at the partition count.

    The number of keys larger than an average partition cannot exceed the partition count, which bounds the collect.
    """
    num_partitions = get_shuffle_partitions(rows)
    # Cast so that a key hashes identically on both sides of the join, even if the column types differ.
    key = xxhash64(
        *(col(name).try_cast(dtype) for name, dtype in rows.select(*on).dtypes)
    )
    key_counts = rows.groupBy(key).count().filter(col("count") > _ROWS_PER_SALT)
    hot_keys = defaultdict(list)
    for key_hash, row_count in key_counts.orderBy(desc("count")).head(num_partitions):
        hot_keys[
            min(1 << (row_count // _ROWS_PER_SALT).bit_length(), num_partitions)
        ].append(key_hash)
    return coalesce(
        *(
            when(key.isin(hashes), num_buckets)
            for num_buckets, hashes in hot_keys.items()
        ),
        lit(1)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    spread_by: Column | str | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys in ``rows`` to reduce skew.

    Only the ``table`` rows for hot keys are replicated. The salt is derived from ``spread_by``, which defaults to
    the input partition ID so that even identical rows can be spread across buckets.
    """
    num_buckets = _salt_bucket_count(rows, on)
    salt = pmod(
        F.hash(spark_partition_id() if spread_by is None else spread_by), num_buckets
    )
    salted_table = table.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return (
        rows.withColumn("_salt", salt)
        .join(salted_table, [*on, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    spread_by: Column | str | None = None,
) -> DataFrame:
    """Join ``rows`` to a file-backed lookup ``table``, such as one returned by ``materialize``.

    Broadcasts the table if its files are small enough, and falls back to ``salted_join`` otherwise.
    """
    if get_input_size_bytes(table) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, how, spread_by)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: Literal["semi", "anti"] = "semi"
) -> DataFrame:
    """Semi- or anti-join wide ``rows`` to file-backed ``keys`` on a unique key, without sorting the rows."""
    strategy = (
        "broadcast"
        if get_input_size_bytes(keys) <= MAX_BROADCAST_BYTES
        else "shuffle_hash"
    )
    return rows.join(keys.hint(strategy), keys.columns, how)


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the ``rows`` whose key is in ``keys``, plus some false positives, without shuffling the rows.

    Broadcasts a fixed-size Bloom filter. Beyond roughly ten million keys, only the false positive rate grows.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(_BLOOM_WORDS))
    positions = (
        shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in positions),
    )
    bloom = keys.groupBy(word_index.alias("_bloom_word")).agg(
        bit_or(mask).alias("_bloom_bits")
    )
    might_contain = (word_index == col("_bloom_word")) & (
        mask.bitwiseAND(bitwise_not("_bloom_bits")) == 0
    )
    return rows.join(broadcast(bloom), might_contain, "semi")
