"""Tests for order-dependent operators on data spread across multiple partitions."""

from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit

from logweir.operators import sequences
from tests.builders import at, logs, request
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def divided(spark):
    """Return a session with AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("size", [1, 3, 500])
def test_running_totals_accumulate_across_range_partitions(divided, size):
    amounts = Random(size).choices([-5, 0, 7, 2**31, 2**40], k=size)
    df = divided.createDataFrame(list(enumerate(amounts)), "id bigint, amount bigint")
    sorted_rows = sorted(enumerate(amounts), key=lambda row: (-row[1], row[0]))
    running_totals = accumulate(amount for _, amount in sorted_rows)
    result_df = sequences.with_running_totals(
        df, [desc("amount"), "id"], rank=lit(1), sum=col("amount")
    )
    expected = [
        (*row, rank, size, total, sum(amounts))
        for rank, (row, total) in enumerate(zip(sorted_rows, running_totals), 1)
    ]
    assert_rows_equal(result_df, expected)
    assert len(result_df.inputFiles()) >= min(size, 8)


@pytest.mark.parametrize("last", [-3, 4092, 4093, 9000])
def test_range_is_complete_across_chunk_boundaries(spark, last):
    numbers_df = sequences.with_range(spark.range(1), "number", lit(-3), lit(last))
    assert_rows_equal(numbers_df.select("number"), zip(range(-3, last + 1)))


@pytest.mark.parametrize("block_seconds", [1, 7, 10_000])
def test_previous_row_is_independent_of_block_size(divided, block_seconds):
    offsets = {
        key: sorted(Random(repr(key)).sample(range(-100, 200), 80))
        for key in ("a", "b", None)
    }
    df = logs(
        divided,
        [
            request(offset, remote_addr=key)
            for key in offsets
            for offset in offsets[key]
        ],
    )
    lagged_df = sequences.with_previous(
        df, ["remote_addr"], ["time_local"], ["time_local"], block_seconds
    )
    expected = [
        (key, *pair)
        for key in offsets
        for pair in pairwise([None, *map(at, offsets[key])])
    ]
    assert_rows_equal(
        lagged_df.select(
            "remote_addr", col("previous.time_local").alias("before"), "time_local"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "reach, copies",
    [(10, [(at(90), 1), (at(99.5), 1)]), (-10, [(at(0), -1), (at(9.5), -1)])],
)
def test_only_rows_near_block_boundary_are_replicated(spark, reach, copies):
    offsets = [0, 9.5, 10, 89.5, 90, 99.5]
    blocks_df = sequences.with_time_blocks(
        logs(spark, map(request, offsets)), "time_local", 100, reach
    )
    expected = [(at(offset), 0, True) for offset in offsets] + [
        (*copy, False) for copy in copies
    ]
    first_block = int(at(0).timestamp()) // 100
    assert_rows_equal(
        blocks_df.select("time_local", col("block") - first_block, "is_own"), expected
    )
