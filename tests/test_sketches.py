"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)

from logweir.plans import requests as queries
from tests.comparing import records, read_table_records


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a high-cardinality dataset with too many addresses, sizes and URLs for any sketch to store exactly."""
    folder = tmp_path_factory.mktemp("crowded")
    row_id = col("id")
    bucket = pmod(xxhash64(row_id), lit(10_000))
    url = (
        when(bucket < 3000, "/hot")
        .when(bucket < 3053, "/just-heavy")
        .when(bucket < 3090, "/just-light")
    )
    spark.range(300_000).select(
        format_string("client-%d", row_id % 90_001).alias("remote_addr"),
        timestamp_seconds(row_id * 3).alias("time_local"),
        url.otherwise(format_string("/page-%d", row_id)).alias("request_url"),
        lit(200).cast("bigint").alias("status"),
        (bucket * bucket).alias("body_bytes_sent"),
    ).write.parquet(str(folder / "access_logs.parquet"))
    return str(folder)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def requests(folder):
    return read_table_records(folder, "access_logs")


def test_approx_active_clients_within_error_bounds(spark, folder, requests):
    addresses_by_day = defaultdict(list)
    for row in requests:
        if row["remote_addr"] is not None and row["time_local"]:
            addresses_by_day[row["time_local"].date()].append(row["remote_addr"])
    rows = records(queries.approx_active_clients(spark, folder))
    assert sorted(row["log_day"] for row in rows) == sorted(addresses_by_day)
    for row in rows:
        weekly_clients = set().union(
            *(
                addresses_by_day.get(row["log_day"] - timedelta(days_ago), ())
                for days_ago in range(7)
            )
        )
        assert row["requests"] == len(addresses_by_day[row["log_day"]])
        assert row["daily_clients"] == pytest.approx(
            len(set(addresses_by_day[row["log_day"]])), rel=0.05
        )
        assert row["weekly_clients"] == pytest.approx(len(weekly_clients), rel=0.05)


def test_approx_size_percentiles_within_error_bounds(spark, folder, requests):
    sizes_by_group = defaultdict(list)
    for row in requests:
        if row["body_bytes_sent"] is not None and row["time_local"]:
            sizes_by_group[row["time_local"].date(), row["status"]].append(
                row["body_bytes_sent"]
            )
    rows = records(queries.approx_size_percentiles(spark, folder))
    assert len(rows) == len(sizes_by_group)
    for row in rows:
        sizes = sorted(sizes_by_group[row["log_day"], row["status"]])
        assert (row["responses"], row["max_bytes"]) == (len(sizes), sizes[-1])
        for percentile in (50, 95, 99):
            min_rank, max_rank = (
                (percentile + tolerance) * len(sizes) / 100 for tolerance in (-0.5, 0.5)
            )
            assert (
                row[f"p{percentile}_bytes"]
                in sizes[max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank)]
            )


def test_approx_heavy_urls_within_error_bounds(spark, folder, requests):
    counts = Counter(
        row["request_url"] for row in requests if row["request_url"] is not None
    )
    total_requests = counts.total()
    rows = records(queries.approx_heavy_urls(spark, folder))
    assert {
        url for url, count in counts.items() if count >= 0.005 * total_requests
    } <= {row["request_url"] for row in rows}
    for row in rows:
        assert counts[row["request_url"]] >= 0.004 * total_requests
        assert (
            abs(row["estimated_requests"] - counts[row["request_url"]])
            <= 0.001 * total_requests
        )
        assert row["total_requests"] == total_requests
