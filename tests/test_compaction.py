"""Tests for compacting the log table into daily partitions. All requests are synthetic."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from logweir.jobs import log_upkeep
from logweir.operators import log_tables
from logweir.schemas import ACCESS_LOGS
from tests.builders import logs, request
from tests.comparing import assert_rows_equal
from tests.test_every_query import run_and_capture_plans

SECONDS_PER_DAY = 86400


def folded(requests):
    counts = Counter(tuple(record.values()) for record in requests)
    return [(*row, row[2] and row[2].date(), copies) for row, copies in counts.items()]


def test_compaction_shuffles_and_sorts_once(spark, odd_dir):
    _, plans = run_and_capture_plans(spark, "access_log_compaction", odd_dir)
    assert plans.count("Exchange") == plans.count("Sort [") == 1
    assert "HashAggregate" not in plans


@pytest.mark.parametrize("part_rows", [5, 1000])
def test_removes_only_exact_duplicates(spark, tmp_path, monkeypatch, part_rows):
    monkeypatch.setattr(log_tables, "_LEAST_PART_ROWS", part_rows)
    null_cases = [request(**{name: None}) for name in ACCESS_LOGS.names] + [
        dict.fromkeys(ACCESS_LOGS.names)
    ]
    url_cases = [request(request_url=url) for url in ("", "/a", "/A", "/a ")]
    epoch_offset = -(date(2024, 2, 5) - date(1970, 1, 1)).days * SECONDS_PER_DAY
    time_cases = [
        request(offset)
        for offset in (
            0.000001,
            SECONDS_PER_DAY - 0.000001,
            SECONDS_PER_DAY,
            epoch_offset,
            epoch_offset - 1,
        )
    ]
    requests = (null_cases + url_cases + time_cases) * 2 + null_cases[:3] + [request(7)]
    assert_rows_equal(
        log_upkeep.compact(logs(spark, requests), str(tmp_path / "compact")),
        folded(requests),
    )


def test_writes_sorted_files_and_splits_only_large_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(log_tables, "_MOST_PART_ROWS", 100)
    requests = [request(offset) for offset in range(200, 0, -1)] * 2 + [
        request(SECONDS_PER_DAY + offset) for offset in range(90)
    ]
    assert_rows_equal(
        log_upkeep.compact(logs(spark, requests), str(tmp_path / "compact")),
        folded(requests),
    )
    files = list(tmp_path.glob("compact/*/*.parquet"))
    assert Counter(path.parent.name for path in files) == {
        "log_day=2024-02-05": 4,
        "log_day=2024-02-06": 1,
    }
    for file in files:
        timestamps = pq.read_table(file)["time_local"].to_pylist()
        assert timestamps == sorted(timestamps)


@pytest.mark.parametrize("seconds", [0, None])
def test_deduplicates_hot_key_before_repartitioning(spark, monkeypatch, seconds):
    monkeypatch.setattr(log_tables, "_MOST_PART_ROWS", 100)
    original_repartition = log_tables._deal_by_day
    row_counts = []

    def repartition_spy(df, *args):
        row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(log_tables, "_deal_by_day", repartition_spy)
    requests = [request(seconds)] * 500 + [request(SECONDS_PER_DAY)] * 2
    assert_rows_equal(
        log_tables.deduplicate_with_counts(logs(spark, requests)), folded(requests)
    )
    assert row_counts == [3]
