"""Tests for archiving expired requests."""

import pytest

from logweir.jobs.retention import expire_logs
from logweir.schemas import ACCESS_LOGS
from logweir.sources.filesystem import FileSystem
from logweir.sources.tables import DailyTable, Table
from tests.builders import at, logs, request
from tests.comparing import assert_rows_equal
from tests.faults import SimulatedCrash, crash_on_call

SECONDS_PER_DAY = 86_400
TIME_OFFSETS_SECONDS = [
    -SECONDS_PER_DAY,
    -SECONDS_PER_DAY,
    99,
    100,
    100,
    101,
    SECONDS_PER_DAY,
    None,
]


@pytest.fixture
def expire(spark, tmp_path):
    DailyTable(spark, str(tmp_path / "logs"), ACCESS_LOGS).append(
        logs(spark, map(request, TIME_OFFSETS_SECONDS)).coalesce(1)
    )
    return lambda cutoff: expire_logs(
        spark,
        str(tmp_path / "logs"),
        str(tmp_path / "archive"),
        at(2 * SECONDS_PER_DAY + cutoff),
        2,
    )


def assert_oldest_rows_archived(spark, tmp_path, count):
    for table_name, offsets in {
        "archive": TIME_OFFSETS_SECONDS[:count],
        "logs": TIME_OFFSETS_SECONDS[count:],
    }.items():
        stored_df = spark.read.parquet(str(tmp_path / table_name)).select(
            ACCESS_LOGS.names
        )
        assert_rows_equal(stored_df, [request(offset).values() for offset in offsets])


def test_archives_only_expired_requests_and_rerun_leaves_files_unchanged(
    spark, tmp_path, expire
):
    unexpired_files = set(tmp_path.glob("logs/log_day=2024-02-06/*.parquet"))
    expire(100)
    assert_oldest_rows_archived(spark, tmp_path, 3)
    files_before_rerun = set(tmp_path.glob("*/log_day=*/*.parquet"))
    expire(100)
    assert (
        unexpired_files
        < files_before_rerun
        == set(tmp_path.glob("*/log_day=*/*.parquet"))
    )


@pytest.mark.parametrize(
    "fault", [(Table, "stage", 3), (FileSystem, "move", 4), (Table, "publish", 3)]
)
def test_next_run_recovers_from_crash_without_data_loss_or_duplicates(
    spark, tmp_path, expire, fault
):
    with crash_on_call(*fault), pytest.raises(SimulatedCrash):
        expire(100)
    expire(101)
    assert_oldest_rows_archived(spark, tmp_path, 5)
