"""Tests for tables derived from the typed log table. All secrets are dummy values."""

import hmac
import ipaddress
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from logweir.jobs import log_upkeep
from logweir.operators.log_tables import repeat_rows
from logweir.operators.sketches import estimate_clients_between
from logweir.plans.requests import anonymized_log_export
from tests.brute_force.logs import extract_url_path
from tests.builders import at, logs, request
from tests.comparing import assert_rows_equal, read_table_records


def get_network_address(address):
    try:
        return str(ipaddress.IPv4Network(f"{address}/24", strict=False).network_address)
    except ValueError:
        return None


@pytest.mark.parametrize(
    "secret", [b"made-up secret", b"long made-up secret " * 5], ids=["short", "long"]
)
def test_export_anonymizes_addresses_users_and_query_strings(spark, data_dir, secret):
    def anonymize_row(row):
        signed_in = row["remote_user"] not in (None, "", "-")
        token = (
            hmac.digest(secret, row["remote_user"].encode(), "sha256").hex()
            if signed_in
            else None
        )
        retained_fields = (
            row["time_local"],
            row["http_method"],
            extract_url_path(row["request_url"]),
            row["status"],
            row["body_bytes_sent"],
        )
        return (
            get_network_address(row["remote_addr"]),
            signed_in,
            token,
            *retained_fields,
        )

    assert_rows_equal(
        anonymized_log_export(spark, data_dir, secret),
        map(anonymize_row, read_table_records(data_dir, "access_logs")),
    )


def test_compaction_partitions_by_day_and_never_overwrites(spark, tmp_path):
    requests_df = logs(spark, [request(0), request(0), request(86400), request(None)])
    output_path = tmp_path / "compact"
    compacted_df = log_upkeep.compact(requests_df, str(output_path))
    assert_rows_equal(
        compacted_df.select("log_day", "copies"),
        [(date(2024, 2, 5), 2), (date(2024, 2, 6), 1), (None, 1)],
    )
    assert len(list(output_path.glob("log_day=*/*.parquet"))) == 3
    with pytest.raises(AnalysisException):
        log_upkeep.compact(requests_df, str(output_path))


def test_daily_summary_merge_is_idempotent(spark, tmp_path):
    summary = log_upkeep.daily_summary_table(spark, str(tmp_path / "summary"))
    log_upkeep.merge_into_daily_summary(
        summary, logs(spark, [request(9), request(None, status=None)]), "first"
    )
    for _ in range(2):
        log_upkeep.merge_into_daily_summary(
            summary, logs(spark, [request(5), request(None, status=None)]), "late"
        )
    assert_rows_equal(
        summary.read(),
        [(date(2024, 2, 5), 200, 2, 20, at(9)), (None, None, 2, 20, None)],
    )


def test_client_sketches_merge_loads_and_support_date_range_queries(spark, tmp_path):
    sketches = log_upkeep.client_sketch_table(spark, str(tmp_path / "sketches"))
    for load_id, visits in {
        "first": [(0, "a"), (1, "b")],
        "late": [(0, "a"), (0, "c"), (20, "d")],
    }.items():
        batch_df = logs(
            spark, [request(day * 86400, remote_addr=client) for day, client in visits]
        )
        log_upkeep.merge_into_client_sketches(sketches, batch_df, load_id)
    assert_rows_equal(sketches.read().select("requests"), [(3,), (1,), (1,)])
    assert_rows_equal(
        estimate_clients_between(sketches.read(), date(2024, 2, 1), date(2024, 2, 6)),
        [(3,)],
    )
    assert_rows_equal(
        estimate_clients_between(sketches.read(), date(2023, 1, 1), date(2023, 1, 2)),
        [(0,)],
    )


def test_repeat_rows_expands_large_counts_in_chunks(spark):
    counts = {"none": 0, "one": 1, "full": 5, "over": 6, "many": 23}
    df = spark.createDataFrame(list(counts.items()), "name string, times bigint")
    assert_rows_equal(
        repeat_rows(df, "times", per_task=5),
        [(name,) for name, n in counts.items() for _ in range(n)],
    )
