"""Tests for joining failed requests to error log lines. All lines, including malformed ones, are synthetic."""

from logweir.schemas import LOG_LINES
from logweir.streaming import raw_logs
from tests.builders import (
    envelope,
    make_error_payload,
    make_log_line_rows,
    make_access_payload,
)
from tests.comparing import assert_rows_equal
from tests.test_streams import StreamHarness


def test_each_log_is_scanned_and_parsed_once_per_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, raw_logs.stream_error_matches, LOG_LINES)
    for name in "a", "b":
        plan = harness.plan_of_step(
            make_log_line_rows(
                f"stdout/{name}", [envelope(make_access_payload(status=502))]
            )
        )
        assert plan.count("FileScan") == plan.count("from_json(StructField(items") == 2
        assert plan.count("- Exchange") == 2


def test_preserves_duplicate_and_edge_case_rows(spark, tmp_path):
    failed_line = envelope(make_access_payload(3, status=502))
    no_address_line = envelope(make_access_payload(3, status=500, remote_addr=""))
    request_rows = make_log_line_rows(
        "stdout/a",
        [
            failed_line,
            failed_line,
            no_address_line,
            envelope(make_access_payload(3)),
            envelope(None),
            None,
            "",
            "{",
        ],
    )
    error_rows = make_log_line_rows(
        "stderr/a", [envelope(make_error_payload(0, "down"))] * 2 + [None, ""]
    )
    notice_rows = make_log_line_rows(
        "stderr/b", [envelope("2024/02/05 00:00:03 [notice] 7#7: reloading")]
    )
    harness = StreamHarness(spark, tmp_path, raw_logs.stream_error_matches, LOG_LINES)
    table = raw_logs.match_table(spark, harness.destination)
    harness.step(
        request_rows
        + notice_rows
        + make_log_line_rows(None, [failed_line])
        + [("stdout/b", None, None, failed_line)]
    )
    assert_rows_equal(
        table.read().select("line_no", "error_line"),
        [(1, None), (2, None), (3, None), (None, None)],
    )
    harness.step(error_rows)
    expected_matches = [
        (line_no, error_line) for line_no in (1, 2, None) for error_line in (1, 2)
    ]
    assert_rows_equal(
        table.read().select("line_no", "error_line"), [*expected_matches, (3, None)]
    )
