"""Tests for streaming queries, stopped and restarted between input batches. Malformed lines are synthetic."""

import os
import time
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO

import pytest
from pyspark.errors import StreamingQueryException
from logweir.schemas import ACCESS_LOGS, EVENTS, LOG_LINES, SNAPSHOTS
from logweir.sources.tables import Table
from logweir.streaming import raw_logs, requests
from logweir.streaming.runner import Schedule
from logweir.streaming.snapshots import (
    run_periodic_snapshots,
    stream_snapshots,
    wall_clock,
)
from tests.builders import (
    HIDDEN_FILES,
    at,
    envelope,
    make_error_payload,
    make_log_line_rows,
    make_dataframe,
    make_access_payload,
    request,
    write_files,
)
from tests.comparing import assert_rows_equal, records
from tests.faults import crash_after_writing


class StreamHarness:
    """Run a streaming query with its own source, destination and checkpoint directories."""

    def __init__(self, spark, folder, start_stream, schema=None):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.source = str(folder / "source")
        self.destination = str(folder / "destination")
        self.start = lambda schedule: start_stream(
            spark, self.source, self.destination, schedule
        )

    def run(self, checkpoint="checkpoint"):
        self.start(
            Schedule(str(self.folder / checkpoint), interval=None)
        ).awaitTermination()

    def deliver(self, batch):
        if self.schema:
            Table(self.spark, self.source, self.schema).append(
                make_dataframe(self.spark, batch, self.schema)
            )
        else:
            write_files(self.folder / "source", batch)

    def step(self, batch):
        self.deliver(batch)
        self.run()

    def step_with_replay(self, batch):
        """Crash after the batch is written but before it is committed, then restart the query to replay it."""
        self.deliver(batch)
        with crash_after_writing(), pytest.raises(
            StreamingQueryException, match="SimulatedCrash"
        ):
            self.run()
        self.run()

    def plan_of_step(self, batch):
        """Process the batch and return the query's physical plan."""
        self.deliver(batch)
        query = self.start(Schedule(str(self.folder / "checkpoint"), interval=None))
        query.awaitTermination()
        with redirect_stdout(StringIO()) as stdout:
            query.explain()
        return stdout.getvalue()


def test_each_batch_appends_one_cumulative_snapshot(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, stream_snapshots, EVENTS)
    harness.run()
    assert spark.read.parquet(harness.destination).schema == SNAPSHOTS
    harness.step([("a", 2), (None, 4)])
    harness.step_with_replay([("A", 3), ("c", None)])
    harness.step([("a", 9)])
    harness.run()
    snapshots_df = spark.read.parquet(harness.destination)
    expected = {
        (2, 4): {"A": 2, None: 4},
        (3, 4): {"A": 5, None: 4, "C": None},
        (4, 9): {"A": 14, None: 4, "C": None},
    }
    assert_rows_equal(
        snapshots_df.drop("snapshot_at"),
        [
            (*item, *totals)
            for totals, sums_by_key in expected.items()
            for item in sums_by_key.items()
        ],
    )
    for row in records(snapshots_df):
        assert (
            row["snapshot_at"].second == 0
            and abs((datetime.now(UTC) - row["snapshot_at"]).total_seconds()) < 600
        )


def test_each_tick_appends_once_even_when_idle_and_missed_ticks_are_not_backfilled(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, None, EVENTS)

    def run_ticks(*minutes):
        ticks = [at(60 * minute) for minute in minutes]
        run_periodic_snapshots(
            spark,
            harness.source,
            harness.destination,
            str(tmp_path / "checkpoint"),
            clock=lambda _: ticks,
        )

    run_ticks(0)
    harness.deliver([("a", 2)])
    run_ticks(0, 5, 10)
    harness.deliver([("A", 3)])
    with crash_after_writing(), pytest.raises(
        StreamingQueryException, match="SimulatedCrash"
    ):
        run_ticks(15)
    run_ticks(10, 25)
    expected = [
        (at(300), "A", 2, 1, 2),
        (at(600), "A", 2, 1, 2),
        (at(1500), "A", 5, 2, 3),
    ]
    assert_rows_equal(spark.read.parquet(harness.destination), expected)


def test_wall_clock_waits_for_next_tick_and_skips_missed_ticks():
    ticks = wall_clock(timedelta(seconds=0.25))
    first_tick = next(ticks)
    time.sleep(0.6)
    second_tick = next(ticks)
    assert first_tick.microsecond % 250_000 == 0 and first_tick + timedelta(
        seconds=0.75
    ) <= second_tick <= datetime.now(UTC)


def test_deduplication_reads_hidden_files_and_excludes_payloads_from_state(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, raw_logs.stream_distinct_entries)
    harness.step(HIDDEN_FILES | {"stdout/nameless": envelope(make_access_payload())})
    entries_df = (
        raw_logs.get_entry_table(spark, harness.destination).read().select("insert_id")
    )
    assert_rows_equal(entries_df, zip(["_b.json", ".c.json", "_d/e.json", None]))
    for operator_id in 0, 1:
        state_df = spark.read.format("statestore").load(
            str(tmp_path / "checkpoint"), operatorId=operator_id
        )
        assert state_df.count() == 3 and "string" not in state_df.schema.simpleString()


def test_only_redelivered_entries_are_dropped(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, raw_logs.stream_distinct_entries)
    first_batch = [
        envelope("x", insertId="1"),
        envelope("x", insertId="1"),
        envelope("x", insertId=7),
        "{",
        "",
    ]
    second_batch = [
        envelope("x", insertId="1"),
        envelope("x ", insertId="1"),
        envelope("x", insertId="2"),
        envelope("x"),
    ]
    harness.step_with_replay({"stdout/a": "\n".join(first_batch)})
    harness.step({"stdout/b": "\n".join(second_batch)})
    expected = [("1", "x"), ("1", "x "), ("2", "x"), (None, "x"), (None, "x")]
    assert_rows_equal(
        raw_logs.get_entry_table(spark, harness.destination).read(), expected
    )


def test_entries_with_and_without_id_share_one_file_scan(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, raw_logs.stream_distinct_entries)
    entries_with_id = [
        envelope("x", insertId="1"),
        envelope("x", insertId=""),
        envelope("", insertId="1"),
    ]
    entries_without_id = [
        envelope("x"),
        envelope("x", insertId=None),
        envelope("1:1:x"),
        envelope(""),
    ]
    text = "\n".join(
        [*entries_with_id, *entries_without_id, envelope(None, insertId="2"), "", "{"]
        * 2
    )
    for file_name in "stdout/a", "stdout/b":
        plan = harness.plan_of_step({file_name: text})
        assert (
            plan.count("MapInArrow") == plan.count("from_json(StructField(items") == 1
        )
        assert plan.count("- Exchange") == 3
    expected = [
        ("1", "x"),
        ("", "x"),
        ("1", ""),
        *[(None, "x"), (None, "x"), (None, "1:1:x"), (None, "")] * 4,
    ]
    assert_rows_equal(
        raw_logs.get_entry_table(spark, harness.destination).read(), expected
    )


def test_ingests_bucket_files_with_line_numbers(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, raw_logs.stream_lines)
    harness.step({"stdout/a": "one\n\nthree\n"})
    harness.step_with_replay({"stderr/x/b": "other"})
    lines_df = (
        spark.read.parquet(harness.destination)
        .filter("delivered_at IS NOT NULL")
        .drop("delivered_at")
    )
    expected = [
        ("stdout/a", 1, "one"),
        ("stdout/a", 2, ""),
        ("stdout/a", 3, "three"),
        ("stderr/x/b", 1, "other"),
    ]
    assert_rows_equal(lines_df, expected)


def test_joins_failed_requests_to_errors_across_batches(spark, tmp_path):
    def make_failure_rows(file_name, *offsets):
        return make_log_line_rows(
            f"stdout/{file_name}",
            [envelope(make_access_payload(offset, status=502)) for offset in offsets],
        )

    def make_error_rows(file_name, *offsets):
        return make_log_line_rows(
            f"stderr/{file_name}",
            [
                envelope(make_error_payload(offset, f"at {offset}"))
                for offset in offsets
            ],
        )

    harness = StreamHarness(spark, tmp_path, raw_logs.stream_error_matches, LOG_LINES)
    table = raw_logs.match_table(spark, harness.destination)
    harness.step(make_failure_rows("a", 101, 200) + make_error_rows("a", 300))
    assert_rows_equal(
        table.read().select("time_local", "message"), [(at(101), None), (at(200), None)]
    )
    harness.step_with_replay(
        make_failure_rows("b", 305) + make_error_rows("b", 95, 96, 101, 102)
    )
    expected = [
        (at(101), "at 96"),
        (at(101), "at 101"),
        (at(200), None),
        (at(305), "at 300"),
    ]
    assert_rows_equal(table.read().select("time_local", "message"), expected)


def test_late_requests_update_their_windows(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, requests.stream_traffic_windows, ACCESS_LOGS
    )
    harness.step(
        [
            request(300, status=500),
            request(None),
            request(9_000_000, body_bytes_sent=None),
        ]
    )
    harness.step_with_replay([request(299, body_bytes_sent=70)])
    metrics_by_window = {-300: (1, 0, 70, 70), 0: (2, 1, 80, 70), 300: (1, 1, 10, 10)}
    metrics_by_window |= dict.fromkeys([8_999_700, 9_000_000], (1, 0, 0, None))
    expected = [
        (at(start), at(start + 600), *metrics)
        for start, metrics in metrics_by_window.items()
    ]
    assert_rows_equal(
        requests.window_table(spark, harness.destination).read(), expected
    )


def test_alert_is_raised_once_at_threshold_and_then_updated(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, requests.stream_refusal_alerts, ACCESS_LOGS
    )
    alerts = requests.alert_table(spark, harness.destination)
    harness.step(
        [request(10, status=401)] * 4
        + [request(300, status=401), request(11, status=402)]
    )
    assert_rows_equal(alerts.read(), [])
    harness.step_with_replay([request(299, status=403)])
    assert_rows_equal(alerts.read(), [("192.0.2.7", at(0), 5, at(10), at(299))])
    harness.step([request(0, status=401)])
    assert_rows_equal(alerts.read(), [("192.0.2.7", at(0), 6, at(0), at(299))])


def test_late_requests_extend_and_merge_sessions(spark, tmp_path):
    def assert_sessions(*expected):
        sessions_df = (
            requests.session_table(spark, harness.destination)
            .read()
            .select("started_at", "ended_at", "requests")
        )
        assert_rows_equal(
            sessions_df,
            [
                (at(start), at(end), request_count)
                for start, end, request_count in expected
            ],
        )

    harness = StreamHarness(spark, tmp_path, requests.stream_sessions, ACCESS_LOGS)
    harness.step([request(0), request(3600), request(5401), request(None)])
    assert_sessions((0, 0, 1), (3600, 3600, 1), (5401, 5401, 1))
    harness.step_with_replay([request(1800), request(5401)])
    assert_sessions((0, 3600, 3), (5401, 5401, 2))
    harness.step([request(7201), request(3600)])
    assert_sessions((0, 3600, 4), (5401, 7201, 3))
    harness.step([request(-1800), request(4000)])
    assert_sessions((-1800, 7201, 9))
