"""CLI tests covering seeding, raw file ingestion and reporting. All input data is synthetic."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from logweir.cli import main
from logweir.commands import SECRET_ENV_VAR
from logweir.sources.datasets import get_table_path
from tests.builders import (
    at,
    make_api_document,
    envelope,
    make_error_payload,
    make_access_payload,
    write_files,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @NAME to a path under the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_seeds_events_and_upserts_current_snapshot(run, stored):
    run("seed-events @events --count 500 --seed 4")
    run("take-snapshot @events @snapshots --as-of 2024-02-05T00:00:30")
    run("upsert-current-snapshot @snapshots @current first")
    run("current-rows current-snapshot @current --output @plain")
    assert_rows_equal(
        stored("plain").select("snapshot_at", "count_all"), [(at(60), 500)] * 26
    )


def test_loads_replays_summarises_and_exports_logs(
    run, stored, tmp_path, monkeypatch, capsys
):
    lines = [
        envelope(make_access_payload(1)),
        envelope(make_access_payload(2).replace("- - [", "- bob [")),
        "{",
    ]
    write_files(
        tmp_path / "bucket",
        {
            "stdout/a": "\n".join(lines),
            "stderr/a": envelope(make_error_payload(1, "down")),
        },
    )
    with pytest.raises(ValueError, match="bad envelope"):
        run("load-logs @bucket @store")
    run("load-logs @bucket @store --on-bad-envelope reject")
    run("load-new-files @bucket @other-store")
    ledger_df = stored("other-store/ledger").drop("delivered_at", "fingerprint")
    assert_rows_equal(
        ledger_df, [("stdout/a", 1, 3, 0, 1, 2, 0, len("\n".join(lines)))]
    )
    run("merge-logs @bucket @store")
    run("replay-rejects @store")
    run("load-error-logs @bucket @store")
    run("compact-logs @store/access_logs @compact")
    # Dummy secret for this test only.
    monkeypatch.setenv(SECRET_ENV_VAR, "not a real secret")
    run("export-anonymized @store/access_logs @export")
    assert [
        stored(name).count() for name in ("compact", "export", "store/error_logs")
    ] == [2, 2, 1]

    run("update-daily-summary @store/access_logs @summary first")
    run("current-rows daily-summary @summary --output @plain-summary")
    run("stream sessions @store/access_logs @sessions @checkpoint --once")
    run("current-rows sessions @sessions --output @plain-sessions")
    assert [
        stored(name).first().requests for name in ("plain-summary", "plain-sessions")
    ] == [2, 2]

    run("update-client-sketches @store/access_logs @sketches first")
    run("count-clients @sketches 2024-02-01 2024-02-29")
    assert "|      1|" in capsys.readouterr().out


def test_loads_raw_input_tables(run, stored, odd_dir):
    run(f"load-buckets {get_table_path(odd_dir, 'log_files')} @store --report @report")
    run(
        f"load-new-lines {get_table_path(odd_dir, 'log_lines')} @store --cutoff 2024-03-01T00:00+00:00"
    )
    loaded_counts = [
        stored(name).groupBy().sum("loaded_rows").first()[0]
        for name in ("report", "store/ledger")
    ]
    assert all(loaded_counts) and stored("store/access_logs").count() == sum(
        loaded_counts
    )


def test_rewrites_documents_and_nested_values(run, stored, tmp_path, odd_dir):
    write_files(
        tmp_path / "specs",
        {"a.json": json.dumps(make_api_document({"type": "boolean"}))},
    )
    run("write-parameter-examples @specs @examples --source-layout files --seed 2")
    assert_rows_equal(
        stored("examples/examples").select("spec_id", "example_json"),
        [("a.json", "true")],
    )
    run(f"update-spec-catalog {get_table_path(odd_dir, 'api_specs')} @catalog first")
    run("current-rows spec-catalog @catalog --output @services")
    run(
        f"rewrite-columns {get_table_path(odd_dir, 'nested_values')} @values note aliases --suffix !"
    )
    run(
        f"rewrite-literals {get_table_path(odd_dir, 'named_literals')} @literals --names default_examples"
    )
    assert stored("services").count() > 1
    assert stored("values").filter("NOT endswith(note, '!')").isEmpty()
    rewritten_df = stored("literals").filter("outcome = 'rewritten'")
    assert_rows_equal(
        rewritten_df.selectExpr("targets[0]").distinct(), [("default_examples",)]
    )


def test_previews_named_query_and_rejects_unknown_name(run, odd_dir, capsys):
    run(f"query character_stats {odd_dir}")
    assert "event_character" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run(f"query absent {odd_dir}")


def test_command_preserves_active_session_config(run, spark):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    run("seed-events @events")
    assert spark.conf.get("spark.sql.session.timeZone") == time_zone != "UTC"


def test_executors_do_not_need_package_installed(stored, tmp_path):
    write_files(
        tmp_path,
        {
            "bucket/stdout/a": envelope(make_access_payload()),
            "specs/a.json": json.dumps(make_api_document()),
        },
    )
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from logweir.cli import main
main("--master local[2] stream access-logs bucket store checkpoint --once".split())
main("annotate-documents specs annotated --source-layout files".split())
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
    )
    assert stored("store/access_logs").count() == stored("annotated").count() == 1
