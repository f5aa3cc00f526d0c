"""Tests that every named query handles empty tables and produces scalable physical plans."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from logweir.operators import lookups
from logweir.operators.journeys import VISITOR_KEY
from logweir.plans import specs
from logweir.plans.registry import get_named_queries, discover_queries
from tests.comparing import assert_rows_equal, collect_rows

QUERIES = get_named_queries()

# Python UDFs are only used to traverse arbitrarily nested JSON and to keep the export secret out of query plans.
PYTHON_UDF_ALLOWLIST = {
    *discover_queries(specs),
    "envelope_key_profile",
    "anonymized_log_export",
}


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture
def large_session(spark, monkeypatch):
    """Return a session that plans queries as if every table were too large to broadcast."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def run_and_capture_plans(session, name, data_dir, **query_kwargs):
    """Run a named query and return its result along with the plans for all intermediate writes and the result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        result_df = QUERIES[name](session, data_dir, **query_kwargs)
    return result_df, "\n".join([*plans, get_query_plan(result_df)])


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(collect_rows(QUERIES[name](spark, empty_dir))) == (
        20 if name == "seed_events" else 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_plans_do_not_require_tables_to_fit_on_one_node(large_session, odd_dir, name):
    result_df, plans = run_and_capture_plans(large_session, name, odd_dir)
    # Bloom filters are safe to broadcast because their size is fixed.
    assert all(
        "_bloom_word" in join for join in re.findall(r"Broadcast\w*Join.*", plans)
    )
    assert not re.search("CartesianProduct|Coalesce 1|BatchEvalPython", plans)
    assert "InMemoryTableScan" not in plans or name == "event_snapshot"
    assert "ArrowEvalPython" not in plans or name in PYTHON_UDF_ALLOWLIST
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plans):
        assert (
            "Aggregate(keys=[]" in exchange_child
            or "Aggregate(key=[]" in exchange_child
        )
    # Column pruning can change a plan significantly, especially around generators.
    assert result_df.count() == len(
        collect_rows(result_df.select(result_df.columns[-1]))
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_paths_daily",
        "outage_episodes",
        "access_log_incremental_load",
        "query_parameter_violations",
    ],
)
def test_salted_joins_match_broadcast_joins(spark, odd_dir, name, monkeypatch):
    expected = collect_rows(QUERIES[name](spark, odd_dir))
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    assert_rows_equal(QUERIES[name](spark, odd_dir), expected)


# Substrings that identify each expensive parsing step in a query plan.
PARSING_STEPS = {
    "envelope": "from_json(StructField(items",
    "line pattern": "regexp_replace(payload",
    "time respacing": "regexp_replace(substring_index",
    "document search": "ArrowEvalPython [search_all",
    "document cut": "ArrowEvalPython [search_and_cut",
}


@pytest.mark.parametrize(
    "name",
    [
        "filter_valid_logs",
        "read_log_lines",
        "spec_parameter_examples",
        "annotate_specs",
    ],
)
def test_parsing_does_not_shuffle(large_session, odd_dir, name):
    with patch("logweir.sources.datasets._SMALL_INPUT_BYTES_PER_CORE", 0):
        _, plans = run_and_capture_plans(large_session, name, odd_dir)
    assert "Exchange" not in plans


@pytest.mark.parametrize(
    "name, steps",
    [
        ("filter_valid_logs", {"envelope", "line pattern", "time respacing"}),
        ("read_log_lines", {"envelope"}),
        ("annotate_specs", {"document cut"}),
        ("spec_body_examples", {"document search"}),
        ("spec_ref_closure", {"document search"}),
    ],
)
def test_each_parsing_step_runs_exactly_once(large_session, odd_dir, name, steps):
    _, plans = run_and_capture_plans(large_session, name, odd_dir)
    for step, marker in PARSING_STEPS.items():
        assert plans.count(marker) == (step in steps), step
    assert len(re.findall(r"regexp_replace\(|ArrowEvalPython", plans)) == len(
        steps - {"envelope"}
    )


@pytest.mark.parametrize(
    "name, pushed, columns",
    [
        (
            "filter_valid_logs",
            "StringStartsWith(file_path,stdout/)",
            {"file_path", "line_no", "line_text"},
        ),
        (
            "page_funnel",
            "EqualTo(status,200)",
            {*VISITOR_KEY, "time_local", "request_url", "status"},
        ),
        ("query_parameter_usage", "StringContains(request_url,?)", {"request_url"}),
        ("client_rate_peaks", "IsNotNull(remote_addr)", {"remote_addr", "time_local"}),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    large_session, odd_dir, name, pushed, columns
):
    (scan,) = re.findall(
        "FileScan parquet.*", get_query_plan(QUERIES[name](large_session, odd_dir))
    )
    assert pushed in scan
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == columns


def test_merge_prunes_unaffected_day_partitions(large_session, sample_dir):
    _, plans = run_and_capture_plans(large_session, "access_log_merge", sample_dir)
    (scan,) = re.findall(r"FileScan parquet \[remote_addr[^]]*log_day.*", plans)
    scanned_days = set(
        re.findall(
            r"\d{4}-\d\d-\d\d", re.search(r"PartitionFilters: \[(.*?)]", scan)[1]
        )
    )
    assert "2024-02-26" in scanned_days and "2024-02-10" not in scanned_days


def test_selecting_current_versions_does_not_sort_document_text(large_session, odd_dir):
    _, plans = run_and_capture_plans(large_session, "endpoint_traffic", odd_dir)
    assert not re.search(r"Aggregate.*spec_json|SortMergeJoin \[spec_id", plans)


def test_plans_do_not_leak_export_secret(large_session, odd_dir):
    # Dummy secret for this test only. HMAC XORs its key with 0x36 (ipad) or 0x5C (opad), so check those forms too.
    secret = b"not a real secret"
    _, plans = run_and_capture_plans(
        large_session, "anonymized_log_export", odd_dir, secret=secret
    )
    secret_variants = [
        secret.decode(),
        *(bytes(byte ^ mask for byte in secret).hex() for mask in (0, 0x36, 0x5C)),
    ]
    assert not any(variant in plans.lower() for variant in secret_variants)
