"""Tests comparing raw log queries that have no SQL equivalent with line-by-line Python reference implementations."""

from collections import Counter, defaultdict

from logweir.plans import raw_logs as queries
from logweir.plans.requests import query_parameter_usage
from tests.brute_force.json_values import parse_json, iter_member_types
from tests.brute_force.logs import (
    split_file_lines,
    parse_envelope,
    parse_query_params,
    parse_request,
)
from tests.comparing import assert_rows_equal, records, read_table_records


def read_access_log_rows(data_dir, table_name):
    return [
        row
        for row in read_table_records(data_dir, table_name)
        if row["file_path"].startswith("stdout/")
    ]


def test_splits_files_into_numbered_lines(spark, data_dir):
    expected = [
        (
            file["bucket_name"],
            file["file_path"],
            line_no,
            length,
            text,
            parse_envelope(text),
        )
        for file in read_access_log_rows(data_dir, "log_files")
        for line_no, length, text in split_file_lines(file["file_bytes"])
    ]
    assert_rows_equal(queries.read_log_lines(spark, data_dir), expected)


def test_unions_valid_requests_from_all_files(spark, data_dir):
    lines = [row["line_text"] for row in read_access_log_rows(data_dir, "log_lines")]
    lines += [
        text
        for file in read_access_log_rows(data_dir, "log_files")
        for *_, text in split_file_lines(file["file_bytes"])
    ]
    parse_results = [parse_request(parse_envelope(text)) for text in lines]
    assert_rows_equal(
        queries.union_log_files(spark, data_dir),
        [result for result in parse_results if isinstance(result, tuple)],
    )


def test_each_bucket_loads_atomically(spark, data_dir):
    buckets = {
        file["bucket_name"]: {} for file in read_table_records(data_dir, "log_files")
    }
    for file in read_access_log_rows(data_dir, "log_files"):
        parse_results = [
            parse_request(parse_envelope(text))
            for *_, text in split_file_lines(file["file_bytes"])
        ]
        buckets[file["bucket_name"]][file["file_path"]] = parse_results
    expected = []
    for bucket, files in buckets.items():
        failed_paths = [
            path
            for path, parse_results in files.items()
            if "bad_envelope" in parse_results
        ]
        parse_results = [] if failed_paths else sum(files.values(), [])
        loaded_rows = [result for result in parse_results if isinstance(result, tuple)]
        metrics = (
            len(loaded_rows),
            len(parse_results) - len(loaded_rows),
            sum(row[7] for row in loaded_rows),
        )
        expected.append(
            (
                bucket,
                len(files),
                len(failed_paths),
                min(failed_paths, default=None),
                not failed_paths,
                *metrics,
            )
        )
    assert_rows_equal(queries.access_log_strict_load(spark, data_dir), expected)


def test_envelope_key_profile(spark, data_dir):
    delivery_times = defaultdict(list)
    for line in read_table_records(data_dir, "log_lines"):
        for member in iter_member_types(parse_json(line["line_text"])):
            delivery_times[member].append(line["delivered_at"])
    expected = [
        (*member, len(times), min(times), max(times))
        for member, times in delivery_times.items()
    ]
    assert_rows_equal(queries.envelope_key_profile(spark, data_dir), expected)


def test_query_parameter_usage(spark, data_dir):
    value_counts = defaultdict(Counter)
    for request in read_table_records(data_dir, "access_logs"):
        for name, value in parse_query_params(request["request_url"]):
            value_counts[name][value] += 1
    expected = [
        (
            name,
            counts.total(),
            len(counts),
            *min(counts.items(), key=lambda item: (-item[1], item[0])),
        )
        for name, counts in value_counts.items()
    ]
    assert_rows_equal(query_parameter_usage(spark, data_dir), expected)


def test_reject_patterns_account_for_all_rejected_and_recovered_lines(spark, data_dir):
    patterns = records(queries.reject_pattern_mining(spark, data_dir))
    rejects = {
        (row["file_path"], row["line_no"]): row
        for row in records(queries.access_log_rejects(spark, data_dir))
    }
    assert sum(row["lines"] for row in patterns) == len(rejects)
    assert (
        sum(row["recoverable_lines"] for row in patterns)
        == queries.recover_rejected_lines(spark, data_dir).count()
    )
    for pattern in patterns:
        example = rejects[pattern["example_file"], pattern["example_line"]]
        assert (example["reason"], example["raw_text"]) == (
            pattern["reason"],
            pattern["example_text"],
        )
