"""Tests for mining URL templates and rejected-line patterns. The malformed lines are synthetic."""

import re
from string import ascii_lowercase

from logweir.operators.log_parsing import parse_access_lines, filter_rejected_lines
from logweir.operators.log_quality import mine_reject_patterns
from logweir.operators.url_templates import mine_url_templates
from logweir.plans.requests import url_template_mining
from tests.brute_force.api_calls import Api
from tests.builders import (
    envelope,
    make_log_line_rows,
    make_log_lines_df,
    logs,
    make_access_payload,
    request,
)
from tests.comparing import assert_rows_equal, records, read_table_records


def strip_placeholder_names(template):
    return re.sub(r"\{\w+}", "{}", template)


def test_mined_templates_recover_documented_paths_from_logs_alone(spark, sample_dir):
    api = Api(read_table_records(sample_dir, "api_specs"))
    successful_requests = (
        row
        for row in read_table_records(sample_dir, "access_logs")
        if row["status"] == 200
    )
    expected = {
        strip_placeholder_names(endpoint[1])
        for endpoint in map(api.endpoint_of, successful_requests)
        if endpoint and endpoint[1].startswith(f"/api/{endpoint[0]}/")
    }
    templates_df = url_template_mining(spark, sample_dir).filter(
        "service IS NOT NULL AND recognised_requests > 0"
    )
    mined = {
        strip_placeholder_names(row["url_template"]) for row in records(templates_df)
    }
    assert len(expected) > 50 and expected <= mined
    assert len(mined) < 2 * len(expected)


def test_templates_account_for_every_request_with_a_url(spark, data_dir):
    statuses = [
        row["status"]
        for row in read_table_records(data_dir, "access_logs")
        if row["request_url"] is not None
    ]
    totals_df = (
        url_template_mining(spark, data_dir)
        .groupBy()
        .sum("requests", "recognised_requests")
    )
    assert_rows_equal(
        totals_df,
        [(len(statuses), sum(status not in (404, 405) for status in statuses))],
    )


def test_infers_placeholders_for_pages_but_not_404_probes(spark):
    pages = [request(request_url=f"/blog/{number}", status=None) for number in range(3)]
    probes = [
        request(request_url=f"/admin/{letter}.php", status=404)
        for letter in ascii_lowercase
    ]
    templates_df = mine_url_templates(logs(spark, pages + probes)).select(
        "service", "url_template", "recognised_requests"
    )
    assert_rows_equal(
        templates_df,
        [
            (None, "/blog/{id}", 3),
            *((None, probe["request_url"], 0) for probe in probes),
        ],
    )


def test_infers_placeholders_at_each_depth_and_keeps_frequent_segments_literal(spark):
    urls = [
        f"/api/hub/users/{letter * 3}/repos/{letter * 4}" for letter in ascii_lowercase
    ]
    urls += ["/api/hub/users/search?q=1"] * 9
    urls += [
        "/api/7/days/2024-02-05/12",
        "/api/7/files/123e4567-e89b-12d3-a456-426614174000",
    ]
    templates_df = mine_url_templates(
        logs(spark, [request(request_url=url) for url in urls])
    )
    assert_rows_equal(
        templates_df.select("service", "url_template", "requests", "distinct_paths"),
        [
            ("hub", "/api/hub/users/{name}/repos/{name}", 26, 26),
            ("hub", "/api/hub/users/search", 9, 1),
            ("7", "/api/7/days/{date}/{id}", 1, 1),
            ("7", "/api/7/files/{uuid}", 1, 1),
        ],
    )


def test_groups_rejects_with_same_defect_into_one_pattern(spark):
    def make_malformed_lines(payload):
        bad_payloads = [
            payload.replace("- - [", "- bob7 ["),
            payload.removesuffix(' "-"'),
            payload + ' "z"',
        ]
        bad_payloads += [payload.replace(" 10 ", " - "), payload.replace(" +0000", "")]
        return [
            *map(envelope, bad_payloads),
            envelope(payload)[:20],
            envelope(payload)[:70],
        ]

    lines = make_malformed_lines(make_access_payload(1, request_url="/a?b=1"))
    lines += make_malformed_lines(
        make_access_payload(
            2, remote_addr="2001:db8::1", status=404, http_user_agent="x y"
        )
    )
    patterns_df = mine_reject_patterns(
        filter_rejected_lines(
            parse_access_lines(
                make_log_lines_df(spark, make_log_line_rows("stdout/a", lines))
            )
        )
    )
    assert_rows_equal(
        patterns_df.select("reason", "shape", "lines", "recoverable_lines"),
        [
            (
                "no_match",
                'ADDR - USER [TIME] "REQUEST" STATUS BYTES "TEXT" "TEXT" "TEXT"',
                2,
                2,
            ),
            ("no_match", 'ADDR - - [TIME] "REQUEST" STATUS BYTES "TEXT" "TEXT"', 2, 2),
            (
                "no_match",
                'ADDR - - [TIME] "REQUEST" STATUS BYTES "TEXT" "TEXT" "TEXT" "TEXT"',
                2,
                0,
            ),
            ("bad_integer", "9 -", 2, 2),
            ("bad_timestamp", "[9/w/9:9:9:9]", 2, 0),
            ("bad_envelope", "{CUT", 4, 0),
        ],
    )
