"""Fuzz tests comparing JSON and URL expressions with Python reference implementations on mutated synthetic inputs."""

import json
from random import Random

import pytest
from pyspark.sql.functions import col, unix_seconds

from logweir.functions import json_text, json_tokens
from logweir.functions.times import parse_log_time
from logweir.functions.urls import decode_component
from logweir.operators.log_parsing import parse_payloads
from logweir.schemas import ACCESS_LOGS, STRING, build_schema
from tests.brute_force.json_values import (
    NOT_JSON,
    parse_json,
    get_string,
    append_suffix,
    iter_member_types,
)
from tests.brute_force.logs import decode_url_component, parse_request, parse_timestamp
from tests.builders import make_dataframe, make_access_payload
from tests.comparing import assert_rows_equal, records, collect_rows

JSON_SEEDS = [
    '{"a":"x y","b":{"a":[1,-20.5e3,true,null,"z"]},"c":"q\\"\\\\\\n\\u00e9"}',
    '{ "b" : 100 , "a" : "12" , "a" : "{}" }',
    '{"a":{"c":"d"},"c":"true"}',
    '["a",{"a":0.10},[]]',
    '"a"',
]
JSON_FRAGMENTS = [
    *"{}[]:,\"\\ \t01-.eé'",
    '"a"',
    '"a":',
    '":',
    "null",
    ',"c":7',
    '],"seal":0}',
]


def generate_mutations(seeds, fragments, count=20_000):
    rng = Random(0)

    def mutate(text):
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(["", rng.choice(fragments)])
                + text[start + rng.randrange(3) :]
            )
        return text

    return sorted({mutate(rng.choice(seeds)) for _ in range(count)})


def make_texts_df(spark, texts):
    return make_dataframe(spark, zip(texts), build_schema(text=STRING)).repartition(8)


@pytest.fixture(scope="module")
def damaged_json(spark):
    return make_texts_df(spark, generate_mutations(JSON_SEEDS, JSON_FRAGMENTS))


@pytest.mark.parametrize(
    "is_json", [json_text.is_json, json_tokens.is_json], ids=["parser", "tokens"]
)
def test_is_json_accepts_only_strict_json(damaged_json, is_json):
    rows = collect_rows(damaged_json.select("text", is_json("text")))
    assert sum(is_valid for _, is_valid in rows) > 500
    assert [
        text for text, is_valid in rows if is_valid == (parse_json(text) is NOT_JSON)
    ] == []


def test_extracts_string_fields(damaged_json):
    for text, fields in collect_rows(
        damaged_json.select("text", json_text.extract_string_fields("text", "a", "c"))
    ):
        assert (fields or dict.fromkeys("ac")) == {
            name: get_string(parse_json(text), name) for name in "ac"
        }, text


def test_extracts_string_field_from_tokens(damaged_json):
    valid_df = damaged_json.filter(json_text.is_json("text"))
    for text, value in collect_rows(
        valid_df.select("text", json_tokens.extract_string_field("text", "a"))
    ):
        assert value == get_string(parse_json(text), "a"), text


def test_json_exceeding_parser_limits_is_not_reported_as_invalid(spark):
    values = [
        "7" * 5000,
        "[" * 2000 + "]" * 2000,
        '{"a":' * 2000 + '"deep"' + "}" * 2000,
        f'{{"{"k" * 60_000}":1}}',
    ]
    prefixes = [f'{{"a":"old","b":{value},"\\u0061":"x\\ty"' for value in values]
    cases = {
        prefix + suffix: suffix == "}"
        for prefix in prefixes
        for suffix in ("}", "]", "")
    }
    field_col = json_text.extract_string_fields("text", "a")["a"]
    result_df = make_texts_df(spark, cases).select(
        "text", json_text.is_json("text"), field_col
    )
    assert_rows_equal(
        result_df,
        [
            (text, is_valid, "x\ty" if is_valid else None)
            for text, is_valid in cases.items()
        ],
    )


def test_json_skeleton_preserves_keys_types_and_validity(damaged_json):
    for text, skeleton in collect_rows(
        damaged_json.select("text", json_text.json_skeleton("text"))
    ):
        assert (parse_json(skeleton) is NOT_JSON) == (
            parse_json(text) is NOT_JSON
        ), text
        assert list(iter_member_types(parse_json(skeleton))) == list(
            iter_member_types(parse_json(text))
        ), text


def test_suffix_strings_changes_only_string_values(damaged_json):
    rewritten_col = json_text.suffix_strings(json_text.tokenize_json("text"), "!")
    for text, result in collect_rows(
        damaged_json.filter(json_text.is_json("text")).select("text", rewritten_col)
    ):
        assert json.dumps(parse_json(result)) == json.dumps(
            append_suffix(parse_json(text), "!")
        ), text


def test_url_components_are_never_partially_decoded(spark):
    seeds = ["a+b%20c", "%C3%A9%e2%82%ac", "%F0%9F%99%82é", "%EF%BF%BD%25"]
    texts_df = make_texts_df(
        spark,
        generate_mutations(
            seeds, [*"%+-0Fgé", "%80", "%C0", "%ED%A0", "\N{REPLACEMENT CHARACTER}"]
        ),
    )
    for text, result in collect_rows(
        texts_df.select("text", decode_component(col("text")))
    ):
        assert result == decode_url_component(text), text


def test_parse_log_time_matches_reference(spark):
    seeds = [
        "29/Feb/2024:23:59:59 +0530",
        "1/jan/0001:0:0:0 -18:00",
        "10/OCT/1582:10:10:10 Z",
    ]
    texts_df = make_texts_df(spark, generate_mutations(seeds, list("0123469:/+-Zz")))
    for text, epoch_seconds in collect_rows(
        texts_df.select("text", unix_seconds(parse_log_time("text")))
    ):
        assert epoch_seconds == (
            parse_timestamp(text) and parse_timestamp(text).timestamp()
        ), text


def test_parse_payloads_matches_reference(spark):
    seeds = [
        make_access_payload(remote_addr="a", http_user_agent="b c"),
        make_access_payload(remote_addr="", remote_user="u") + "\n",
    ]
    texts_df = make_texts_df(
        spark,
        generate_mutations(
            seeds, [*'"[]-x\n\r$\\', " -", '" "', "\N{NO-BREAK SPACE}x"]
        ),
    )
    for row in records(parse_payloads(texts_df.withColumnRenamed("text", "payload"))):
        actual = row["reason"] or tuple(row[name] for name in ACCESS_LOGS.names)
        assert actual == parse_request(row["payload"]), row["payload"]
