"""Tests for appending a suffix to string values in typed columns and JSON literals."""

import json

import pytest

from logweir.jobs.rewrites import rewrite_columns
from logweir.operators.rewriting import DEFAULT_TARGETS, suffix_columns, suffix_literals
from logweir.plans import nested as queries
from logweir.sources.datasets import get_table_path
from tests.brute_force.json_values import NOT_JSON, compact, parse_json, append_suffix
from tests.comparing import assert_rows_equal, read_table_records

COLUMNS = ["settings", "formats", "aliases", "note"]


@pytest.mark.parametrize(
    "query, names",
    [
        (queries.rewrite_named_columns, COLUMNS[:2]),
        (queries.rewrite_string_leaves, COLUMNS),
    ],
)
def test_rewrites_named_columns(spark, data_dir, query, names):
    def build_expected_row(row):
        row["formats"] = None if row["formats"] is None else dict(row["formats"])
        *nested, note = (
            append_suffix(row[name], " v2" if name in names else "") for name in COLUMNS
        )
        return (
            row["value_id"],
            *(None if value is None else compact(value) for value in nested),
            note,
        )

    assert_rows_equal(
        query(spark, data_dir),
        map(build_expected_row, read_table_records(data_dir, "nested_values")),
    )


def test_output_table_preserves_nested_schema(spark, odd_dir, tmp_path):
    source_path = get_table_path(odd_dir, "nested_values")
    output_path = str(tmp_path / "out")
    rewrite_columns(spark, source_path, output_path, COLUMNS)
    assert (
        spark.read.parquet(output_path).schema == spark.read.parquet(source_path).schema
    )


def test_column_listed_twice_is_suffixed_once_per_call(spark):
    df = spark.sql("SELECT named_struct('a.b', map('k', array('x'))) AS `odd.name`")
    result_df = suffix_columns(
        suffix_columns(df, ["odd.name", "odd.name"], "!"), ["odd.name"], "!"
    )
    assert result_df.first()[0][0] == {"k": ["x!!"]}
    with pytest.raises(ValueError, match="absent"):
        suffix_columns(df, ["absent"])


def test_rewrites_named_literals(spark, data_dir):
    def build_expected_row(row):
        if not set(row["targets"] or ()) & set(DEFAULT_TARGETS):
            return row["literal_id"], "skipped", row["value_json"], 0
        if (value := parse_json(row["value_json"])) is NOT_JSON:
            return row["literal_id"], "bad_json", row["value_json"], 0
        text = compact(append_suffix(value, " v2"))
        return (
            row["literal_id"],
            "rewritten",
            text,
            (len(text) - len(compact(value))) // len(" v2"),
        )

    expected = map(build_expected_row, read_table_records(data_dir, "named_literals"))
    assert_rows_equal(queries.rewrite_named_literals(spark, data_dir), expected)


def test_suffix_literals_preserves_number_formatting_and_escapes_suffix(spark):
    nested_json = "[" * 900 + '"x"' + "]" * 900
    cases = {
        '[1.10, 1E5, -0, 0.12345678901234567890123, "x"]': '[1.10,1E5,-0,0.12345678901234567890123,"x\\""]',
        json.dumps([chr(0xD83D), chr(0xDE42)]): json.dumps(
            [chr(0xD83D) + '"', chr(0xDE42) + '"']
        ).replace(" ", ""),
        nested_json: nested_json.replace("x", 'x\\"'),
        json.dumps({"\x01": "x\t\x7f/"}): compact({"\x01": 'x\t\x7f/"'}),
    }
    literals_df = spark.createDataFrame(
        [(["N"], text) for text in cases], "targets array<string>, value_json string"
    )
    assert_rows_equal(
        suffix_literals(literals_df, ["N"], '"').select("value_json"),
        zip(cases.values()),
    )
