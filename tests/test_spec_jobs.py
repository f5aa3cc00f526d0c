"""Tests for spec operators and output jobs using hand-written API documents. Invalid documents are synthetic."""

import json
import re
from urllib.parse import urlsplit

from logweir.jobs import specs as jobs
from logweir.operators import spec_examples, spec_refs
from logweir.operators.example_requests import example_requests
from logweir.operators.spec_examples import validate_specs
from logweir.plans.specs import spec_example_requests
from logweir.schemas import API_SPECS
from tests.brute_force import specs as brute
from tests.brute_force.api_calls import METHODS
from tests.brute_force.json_values import get_object
from tests.builders import (
    at,
    make_api_document,
    make_dataframe,
    specs,
    make_spec_upload,
    write_files,
)
from tests.comparing import assert_rows_equal, records, collect_rows, read_table_records

REF_SCHEMA = {"$ref": "#/components/schemas/Thing"}
BOOLEAN_SCHEMA = {"type": "boolean"}

EXAMPLES = [
    (
        {"type": "string", "enum": ["ID", "NAME"], "default": "NAME", "format": "date"},
        '"ID"',
    ),
    ({"type": "string", "enum": [], "format": "date"}, '"2017-07-21"'),
    ({"type": "string", "format": "uuid"}, '"I\'m string"'),
    ({"type": "integer", "enum": [1], "minimum": None}, "777"),
    ({"type": "integer", "minimum": 0, "maximum": 0}, "0"),
    ({"type": "number", "minimum": 9, "maximum": 2}, "0.198"),
    ({"type": "array", "items": {}}, '[1,2,3,"str",5]'),
    ({"type": "array", "items": REF_SCHEMA}, '[1,2,3,"str",5]'),
    ({"type": "object", "properties": {}}, '{"root":{"child":10},"name":"I\'m name"}'),
    (
        {
            "type": "array",
            "items": {
                "type": "object",
                "properties": {"z": BOOLEAN_SCHEMA, "a": REF_SCHEMA},
            },
        },
        '[{"z":true,"a":null}]',
    ),
    (REF_SCHEMA, "null"),
    *(
        ({"type": falsy_type}, "null")
        for falsy_type in (None, False, 0, 0.0, "", [], {})
    ),
]


def collect_examples(spark, *schemas, seed=0):
    rows = records(
        spec_examples.generate_parameter_examples(
            validate_specs(specs(spark, make_api_document(*schemas))), seed
        )
    )
    return [
        row["example_json"]
        for row in sorted(rows, key=lambda row: int(row["parameter_name"][1:]))
    ]


def test_fixed_examples(spark):
    schemas, expected = zip(*EXAMPLES)
    assert collect_examples(spark, *schemas) == list(expected)


def test_random_examples_include_both_bounds_and_are_deterministic_per_seed(spark):
    schemas = [{"type": "integer", "minimum": -1, "maximum": 1}] * 60 + [
        {"type": "integer", "maximum": -100}
    ] * 1500
    examples = collect_examples(spark, *schemas)
    assert set(examples[:60]) == {"-1", "0", "1"}
    assert set(examples[60:]) == set(map(str, range(-200, -99)))
    assert (
        examples
        == collect_examples(spark, *schemas)
        != collect_examples(spark, *schemas, seed=1)
    )


def test_schema_nesting_depth_is_not_limited(spark):
    depth = 1200
    schema = (
        '{"type": "array", "items": ' * depth + json.dumps(BOOLEAN_SCHEMA) + "}" * depth
    )
    validated_df = validate_specs(
        specs(
            spark,
            json.dumps(make_api_document(REF_SCHEMA)).replace(
                json.dumps(REF_SCHEMA), schema
            ),
        )
    )
    assert_rows_equal(
        spec_examples.generate_parameter_examples(validated_df).select("example_json"),
        [("[" * depth + "true" + "]" * depth,)],
    )


def test_accepts_valid_json_with_deep_nesting_or_large_numbers(spark):
    values = [
        "7" * 5000,
        "1e" + "9" * 30,
        "[" * 25_000 + '{"a":[],"b":1}' + "]" * 25_000,
    ]
    texts = [
        json.dumps(make_api_document({"type": "string", "enum": ["VALUE"]})).replace(
            '"VALUE"', value
        )
        for value in values
    ]
    examples_df = spec_examples.generate_parameter_examples(
        validate_specs(specs(spark, *texts, texts[-1].replace("1}", "1١}")))
    )
    assert_rows_equal(examples_df.select("spec_id", "example_json"), enumerate(values))


def test_ref_closure_handles_long_component_cycle(spark):
    cyclic_schemas = {
        f"C{i}": {"allOf": [{"$ref": f"#/components/schemas/C{(i + 1) % 600}"}]}
        for i in range(600)
    }
    closure_df = spec_refs.compute_ref_closure(
        specs(spark, {"components": {"schemas": cyclic_schemas}})
    )
    assert closure_df.count() == 600 * 600
    assert_rows_equal(
        closure_df.filter("component = depends_on").select("hops"), [(600,)] * 600
    )


def test_detects_errors_without_expanding_mutually_recursive_components(spark):
    refs = {f"C{i}": {"$ref": f"#/components/schemas/C{i}"} for i in range(15)}
    recursive_schemas = {name: {"type": "object", "properties": refs} for name in refs}
    invalid_parameter_spec = make_api_document(
        refs["C0"], {"type": "file"}, components={"schemas": recursive_schemas}
    )
    invalid_component_spec = make_api_document(
        refs["C0"],
        components={"schemas": recursive_schemas | {"C14": {"type": "file"}}},
    )
    resolved_df = spec_examples.resolved_ref_examples(
        specs(spark, invalid_parameter_spec, invalid_component_spec)
    )
    assert_rows_equal(resolved_df.drop("pointer"), [(1, "unknown_type", None, None)])


def test_annotation_preserves_numeric_precision_and_lone_surrogates(spark):
    numbers = "[1e999,0.10000000000000000001,123456789012345678901234567890]"
    text = json.dumps(
        make_api_document({"type": "string", "enum": ["\ud800"]}, x="NUMBERS")
    ).replace('"NUMBERS"', numbers)
    (row,) = records(spec_examples.annotate(specs(spark, text)))
    assert re.sub(r"\s", "", row["spec_json"]).endswith(numbers + "}")
    assert '"example": "\\ud800"' in row["spec_json"]


def test_lone_surrogates_and_invalid_utf8_do_not_fail_job(spark, tmp_path):
    surrogate_key_spec = make_api_document(
        {"type": "object", "properties": {chr(0xD800): BOOLEAN_SCHEMA}}
    )
    source_path = write_files(
        tmp_path / "in",
        {
            "odd-key": json.dumps(surrogate_key_spec),
            "bad-bytes": b'{"paths": {"\xff": {}}}',
        },
    )
    jobs.annotate_documents(
        spark, source_path, str(tmp_path / "out"), source_layout="files"
    )
    output_df = spark.read.parquet(str(tmp_path / "out")).select(
        "spec_id", "error", "examples_written"
    )
    assert_rows_equal(output_df, [("odd-key", None, 2), ("bad-bytes", "bad_json", 0)])


def test_rejects_nonstandard_json_constants(spark):
    invalid_df = spec_examples.get_invalid_documents(
        validate_specs(specs(spark, '{"paths": {}, "x": NaN}'))
    )
    assert_rows_equal(invalid_df.select("error"), [("bad_json",)])


def test_annotates_document_files_and_quarantines_invalid_documents(spark, tmp_path):
    source_path = write_files(
        tmp_path / "in",
        {
            "team/a b.json": json.dumps(make_api_document(BOOLEAN_SCHEMA), indent=1),
            "torn.json": "{",
        },
    )
    jobs.annotate_documents(
        spark,
        source_path,
        str(tmp_path / "out"),
        source_layout="files",
        output_layout="files",
    )
    annotated_json = json.dumps(
        make_api_document({**BOOLEAN_SCHEMA, "example": True}), indent=4
    )
    assert [
        (tmp_path / "out" / name).read_text() for name in ("torn.json", "team/a b.json")
    ] == ["{", annotated_json]
    quarantine_df = jobs.quarantine_documents(
        spark, source_path, str(tmp_path / "quarantine"), "files"
    )
    assert_rows_equal(quarantine_df, [("torn.json", "{", "bad_json", 0, None)])


def test_hidden_and_empty_documents_are_read(spark, tmp_path):
    source_path = write_files(
        tmp_path / "in", {"_common.json": "{}", ".drafts/empty.json": ""}
    )
    quarantine_df = jobs.quarantine_documents(
        spark, source_path, str(tmp_path / "quarantine"), "files"
    )
    assert_rows_equal(
        quarantine_df["spec_id", "error"],
        [("_common.json", "no_paths"), (".drafts/empty.json", "bad_json")],
    )


def test_example_job_quarantines_invalid_documents(spark, tmp_path):
    invalid_spec = json.dumps(make_api_document(BOOLEAN_SCHEMA, {"type": "file"}))
    source_path = write_files(
        tmp_path / "in",
        {"good": json.dumps(make_api_document(BOOLEAN_SCHEMA)), "faulty": invalid_spec},
    )
    examples_df = jobs.write_parameter_examples(
        spark, source_path, str(tmp_path / "out"), source_layout="files"
    )
    assert_rows_equal(examples_df.select("spec_id", "example_json"), [("good", "true")])
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "set_aside"))
    assert_rows_equal(
        quarantine_df,
        [
            (
                "faulty",
                invalid_spec,
                "unknown_type",
                1,
                "/paths/~1things/get/parameters/1/schema",
            )
        ],
    )


def test_catalog_ignores_stale_invalid_and_duplicate_uploads(spark, tmp_path):
    catalog = jobs.SpecCatalog(spark, str(tmp_path / "catalog"))
    latest_spec = '{"paths": {"/a": 1, "/a": 2, "/b": 3}}'
    first_batch = [
        make_spec_upload(1, make_api_document(), seconds=10),
        make_spec_upload(2, latest_spec, seconds=10),
        make_spec_upload(3, make_api_document(), service=None),
    ]
    second_batch = [
        make_spec_upload(4, make_api_document(), seconds=5),
        make_spec_upload(5, "{", seconds=20),
        make_spec_upload(6, "{}", service="other"),
    ]
    for batch_name, uploads in [
        ("first", first_batch),
        ("second", second_batch),
        ("first", first_batch),
        ("resent", first_batch + second_batch),
    ]:
        catalog.apply(make_dataframe(spark, uploads, API_SPECS), batch_name)
    assert_rows_equal(catalog.current.read(), [("shop", 2, at(10), 2, 3, latest_spec)])
    quarantine_df = catalog.set_aside.read().select("spec_id", "reason")
    assert_rows_equal(
        quarantine_df, [(3, "no_service"), (5, "bad_json"), (6, "no_paths")]
    )


def test_example_requests_serialize_parameters_by_style(spark):
    def make_parameter(name, location, schema, **extra_fields):
        return {"name": name, "in": location, "schema": schema, **extra_fields}

    string_schema = {"type": "string", "enum": ["a b/é"]}
    integer_schema = {"type": "integer"}
    object_schema = {
        "type": "object",
        "properties": {"x": integer_schema, "y": BOOLEAN_SCHEMA},
    }
    operation_params = [
        make_parameter("limit", "query", integer_schema),
        make_parameter("deep", "query", object_schema, style="deepObject"),
        make_parameter("flat", "query", object_schema, explode=False),
        make_parameter("tags", "query", {"type": "array", "items": string_schema}),
        make_parameter("X-Note", "header", string_schema),
        make_parameter("visit", "cookie", integer_schema),
    ]
    inherited_params = [
        make_parameter("id", "path", string_schema),
        make_parameter("limit", "query", string_schema),
    ]
    incomplete_params = [
        make_parameter("key", "path", integer_schema),
        make_parameter("q", "query", REF_SCHEMA, required=True),
    ]
    paths = {
        "/a/{id}.json": {
            "parameters": inherited_params,
            "get": {"parameters": operation_params},
        },
        "/b/{key}": {"put": {}, "post": {"parameters": incomplete_params}},
        "/c": {"get": {}},
    }
    requests_df = example_requests(specs(spark, {"paths": paths}))
    query_string = "deep%5Bx%5D=777&deep%5By%5D=true&flat=x,777,y,true&limit=777&tags=a%20b%2F%C3%A9"
    assert_rows_equal(
        requests_df.select("http_method", "request_url", "headers_json", "is_complete"),
        [
            (
                "GET",
                f"/a/a%20b%2F%C3%A9.json?{query_string}",
                '{"X-Note":"a b/é","Cookie":"visit=777"}',
                True,
            ),
            ("PUT", "/b/1", "{}", False),
            ("POST", "/b/777", "{}", False),
            ("GET", "/c", "{}", True),
        ],
    )


def test_every_endpoint_gets_one_well_formed_request(spark, data_dir):
    endpoints = [
        (spec_id, path, method)
        for spec_id, document in brute.get_valid_documents(
            read_table_records(data_dir, "api_specs")
        )
        for path, path_item in document["paths"].items()
        for method, operation in get_object(path_item).items()
        if method in METHODS and isinstance(operation, dict)
    ]
    requests_df = spec_example_requests(spark, data_dir)
    assert_rows_equal(
        requests_df.select("spec_id", "api_path", "api_method"), endpoints
    )
    for path, url, headers in collect_rows(
        requests_df.select("api_path", "request_url", "headers_json")
    ):
        assert re.fullmatch(r"[\w/?&=%,.*-]+", url, re.ASCII)
        assert re.fullmatch(re.sub(r"\{\w+}", "[^/]+", path), urlsplit(url).path)
        assert isinstance(json.loads(headers), dict)
