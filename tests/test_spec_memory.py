"""Tests that Python worker memory stays bounded regardless of how many API documents a task processes."""

import json
import sys

import pyarrow as pa
import pytest
from pyspark.sql.functions import format_string, lit

from logweir.functions import json_batches
from logweir.operators import example_requests, spec_examples, spec_structure
from tests.builders import make_api_document, specs

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
NUM_DOCUMENTS = 2_000

# A 1,000-node schema takes about 5,000 Python objects, so the limit allows only a few copies in worker memory at once.
COPIES, MOST_OBJECTS = 100, 50_000

# Synthetic schema with a long key to inflate the output size of each document.
WIDE_SCHEMA = {
    "type": "object",
    "properties": {
        "k" * 5_000: {"type": "boolean"},
        "next": {"$ref": "#/components/schemas/A"},
    },
}

# Expected number of output rows per document for each operator.
OPERATORS = {
    spec_examples.annotate: 1,
    example_requests.example_requests: 1,
    spec_examples.resolved_ref_examples: 1,
    spec_structure.schema_nodes: 3,
    spec_examples.typed_node_examples: 2,
    spec_examples.body_examples: 1,
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_results_do_not_accumulate_in_worker_memory(
    spark, operator, tmp_path, monkeypatch
):
    session = spark.newSession()
    original_load = json_batches.load
    samples_path = tmp_path / "readings"
    session.conf.set(ARROW_BATCH_BYTES_SETTING, "64MB")
    baseline = {}

    def load_and_record_memory(text):
        allocated_bytes = pa.total_allocated_bytes()
        with samples_path.open("a") as samples_file:
            samples_file.write(
                f"{allocated_bytes - baseline.setdefault('held', allocated_bytes)}\n"
            )
        return original_load(text)

    monkeypatch.setattr(json_batches, "load", load_and_record_memory)
    spec_json = json.dumps(
        make_api_document(WIDE_SCHEMA, components={"schemas": {"A": WIDE_SCHEMA}})
    )
    columns = {"service": lit("shop"), "spec_json": lit(spec_json)}
    uploads_df = (
        session.range(NUM_DOCUMENTS, numPartitions=1)
        .toDF("spec_id")
        .withColumns(columns)
    )
    assert len(operator(uploads_df).collect()) == OPERATORS[operator] * NUM_DOCUMENTS
    byte_deltas = list(map(int, samples_path.read_text().split()))
    assert len(byte_deltas) >= NUM_DOCUMENTS and max(byte_deltas) < 8 << 20


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize("chosen", [None, "16MB"])
def test_uses_small_arrow_batches_unless_overridden_in_session(spark, operator, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(ARROW_BATCH_BYTES_SETTING, chosen)
    operator(specs(session, make_api_document(WIDE_SCHEMA)))
    assert session.conf.get(ARROW_BATCH_BYTES_SETTING) == (chosen or str(4 << 20))


def test_two_json_udfs_can_read_same_column_in_one_select(spark):
    size_col, total_col = (
        json_batches.map_json_documents(func, "int", "text") for func in (len, sum)
    )
    arrays_df = spark.range(250, numPartitions=1).select(
        format_string("[%d, 1]", "id").alias("text")
    )
    assert arrays_df.select(size_col, total_col).collect() == [
        (2, i + 1) for i in range(250)
    ]


def make_wide_object_schema(property_schema: dict, width: int) -> dict:
    return {
        "type": "object",
        "properties": {f"p{i}": property_schema for i in range(width)},
    }


def make_wide_example_json(value_json: str, width: int) -> str:
    return "{" + ",".join(f'"p{i}":{value_json}' for i in range(width)) + "}"


@pytest.fixture
def run_on_copies(spark, tmp_path, monkeypatch):
    """Return a function that runs an operator on copies of a document in a single task.

    The function returns row counts grouped by the given columns and the peak increase in a worker's Python object count.
    """
    session = spark.newSession()
    original_load = json_batches.load
    samples_path = tmp_path / "readings"
    session.conf.set("spark.sql.shuffle.partitions", 1)
    baseline = {}

    def load_and_record_memory(text):
        # Warm up Arrow: its first conversion lazily imports modules whose objects must not count as growth.
        pa.array([])
        allocated_blocks = sys.getallocatedblocks()
        with samples_path.open("a") as samples_file:
            samples_file.write(
                f"{allocated_blocks - baseline.setdefault('held', allocated_blocks)}\n"
            )
        return original_load(text)

    def run(operator, document, *columns):
        ids_df = session.range(COPIES, numPartitions=1).toDF("spec_id")
        rows = (
            operator(ids_df.withColumn("spec_json", lit(json.dumps(document))))
            .groupBy(*columns)
            .count()
            .collect()
        )
        return {row[:-1]: row[-1] for row in rows}, max(
            map(int, samples_path.read_text().split())
        )

    monkeypatch.setattr(json_batches, "load", load_and_record_memory)
    return run


def test_memory_is_bounded_for_small_documents_with_large_ref_expansions(run_on_copies):
    component_schemas = {"Row": make_wide_object_schema({"type": "boolean"}, 30)}
    document = make_api_document(
        make_wide_object_schema({"$ref": "#/components/schemas/Row"}, 30),
        components={"schemas": component_schemas},
    )
    counts, peak_growth = run_on_copies(
        spec_examples.resolved_ref_examples, document, "error", "example_json"
    )
    assert counts == {
        (None, make_wide_example_json(make_wide_example_json("true", 30), 30)): COPIES
    }
    assert peak_growth < MOST_OBJECTS


def test_memory_is_bounded_for_wide_schema_nodes(run_on_copies):
    document = make_api_document(make_wide_object_schema({"type": "string"}, 1_000))
    counts, peak_growth = run_on_copies(
        spec_structure.schema_nodes, document, "depth", "child_index", "schema_type"
    )
    assert counts == {(0, 0, "object"): COPIES} | {
        (1, i, "string"): COPIES for i in range(1_000)
    }
    assert peak_growth < MOST_OBJECTS


def test_memory_is_bounded_for_many_constant_parameter_examples(run_on_copies):
    document = make_api_document(*[{"type": "number"}, {"type": "boolean"}] * 150)
    counts, peak_growth = run_on_copies(
        spec_examples.typed_node_examples, document, "schema_type", "example_json"
    )
    assert counts == {
        ("number", "0.198"): 150 * COPIES,
        ("boolean", "true"): 150 * COPIES,
    }
    assert peak_growth < MOST_OBJECTS


def test_memory_is_bounded_for_wide_body_examples(run_on_copies):
    schema = make_wide_object_schema({"type": "boolean"}, 300)
    body = {"content": {"application/json": {"schema": schema}}}
    operation = {"requestBody": body, "responses": {"200": body}}
    document = {
        "paths": {"/things": {"post": operation}},
        "components": {"schemas": {"Thing": schema}},
    }
    counts, peak_growth = run_on_copies(
        spec_examples.body_examples, document, "section", "example_json"
    )
    assert counts == {
        (section, make_wide_example_json("true", 300)): COPIES
        for section in ("request", "response", "component")
    }
    assert peak_growth < MOST_OBJECTS
