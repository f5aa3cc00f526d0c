"""Resolve ``$ref`` dependencies between OpenAPI component schemas. References are local to their document."""

import json
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    flatten,
    lit,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from logweir.functions.json_text import STRING_CONTENT, unquote
from logweir.functions.json_walk import COMPONENT_PREFIX, Search
from logweir.operators.rows import get_shuffle_partitions
from logweir.operators.spec_structure import with_searches
from logweir.schemas import BOOLEAN, INT, STRING, build_schema

_DEPENDENCY_SCHEMA = build_schema(
    component=STRING, depends_on=STRING, hops=INT, is_defined=BOOLEAN
)

_COMPONENTS_PER_ROW = 32
_ROWS_PER_BATCH = 20_000


def _extract_component_refs(component_json: Column) -> Column:
    """Extract the distinct component names referenced by ``$ref`` at any depth in compact JSON."""
    pattern = rf'[{{,]"\$ref":"{COMPONENT_PREFIX}({STRING_CONTENT}")'
    matches = array_distinct(regexp_extract_all(component_json, lit(pattern), 1))
    return transform(matches, lambda match: unquote(concat(lit('"'), match)))


def _find_reachable_components(
    refs: dict[str, list[str]], component: str
) -> dict[str, int]:
    """Return the minimum hop count to each name reachable from ``component``, using breadth-first search."""
    hops, queue = {}, [(component, 0)]
    for name, distance in queue:
        for target in refs.get(name, ()):
            if target not in hops:
                hops[target] = distance + 1
                queue.append((target, distance + 1))
    return hops


def _iter_dependencies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        refs = json.loads(row["refs"])
        for component in islice(refs, row["first"], row["first"] + _COMPONENTS_PER_ROW):
            for name, hops in _find_reachable_components(refs, component).items():
                yield row["spec_id"], component, name, hops, name in refs


def compute_ref_closure(specs: DataFrame) -> DataFrame:
    """Compute the transitive ``$ref`` closure of each component schema, with the minimum ``hops`` per dependency.

    A component that depends on itself is part of a cycle, and ``is_defined`` is false for a dangling reference. The
    output is quadratic in a document's component count, so components are distributed across tasks in small chunks,
    each with a copy of the document's reference graph to traverse.
    """
    parsed = with_searches(
        specs, components=Search(("components/schemas/*",), {"json": ""})
    )
    refs = map_from_arrays(
        flatten("components.keys"),
        transform("components.json", _extract_component_refs),
    )
    documents = parsed.select(
        "spec_id", to_json(refs).alias("refs"), size("components").alias("size")
    )
    offsets = when(
        col("size") > 0, sequence(lit(0), col("size") - 1, lit(_COMPONENTS_PER_ROW))
    )
    chunks = documents.select("spec_id", "refs", explode(offsets).alias("first"))
    schema = build_schema(specs.select("spec_id").schema, _DEPENDENCY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def find_dependencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = _iter_dependencies(batches)
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), arrow_schema)

    return chunks.repartition(
        get_shuffle_partitions(specs), "spec_id", "first"
    ).mapInArrow(find_dependencies, schema)
