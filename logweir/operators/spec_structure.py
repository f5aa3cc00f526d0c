"""Flatten tables of OpenAPI documents (``spec_id``, ``spec_json``) into parameters and schema nodes.

Each document is parsed once and flattened within its own row, so no shuffle is needed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    get,
    inline,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)

from logweir.functions.json_text import unquote
from logweir.functions.json_walk import Search, search_json
from logweir.operators.rows import limit_arrow_batches, with_evaluated

PARAMETER_SCHEMAS = (
    "paths/*/parameters/#/schema",
    "paths/*/*-parameters/parameters/#/schema",
)
PATHS = Search(("paths",))

_PARAMETER_MEMBERS = {
    "name": "../name",
    "in": "../in",
    "required": "../required",
    "type": "type",
}


def with_searches(specs: DataFrame, **searches: Search) -> DataFrame:
    """Add an array of matches per search, plus ``is_json`` and ``path_count`` (null for unreadable documents).

    A document is *readable* if it is a JSON object whose ``paths`` is an object.
    """
    limit_arrow_batches(specs)
    matches = search_json("spec_json", paths=PATHS, **searches)
    columns = {
        "is_json": col("_found").isNotNull(),
        "path_count": get("_found.paths", 0)["size"].cast("bigint"),
        **{name: col("_found")[name] for name in searches},
    }
    return with_evaluated(specs, "_found", matches).withColumns(columns).drop("_found")


def filter_readable_documents(documents: DataFrame) -> DataFrame:
    """Filter the output of ``with_searches`` to readable documents."""
    return documents.filter(col("path_count").isNotNull())


def _method(parameter: Column) -> Column:
    return when(size(parameter["keys"]) == 3, parameter["keys"][1])


def with_parameters(
    specs: DataFrame,
    members: Mapping[str, str] | None = None,
    node_members: Mapping[str, str] | None = None,
    follow_refs: str = "never",
    **searches: Search,
) -> DataFrame:
    """Apply ``with_searches`` and add ``parameters``, the non-empty path-level and method-level parameter schemas."""
    search = Search(
        PARAMETER_SCHEMAS,
        {**_PARAMETER_MEMBERS, **(members or {})},
        node_members or {},
        follow_refs,
    )
    non_empty = F.filter("parameters", lambda parameter: parameter["size"] > 0)
    return with_searches(specs, parameters=search, **searches).withColumn(
        "parameters", non_empty
    )


def type_name(schema: Column) -> Column:
    """Return the ``type`` of a parameter schema or node if it is a non-empty string, otherwise null."""
    return nullif(unquote(schema["type"]), lit(""))


def parameter_columns(parameter: Column) -> dict[str, Column]:
    """Flatten one element of ``parameters`` into named columns. ``api_method`` is null for path-level parameters."""
    return {
        "pointer": parameter["pointer"],
        "api_path": parameter["keys"][0],
        "api_method": _method(parameter),
        "list_index": element_at(parameter["keys"], -1).cast("int"),
        "parameter_name": unquote(parameter["name"]),
        "parameter_in": unquote(parameter["in"]),
        "is_required": parameter["required"].eqNullSafe("true"),
        "schema_type": type_name(parameter),
    }


def explode_parameters(documents: DataFrame) -> DataFrame:
    """Explode ``parameters`` into rows with ``spec_id``, the ``parameter`` struct and its flattened columns."""
    exploded = documents.select("spec_id", explode("parameters").alias("parameter"))
    return exploded.withColumns(parameter_columns(col("parameter")))


def extract_spec_parameters(specs: DataFrame) -> DataFrame:
    """Return one row per parameter that has a schema, without resolving ``$ref``."""
    return explode_parameters(with_parameters(specs)).drop("parameter")


def schema_nodes(specs: DataFrame) -> DataFrame:
    """Return one row per parameter schema node, traversing ``properties`` and ``items`` recursively."""
    trees = with_parameters(specs, node_members={"type": "type"}).select(
        "spec_id", explode("parameters.nodes").alias("nodes")
    )

    def build_node_struct(node: Column) -> Column:
        return struct(
            node["pointer"].alias("pointer"),
            get("nodes", node["parent"])["pointer"].alias("parent_pointer"),
            node["depth"].alias("depth"),
            node["child_index"].alias("child_index"),
            type_name(node).alias("schema_type"),
        )

    return trees.select("spec_id", inline(transform("nodes", build_node_struct)))
