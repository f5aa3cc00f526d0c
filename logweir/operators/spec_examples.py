"""Example values for the schemas in a table of OpenAPI documents.

A faulty document never stops a run: it gets an ``error`` and no examples.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from logweir.functions import examples
from logweir.functions.examples import (
    EXAMPLE_KEYWORDS,
    example_json,
    node_examples,
    schema_error,
)
from logweir.functions.json_walk import (
    COMPONENT_PREFIX,
    Search,
    cut_at_nodes,
    expand_schema,
)
from logweir.operators.rows import (
    drop_nulls,
    limit_arrow_batches,
    get_shuffle_partitions,
    with_evaluated,
)
from logweir.operators.spec_structure import (
    PARAMETER_SCHEMAS,
    PATHS,
    parameter_columns,
    filter_readable_documents,
    type_name,
    with_parameters,
    with_searches,
)

BAD_JSON = "bad_json"
NO_PATHS = "no_paths"
DEFAULT_SEED = 0

# Where a document keeps the schemas that do not belong to parameters.
_SECTIONS = {
    "request": "paths/*/*/requestBody/content/*/schema",
    "response": "paths/*/*/responses/*/content/*/schema",
    "component": "components/schemas/*",
}


def _inline_nodes() -> Column:
    """The nodes that stand in a document's parameters themselves, rather than behind a ``$ref``."""
    return F.filter(flatten("parameters.nodes"), lambda node: ~node["via_ref"])


def validate_specs(
    specs: DataFrame, keywords: dict[str, str] | None = None, **options
) -> DataFrame:
    """``with_parameters``, unfolded into nodes with any further ``keywords``, plus the document's ``error``."""
    return _with_error(
        with_parameters(
            specs, node_members=EXAMPLE_KEYWORDS | (keywords or {}), **options
        )
    )


def _with_error(documents: DataFrame) -> DataFrame:
    error = (
        when(~col("is_json"), BAD_JSON)
        .when(col("path_count").isNull(), NO_PATHS)
        .otherwise(schema_error(_inline_nodes()))
    )
    return with_evaluated(documents, "error", error)


def filter_valid_documents(validated: DataFrame) -> DataFrame:
    """The validated documents that have no error."""
    return validated.filter(col("error").isNull())


def _count(items: Column | str) -> Column:
    return zeroifnull(array_size(items)).cast("bigint")


def _example_columns(
    nodes: str, seed: int, unless: Column | None = None
) -> list[Column]:
    """``example_json``, and ``lowest_json`` with every drawn integer at its lower bound."""
    texts = {
        "example_json": example_json(nodes, seed),
        "lowest_json": example_json(nodes, None),
    }
    return [
        (text if unless is None else when(~unless, text)).alias(name)
        for name, text in texts.items()
    ]


def _with_error_locations(validated: DataFrame) -> DataFrame:
    def shows_error(node: Column) -> Column:
        is_about_types = col("error") == examples.UNKNOWN_TYPE
        return when(is_about_types, examples.has_unknown_type(node)).otherwise(
            examples.has_bad_bounds(node)
        )

    pointers = F.filter(_inline_nodes(), shows_error)["pointer"]
    located = {"faulty_nodes": _count(pointers), "pointer": array_min(pointers)}
    return validated.withColumns(located).drop("is_json", "path_count")


def get_invalid_documents(validated: DataFrame) -> DataFrame:
    """The documents with an ``error``, unchanged, with the number of ``faulty_nodes`` and the first ``pointer``."""
    return _with_error_locations(drop_nulls(validated, "error")).drop("parameters")


def generate_examples_or_errors(
    validated: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``parameter_examples`` and ``faulty_documents`` in one pass; the latter are rows with the struct ``fault``."""
    located = _with_error_locations(validated)
    is_sound = col("error").isNull()
    documents = located.withColumn(
        "fault", when(~is_sound, struct(*located.drop("parameters").columns))
    )
    rows = documents.withColumn(
        "parameter", explode_outer(when(is_sound, col("parameters")))
    )
    described = rows.filter("fault IS NOT NULL OR parameter IS NOT NULL").withColumns(
        parameter_columns(rows.parameter)
    )
    names = ["spec_id", "pointer", "api_path", "api_method", "parameter_name"]
    return described.select(*names, *_example_columns("parameter.nodes", seed), "fault")


def generate_parameter_examples(
    validated: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """An example for every parameter of the sound ones among ``validated`` documents."""
    return generate_examples_or_errors(filter_valid_documents(validated), seed).drop(
        "fault"
    )


def typed_node_examples(specs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """An example for every typed node, at any depth, of the parameters of every sound document."""
    trees = filter_valid_documents(validate_specs(specs)).select(
        "spec_id", explode("parameters.nodes").alias("nodes")
    )
    nodes = trees.select(
        "spec_id", explode(node_examples(col("nodes"), seed)).alias("node")
    )
    return nodes.select(
        "spec_id",
        "node.pointer",
        type_name(col("node")).alias("schema_type"),
        col("node.json").alias("example_json"),
    )


def _with_examples_or_error(schemas: DataFrame, seed: int) -> DataFrame:
    """Replace each row's ``nodes`` by their own ``error`` and, without one, their examples."""
    validated = with_evaluated(schemas, "error", schema_error("nodes"))
    return validated.select(
        "*", *_example_columns("nodes", seed, unless=col("error").isNotNull())
    ).drop("nodes")


def body_examples(specs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Examples for the schemas of request bodies, responses and components, each validated on its own."""
    searches = {
        name: Search((pattern,), node_members=EXAMPLE_KEYWORDS)
        for name, pattern in _SECTIONS.items()
    }
    by_section = map_from_arrays(lit(list(_SECTIONS)), array(*_SECTIONS))
    schemas = (
        filter_readable_documents(with_searches(specs, **searches))
        .select("spec_id", explode(by_section).alias("section", "schemas"))
        .select("spec_id", "section", inline("schemas"))
        .filter(col("size") > 0)
    )
    return _with_examples_or_error(
        schemas.select("spec_id", "pointer", "section", "nodes"), seed
    )


def resolved_ref_examples(specs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Examples for the parameters that use component schemas, with each ``$ref`` followed.

    A ``$ref`` that dangles, or that would enter a component from within itself, stays untyped. Mutually referring
    components multiply when expanded, so a first pass enters each only once. That settles every ``error``, and
    most examples too. Only the sound schemas that it leaves unfinished are dealt out to be expanded in full.
    """

    def is_reference(node: Column) -> Column:
        return ~examples.is_typed(node) & node["ref"].startswith(f'"{COMPONENT_PREFIX}')

    keywords = EXAMPLE_KEYWORDS | {"ref": "$ref"}
    documents = filter_valid_documents(
        validate_specs(specs, keywords, follow_refs="once")
    )
    schemas = documents.select("spec_id", "spec_json", inline("parameters"))
    schemas = schemas.filter(
        exists("nodes", lambda node: node["via_ref"] | is_reference(node))
    )
    is_unfinished = exists("nodes", is_reference) & array_contains(
        "nodes.via_ref", True
    )
    source = when(is_unfinished & schema_error("nodes").isNull(), col("spec_json"))
    narrow = schemas.select("spec_id", "pointer", "nodes", source.alias("source"))
    dealt = narrow.repartition(get_shuffle_partitions(specs), "spec_id", "pointer")
    expanded = expand_schema(
        col("source"),
        col("pointer"),
        Search((), node_members=keywords, follow_refs="always"),
    )
    finished = with_evaluated(dealt, "nodes", coalesce(expanded, "nodes"))
    return _with_examples_or_error(finished.drop("source"), seed)


def find_example_conflicts(specs: DataFrame) -> DataFrame:
    """One row per node and keyword that the node's own example breaks."""
    documents = filter_valid_documents(validate_specs(specs, examples.LIMIT_KEYWORDS))
    node = col("node")
    return documents.select("spec_id", explode(_inline_nodes()).alias("node")).select(
        "spec_id",
        "node.pointer",
        explode(examples.violated_keywords(node)).alias("keyword"),
        type_name(node).alias("schema_type"),
    )


def annotate(specs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every document with an ``example`` in each typed node of its parameters, indented by four spaces.

    An existing example is replaced where it stands, and everything else survives in its order. A faulty
    document passes through unchanged, with its ``error``. Python parses a document once, and returns it cut where
    the examples go; built-in functions make these and splice them in.
    """
    limit_arrow_batches(specs)
    search = Search(
        PARAMETER_SCHEMAS, node_members=EXAMPLE_KEYWORDS | {"old_example": "example"}
    )
    cut = with_evaluated(
        specs, "cut", cut_at_nodes("spec_json", "example", search, paths=PATHS)
    )
    found = {
        "is_json": col("cut").isNotNull(),
        "path_count": get("cut.paths", 0)["size"],
        "parameters": col("cut.schemas"),
    }
    is_sound = col("error").isNull()
    by_tree = transform(
        "parameters.nodes", lambda nodes: node_examples(nodes, seed, indented=True)
    )
    documents = with_evaluated(
        _with_error(cut.withColumns(found)), "written", when(is_sound, flatten(by_tree))
    )
    spliced = zip_with(
        "cut.pieces",
        "cut.slots",
        lambda it, at: concat_ws("", it, get("written", at)["json"]),
    )
    annotated = when(is_sound, array_join(spliced, ""))
    return documents.select(
        "spec_id",
        coalesce(annotated, "spec_json").alias("spec_json"),
        "error",
        _count("written").alias("examples_written"),
        _count(array_compact("written.old_example")).alias("examples_replaced"),
    )
