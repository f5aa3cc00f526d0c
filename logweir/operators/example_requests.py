"""Build HTTP requests from generated parameter examples, using OpenAPI's serialization styles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    forall,
    format_string,
    from_json,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    nullif,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    url_decode,
    when,
)

from logweir.functions.examples import example_json
from logweir.functions.json_text import quote, unquote
from logweir.functions.urls import encode_component
from logweir.operators.endpoints import (
    ENDPOINT_KEY,
    OPERATIONS,
    resolve_effective_parameters,
    explode_endpoints,
)
from logweir.operators.rows import with_evaluated
from logweir.operators.spec_examples import (
    DEFAULT_SEED,
    filter_valid_documents,
    validate_specs,
)
from logweir.sources.workspace import materialize

# Default value for a path placeholder with no parameter example.
_FALLBACK_SEGMENT = "1"


def _parse_example_entries(example: Column) -> Column:
    """Parse an example into ``key``/``value`` entries. Keys are null for non-objects; nested values stay JSON."""
    array_json = when(example.startswith("["), example).otherwise(
        concat(lit("["), example, lit("]"))
    )
    elements = transform(
        from_json(array_json, "array<string>"),
        lambda element: struct(
            lit(None).cast("string").alias("key"), element.alias("value")
        ),
    )
    entries = when(
        example.startswith("{"), map_entries(from_json(example, "map<string,string>"))
    )
    return F.filter(
        entries.otherwise(elements), lambda entry: entry["value"].isNotNull()
    )


def _encode_entries(entries: Column, delimiter: Column) -> Column:
    """Percent-encode the keys and values and join them with ``delimiter``."""
    tokens = flatten(
        transform(entries, lambda entry: array(entry["key"], entry["value"]))
    )
    return call_function("array_join", transform(tokens, encode_component), delimiter)


def _serialize_query_parameter(
    name: Column, entries: Column, style: Column, explode: Column
) -> Column:
    """Serialize a query parameter. The default style, exploded form, emits one ``key=value`` pair per entry."""

    def encode_pair(entry: Column) -> Column:
        nested_key = concat(name, lit("["), entry["key"], lit("]"))
        key = coalesce(when(style == "deepObject", nested_key), entry["key"], name)
        return concat_ws("=", encode_component(key), encode_component(entry["value"]))

    is_exploded = (style == "deepObject") | coalesce(explode == "true", style == "form")
    delimiter = (
        when(style == "spaceDelimited", "%20")
        .when(style == "pipeDelimited", "%7C")
        .otherwise(",")
    )
    unexploded = concat_ws(
        "=", encode_component(name), _encode_entries(entries, delimiter)
    )
    return when(
        is_exploded, array_join(transform(entries, encode_pair), "&")
    ).otherwise(unexploded)


def _serialize_parameters(documents: DataFrame, seed: int) -> DataFrame:
    """Return each endpoint's parameters with the serialized example in ``text``, or null if there is none."""
    params = (
        resolve_effective_parameters(documents)
        .select("*", "parameter.*")
        .drop("parameter")
    )
    params = with_evaluated(params, "example", example_json("nodes", seed))
    params = with_evaluated(params, "entries", _parse_example_entries(col("example")))
    name = col("parameter_name")
    location = col("parameter_in")
    entries = col("entries")
    style = coalesce(unquote("style"), lit("form"))
    simple_value = _encode_entries(entries, lit(","))
    serialized = (
        when(
            location == "query",
            _serialize_query_parameter(name, entries, style, col("explode")),
        )
        .when(location == "path", simple_value)
        .when(
            location == "header",
            concat_ws(":", quote(name), quote(url_decode(simple_value))),
        )
        .when(
            location == "cookie", concat_ws("=", encode_component(name), simple_value)
        )
    )
    return params.withColumn("text", when(size(entries) > 0, serialized))


def example_requests(specs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build one request per endpoint of each valid document: method, URL with query string, and headers as JSON.

    ``is_complete`` is false if a required parameter or path placeholder has no example, e.g. for a ``$ref``.
    """
    members = {"style": "../style", "explode": "../explode"}
    documents = filter_valid_documents(
        validate_specs(specs, members=members, operations=OPERATIONS)
    )
    documents = materialize(
        documents.select("spec_id", "service", "operations", "parameters")
    )

    def collect_params(location: str, value: Column) -> Column:
        condition = (col("parameter_in") == location) & col("text").isNotNull()
        return sort_array(collect_list(when(condition, value)))

    join_keys = ["spec_id", *ENDPOINT_KEY]
    text = col("text")
    request_parts = (
        _serialize_parameters(documents, seed)
        .groupBy(join_keys)
        .agg(
            map_from_entries(
                collect_params(
                    "path", struct(format_string("{%s}", "parameter_name"), text)
                )
            ).alias("fills"),
            nullif(array_join(collect_params("query", text), "&"), lit("")).alias(
                "query"
            ),
            nullif(array_join(collect_params("cookie", text), "; "), lit("")).alias(
                "cookies"
            ),
            collect_params("header", text).alias("headers"),
            bool_or((col("required") == "true") & text.isNull()).alias(
                "lacks_required"
            ),
        )
    )

    def is_placeholder(token: Column) -> Column:
        return token.startswith("{") & token.endswith("}")

    path_tokens = split("api_path", r"(?=\{)|(?<=\})")
    resolved = transform(
        path_tokens,
        lambda x: when(is_placeholder(x), try_element_at("fills", x)).otherwise(x),
    )
    cookie_header = when(
        col("cookies").isNotNull(), concat(lit('"Cookie":'), quote("cookies"))
    )
    return (
        explode_endpoints(documents)
        .join(request_parts, join_keys, "left")
        .select(
            *join_keys,
            upper("api_method").alias("http_method"),
            concat_ws("?", array_join(resolved, "", _FALLBACK_SEGMENT), "query").alias(
                "request_url"
            ),
            concat(lit("{"), concat_ws(",", "headers", cookie_header), lit("}")).alias(
                "headers_json"
            ),
            (
                forall(resolved, isnotnull) & ~col("lacks_required").eqNullSafe(True)
            ).alias("is_complete"),
        )
    )
