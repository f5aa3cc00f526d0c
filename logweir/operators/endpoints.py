"""Endpoint extraction from API specs and route matching for logged requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    array_remove,
    call_function,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    max_by,
    size,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    zip_with,
)

from logweir.functions.json_walk import Search
from logweir.operators.lookups import lookup_join
from logweir.operators.rows import drop_nulls
from logweir.operators.spec_structure import explode_parameters
from logweir.sources.workspace import materialize

# The keys of a path item that define endpoints.
METHODS = ("get", "put", "post", "delete", "options", "head", "patch", "trace")

ENDPOINT_KEY = ("service", "api_path", "api_method")

# ``explode_endpoints`` expects the matches of this search in the ``operations`` column.
OPERATIONS = Search(("paths/*/*",), {"deprecated": "deprecated"})


def explode_endpoints(specs: DataFrame) -> DataFrame:
    """Explode each spec's ``operations`` into one row per endpoint."""
    operations = specs.select("spec_id", "service", inline("operations"))
    keys = col("keys")
    return operations.filter(col("size").isNotNull() & keys[1].isin(*METHODS)).select(
        "spec_id",
        "service",
        keys[0].alias("api_path"),
        keys[1].alias("api_method"),
        col("deprecated").eqNullSafe("true").alias("deprecated"),
    )


def resolve_effective_parameters(specs: DataFrame) -> DataFrame:
    """Merge each endpoint's named path-level and operation-level parameters, returning each as ``parameter``.

    For the same name and location, operation-level definitions take precedence, then later list entries.
    """
    declared_params = drop_nulls(
        explode_parameters(specs), "parameter_name"
    ).withColumnRenamed("api_method", "listed_for")
    is_inherited = col("listed_for").isNull()
    return (
        explode_endpoints(specs)
        .join(declared_params, ["spec_id", "api_path"])
        .filter(is_inherited | (col("listed_for") == col("api_method")))
        .groupBy("spec_id", *ENDPOINT_KEY, "parameter_in", "parameter_name")
        .agg(
            max_by("parameter", struct(~is_inherited, "list_index")).alias("parameter")
        )
    )


def _mask_path(segments: Column, mask: Column) -> Column:
    """Return the path with masked segments blanked. An empty masked segment becomes "/" so it matches no route."""

    def mask_segment(segment: Column, is_masked: Column) -> Column:
        return when(~is_masked, segment).when(segment == "", "/").otherwise("")

    return array_join(zip_with(segments, mask, mask_segment), "/")


def _build_routes(endpoints: DataFrame) -> DataFrame:
    """Build one route per placeholder ``mask`` and path ``shape``, with each method's best match in ``by_method``."""
    segments = split("api_path", "/")
    mask = transform(
        segments, lambda segment: segment.startswith("{") & segment.endswith("}")
    )
    n_placeholders = size(array_remove("mask", False))
    return (
        endpoints.withColumn("mask", mask)
        .withColumn("shape", _mask_path(segments, col("mask")))
        .groupBy("mask", "shape", upper("api_method").alias("method"))
        .agg(
            F.min(struct(n_placeholders.alias("placeholders"), *ENDPOINT_KEY)).alias(
                "endpoint"
            )
        )
        .groupBy("mask", "shape")
        .agg(
            map_from_entries(collect_list(struct("method", "endpoint"))).alias(
                "by_method"
            )
        )
    )


def _match_routes(paths: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the ``ENDPOINT_KEY`` columns for each distinct ``http_method`` and ``path`` whose path matches a route."""

    def get_prefix(column: str) -> Column:
        return call_function(
            "substring_index", col(column), lit("/"), col("stem_length")
        )

    first_placeholder = array_position(array_append("mask", True), True).cast("int")
    prefixes = routes.select(
        "mask",
        "shape",
        size("mask").alias("length"),
        (first_placeholder - 1).alias("stem_length"),
    )
    masks = prefixes.select(
        "length", "stem_length", get_prefix("shape").alias("stem"), "mask"
    ).distinct()
    segments = split("path", "/")
    with_lengths = lookup_join(
        paths.withColumn("length", size(segments)),
        prefixes["length", "stem_length"].distinct(),
        ["length"],
    )
    with_masks = lookup_join(
        with_lengths.withColumn("stem", get_prefix("path")),
        masks,
        ["length", "stem_length", "stem"],
    )
    candidates = lookup_join(
        with_masks.withColumn("shape", _mask_path(segments, col("mask"))),
        routes,
        ["mask", "shape"],
    )
    best_match = F.min(try_element_at("by_method", col("http_method")))
    return candidates.groupBy(paths.columns).agg(
        *(best_match[name].alias(name) for name in ENDPOINT_KEY)
    )


def assign_endpoints(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Add the ``ENDPOINT_KEY`` columns to ``calls`` by matching ``http_method`` and ``path``; null if unmatched.

    If several endpoints match, the one with the fewest placeholders is chosen, with ties broken by ascending service
    and path. ``path_is_known`` indicates whether the path matches an endpoint for any method.

    Each distinct method and path is matched once, without comparing it to every endpoint. Its static prefix
    (``stem``, the segments before a route's first placeholder) is used to look up the few candidate placeholder
    masks. Each mask is then applied to the path, and the result is equi-joined to the routes.
    """
    calls = materialize(calls)
    join_keys = ["http_method", "path"]
    matched = _match_routes(
        calls.select(join_keys).distinct(), materialize(_build_routes(endpoints))
    )
    assigned = lookup_join(
        calls,
        materialize(matched.withColumn("path_is_known", lit(True))),
        join_keys,
        "left",
    )
    return assigned.fillna({"path_is_known": False})
