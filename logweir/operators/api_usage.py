"""Analysis of logged requests against API specs. ``catalog`` contains the current spec for each service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    regexp_replace,
    signum,
    transform,
    when,
    zeroifnull,
)

from logweir.functions.columns import most_frequent, parse_integer
from logweir.functions.json_text import as_number, parse_json_array, variant_string
from logweir.functions.requests import is_success, is_server_error
from logweir.functions.urls import API_PREFIX, url_path
from logweir.operators.content import explode_query_parameters
from logweir.operators.endpoints import (
    ENDPOINT_KEY,
    OPERATIONS,
    assign_endpoints,
    resolve_effective_parameters,
    explode_endpoints,
)
from logweir.operators.lookups import lookup_join
from logweir.operators.rows import drop_nulls
from logweir.operators.spec_structure import (
    parameter_columns,
    with_parameters,
    with_searches,
)
from logweir.sources.workspace import materialize

_PARAMETER_KEY = [*ENDPOINT_KEY, "parameter_name"]


def _get_api_calls(logs: DataFrame) -> DataFrame:
    return drop_nulls(logs, "http_method", "request_url").withColumn(
        "path", url_path("request_url")
    )


def _get_endpoints(catalog: DataFrame) -> DataFrame:
    return explode_endpoints(with_searches(catalog, operations=OPERATIONS))


def _get_endpoints_and_query_parameters(
    catalog: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    constraint_fields = {name: name for name in ("minimum", "maximum", "enum")}
    specs = with_parameters(catalog, constraint_fields, operations=OPERATIONS)
    specs = materialize(specs.select("spec_id", "service", "operations", "parameters"))
    declared_params = resolve_effective_parameters(specs).filter(
        col("parameter_in") == "query"
    )
    return explode_endpoints(specs), declared_params.select(
        *_PARAMETER_KEY, "parameter"
    )


def endpoint_traffic(catalog: DataFrame, logs: DataFrame) -> DataFrame:
    """Aggregate traffic and server errors per endpoint, including unused and deprecated endpoints."""
    endpoints = materialize(_get_endpoints(catalog))
    calls = (
        _get_api_calls(logs)
        .groupBy("http_method", "path", "remote_addr")
        .agg(
            count("*").alias("rows"),
            count_if(is_server_error()).alias("errors"),
            F.max("time_local").alias("last"),
        )
    )
    metrics = {
        "requests": F.sum("rows"),
        "client_count": count_distinct("remote_addr"),
        "server_errors": F.sum("errors"),
    }
    traffic = (
        assign_endpoints(calls, endpoints)
        .groupBy(*ENDPOINT_KEY)
        .agg(
            *(expr.alias(name) for name, expr in metrics.items()),
            F.max("last").alias("last_seen"),
        )
    )
    return endpoints.join(traffic, list(ENDPOINT_KEY), "left").select(
        *ENDPOINT_KEY,
        "deprecated",
        *(zeroifnull(name).alias(name) for name in metrics),
        "last_seen",
    )


def find_undocumented_requests(catalog: DataFrame, logs: DataFrame) -> DataFrame:
    """Count API calls that match no endpoint, grouped by method, path (numeric segments masked) and reason."""
    calls = (
        _get_api_calls(logs)
        .filter(col("request_url").startswith(API_PREFIX))
        .groupBy("http_method", "path", "remote_addr")
        .agg(count("*").alias("rows"), count_if(is_success()).alias("served"))
    )
    unmatched_calls = assign_endpoints(calls, _get_endpoints(catalog)).filter(
        col("service").isNull()
    )
    return unmatched_calls.groupBy(
        "http_method",
        regexp_replace("path", r"(?<=/)[0-9]++(?![^/])", "{n}").alias("path_shape"),
        when(col("path_is_known"), "wrong_method")
        .otherwise("unknown_path")
        .alias("reason"),
    ).agg(
        F.sum("rows").alias("requests"),
        F.sum("served").alias("served"),
        count_distinct("remote_addr").alias("client_count"),
    )


def _compare_to_limit(int_value: Column, limit: str) -> Column:
    """Return the sign of ``int_value`` minus a JSON number. Prefers decimals, as doubles round large integers."""
    exact_diff = int_value.cast("decimal(20,0)") - as_number(limit, "decimal(36,16)")
    return coalesce(signum(exact_diff), signum(int_value - as_number(limit)))


def _violation_type() -> Column:
    """Validate ``value`` against its parameter's rule and return the violation type, or null if it is valid."""
    schema_type = col("schema_type")
    value = col("value")
    int_value = parse_integer(value)
    out_of_range = (_compare_to_limit(int_value, "minimum") < 0) | (
        _compare_to_limit(int_value, "maximum") > 0
    )
    return (
        when(col("is_required").isNull(), "undeclared")
        .when((schema_type == "integer") & int_value.isNull(), "bad_type")
        .when((schema_type == "boolean") & ~value.isin("true", "false"), "bad_type")
        .when((schema_type == "integer") & out_of_range, "out_of_range")
        .when(
            (schema_type == "string") & ~array_contains("choices", value), "not_in_enum"
        )
    )


def query_parameter_violations(catalog: DataFrame, logs: DataFrame) -> DataFrame:
    """Count requests that violate the spec, per endpoint, query parameter and violation type.

    The types are "missing", "undeclared", "bad_type", "out_of_range" and "not_in_enum". To avoid joining requests
    to the parameters they omit, "missing" is the endpoint's total requests minus those that sent the parameter.
    """
    endpoints, declared_params = _get_endpoints_and_query_parameters(catalog)
    enum_values = array_compact(
        transform(parse_json_array("parameter.enum"), variant_string)
    )
    param_fields = parameter_columns(col("parameter"))
    rules = materialize(
        declared_params.select(
            *_PARAMETER_KEY,
            *(
                param_fields[name].alias(name)
                for name in ("is_required", "schema_type")
            ),
            "parameter.minimum",
            "parameter.maximum",
            when(col("parameter.enum") != "[]", enum_values).alias("choices"),
        )
    )
    url_counts = (
        _get_api_calls(logs)
        .groupBy("http_method", "path", "request_url")
        .agg(count("*").alias("rows"))
    )
    calls = materialize(
        drop_nulls(assign_endpoints(url_counts, endpoints), "service").select(
            *ENDPOINT_KEY, "request_url", "rows"
        )
    )

    violations = array_compact(
        array(_violation_type(), when(col("is_required"), "missing"))
    )
    observed = (
        lookup_join(explode_query_parameters(calls), rules, _PARAMETER_KEY, "left")
        .select(
            *_PARAMETER_KEY,
            "request_url",
            "rows",
            explode(violations).alias("violation"),
        )
        .distinct()
        .withColumn(
            "rows",
            when(col("violation") == "missing", -col("rows")).otherwise(col("rows")),
        )
    )
    expected = (
        rules.filter("is_required")
        .join(
            calls.groupBy(*ENDPOINT_KEY).agg(F.sum("rows").alias("rows")),
            list(ENDPOINT_KEY),
        )
        .select(*_PARAMETER_KEY, "rows", lit("missing").alias("violation"))
    )
    grouped = expected.unionByName(observed.drop("request_url")).groupBy(
        *_PARAMETER_KEY, "violation"
    )
    return grouped.agg(F.sum("rows").alias("requests")).filter(col("requests") > 0)


def get_observed_parameter_examples(catalog: DataFrame, logs: DataFrame) -> DataFrame:
    """For each declared query parameter, return the non-empty value sent successfully by the most IP addresses."""
    endpoints, declared_params = _get_endpoints_and_query_parameters(catalog)
    successful_calls = _get_api_calls(drop_nulls(logs, "remote_addr")).filter(
        is_success() & col("request_url").contains("?")
    )
    calls = successful_calls.select(
        "http_method", "path", "request_url", "remote_addr"
    ).distinct()
    value_counts = (
        explode_query_parameters(assign_endpoints(calls, endpoints))
        .filter(col("value") != "")
        .groupBy(*_PARAMETER_KEY, "value")
        .agg(count_distinct("remote_addr").alias("clients"))
    )
    top_values = value_counts.groupBy(_PARAMETER_KEY).agg(
        most_frequent("value", "clients").alias("observed_value"),
        F.max("clients").alias("client_count"),
        count("*").alias("distinct_values"),
    )
    examples = declared_params.select(_PARAMETER_KEY).join(
        top_values, _PARAMETER_KEY, "left"
    )
    return examples.fillna(0, ["client_count", "distinct_values"])
