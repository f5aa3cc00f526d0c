"""Infer route templates, such as ``/api/shop/orders/{id}``, using only logged URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logweir.functions.urls import API_PREFIX, url_path
from logweir.operators.lookups import lookup_join
from logweir.operators.rows import drop_nulls
from logweir.sources.workspace import materialize

# Patterns that identify variable path segments. The first match determines the placeholder.
_VARIABLE_PATTERNS = {
    "{id}": r"-?\d+",
    "{date}": r"\d{4}-\d\d-\d\d",
    "{uuid}": r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    "{hash}": r"\p{XDigit}{16,}",
}
_WORD_VARIABLE = "{name}"

# HTTP status codes indicating that the route does not exist.
_NO_ROUTE_STATUSES = (404, 405)

_SERVICE_INDEX = API_PREFIX.count("/")


def _is_api_call() -> Column:
    return col("example_path").startswith(API_PREFIX)


def _can_be_variable(index: Column) -> Column:
    """Check if a segment can be a variable. The first (site section) and the one after ``/api/`` (service) cannot."""
    return index > when(_is_api_call(), _SERVICE_INDEX).otherwise(1)


def _mask_segment_by_pattern(segment: Column, index: Column) -> Column:
    placeholders = (
        when(segment.rlike(rf"\A{pattern}\z"), name)
        for name, pattern in _VARIABLE_PATTERNS.items()
    )
    return when(_can_be_variable(index), coalesce(*placeholders, segment)).otherwise(
        segment
    )


def _merged(templates: DataFrame) -> DataFrame:
    """Merge duplicate templates per HTTP method, summing their counts, and materialize the result."""
    return materialize(
        templates.groupBy("segments", "http_method").agg(
            xxhash64("segments").alias("template_id"),
            *(
                F.sum(name).alias(name)
                for name in ("requests", "recognised_requests", "distinct_paths")
            ),
            F.min("example_path").alias("example_path"),
        )
    )


def _find_word_variables(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return the ``index`` of each template's first low-frequency word under a high-cardinality prefix.

    A word with at least 20% of its prefix's recognised requests, such as "search" among usernames, stays literal.
    """

    def build_word_struct(word: Column, index: Column) -> Column:
        prefix_hash = xxhash64(F.slice("segments", 1, index))
        return struct(
            index.alias("index"), word.alias("word"), prefix_hash.alias("prefix")
        )

    words = templates.select(
        "*", inline(transform("segments", build_word_struct))
    ).filter(
        _can_be_variable(col("index"))
        & ~col("word").isin("", _WORD_VARIABLE, *_VARIABLE_PATTERNS)
    )
    variants = materialize(
        words.groupBy("prefix", "word").agg(
            F.sum("recognised_requests").alias("word_requests")
        )
    )
    high_cardinality_prefixes = (
        variants.groupBy("prefix")
        .agg(
            count_if(col("word_requests") > 0).alias("variants"),
            F.sum("word_requests").alias("prefix_requests"),
        )
        .filter(col("variants") >= min_variants)
    )
    candidates = lookup_join(
        variants, high_cardinality_prefixes, ["prefix"], spread_by="word"
    )
    rare_words = candidates.filter(col("word_requests") * 5 < col("prefix_requests"))
    variables = lookup_join(words, materialize(rare_words), ["prefix", "word"], "semi")
    return variables.groupBy("template_id").agg(F.min("index").alias("index"))


def mine_url_templates(logs: DataFrame, min_variants: int = 20) -> DataFrame:
    """Return one row per URL template and method, covering every request with a non-null URL.

    Numbers, dates, UUIDs and hashes are identified as variables by regex. Words become variables when at least
    ``min_variants`` distinct values follow the same prefix; these are merged from left to right, since merging
    one level may expose variables in the next. Inference uses only ``recognised_requests`` (status other than
    404 or 405), so scanner probes cannot create spurious variables. ``service`` is null outside ``/api/``.
    """
    paths = (
        drop_nulls(logs, "request_url")
        .groupBy(url_path("request_url").alias("example_path"), "http_method")
        .agg(
            count("*").alias("requests"),
            (count("*") - count_if(col("status").isin(*_NO_ROUTE_STATUSES))).alias(
                "recognised_requests"
            ),
            lit(1).alias("distinct_paths"),
        )
    )
    templates = _merged(
        paths.withColumn(
            "segments", transform(split("example_path", "/"), _mask_segment_by_pattern)
        )
    )
    while not (
        variables := materialize(_find_word_variables(templates, min_variants))
    ).isEmpty():
        masked_segments = transform(
            "segments",
            lambda segment, i: when(i == col("index"), _WORD_VARIABLE).otherwise(
                segment
            ),
        )
        templates = _merged(
            templates.join(variables, "template_id", "left").withColumn(
                "segments", masked_segments
            )
        )
    return templates.select(
        when(_is_api_call(), get("segments", _SERVICE_INDEX)).alias("service"),
        array_join("segments", "/").alias("url_template"),
        "http_method",
        "requests",
        "recognised_requests",
        "distinct_paths",
        "example_path",
    )
