"""Queries on typed nested settings (``nested_values``) and JSON literals (``named_literals``)."""

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.nested import to_compact_json
from logweir.jobs import rewrites
from logweir.operators.rewriting import suffix_columns
from logweir.sources.datasets import read_table, get_table_path
from logweir.sources.workspace import new_scratch_path

_NESTED_COLUMNS = ("settings", "formats", "aliases")


def _serialize_nested_columns(values: DataFrame) -> DataFrame:
    return values.select(
        "value_id",
        *(to_compact_json(name).alias(f"{name}_json") for name in _NESTED_COLUMNS),
        "note",
    )


def rewrite_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a suffix to every string in ``settings`` and ``formats``. Nested columns are returned as JSON."""
    source_path = get_table_path(data_dir, "nested_values")
    output_path = new_scratch_path(spark, "rewritten")
    return _serialize_nested_columns(
        rewrites.rewrite_columns(
            spark, source_path, output_path, ["settings", "formats"]
        )
    )


def rewrite_string_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a suffix to every string in every column. Nested columns are returned as JSON."""
    values = read_table(spark, data_dir, "nested_values")
    return _serialize_nested_columns(suffix_columns(values, values.columns))


def rewrite_named_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all literals, appending a suffix to the strings in those assigned to one of the default names."""
    rewritten = rewrites.rewrite_literals(
        spark,
        get_table_path(data_dir, "named_literals"),
        new_scratch_path(spark, "literals"),
    )
    return rewritten.select("literal_id", "outcome", "value_json", "strings_changed")
