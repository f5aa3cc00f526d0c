"""Jobs that copy a table, appending a suffix to the strings in selected nested values."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.rewriting import (
    DEFAULT_SUFFIX,
    DEFAULT_TARGETS,
    suffix_columns,
    suffix_literals,
)
from logweir.sources.datasets import read_parquet
from logweir.sources.tables import write_new_table


def rewrite_columns(
    spark: SparkSession,
    source: str,
    output: str,
    names: Iterable[str],
    suffix: str = DEFAULT_SUFFIX,
) -> DataFrame:
    """Copy a table, appending ``suffix`` to strings in the named columns and keeping the schema. Return the copy."""
    return write_new_table(
        suffix_columns(read_parquet(spark, source), names, suffix), output
    )


def rewrite_literals(
    spark: SparkSession,
    source: str,
    output: str,
    names: Iterable[str] = DEFAULT_TARGETS,
    suffix: str = DEFAULT_SUFFIX,
) -> DataFrame:
    """Copy a table, appending ``suffix`` to strings in the JSON literals assigned to ``names``. Return the copy."""
    return write_new_table(
        suffix_literals(read_parquet(spark, source, spread=True), names, suffix), output
    )
