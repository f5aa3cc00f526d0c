"""Append a suffix to every string in nested values selected by name."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    exists,
    lit,
    when,
    zeroifnull,
)

from logweir.functions import json_text
from logweir.functions.nested import map_strings
from logweir.operators.rows import with_evaluated

DEFAULT_SUFFIX = " v2"

# Target names whose literals are rewritten by default.
DEFAULT_TARGETS = ("DEFAULT_EXAMPLES", "STRING_EXAMPLES_WITH_FORMAT")


def suffix_columns(
    df: DataFrame, columns: Iterable[str], suffix: str = DEFAULT_SUFFIX
) -> DataFrame:
    """Append ``suffix`` to the strings at any depth in the given typed columns, preserving the schema."""
    columns = set(columns)
    if missing := columns.difference(df.columns):
        raise ValueError(f"no such columns: {sorted(missing)}")

    def append_suffix(name: str) -> Column:
        column = col("`" + name.replace("`", "``") + "`")
        return map_strings(
            column, df.schema[name].dataType, lambda text: concat(text, lit(suffix))
        )

    return df.withColumns({name: append_suffix(name) for name in columns})


def suffix_literals(
    literals: DataFrame,
    target_names: Iterable[str] = DEFAULT_TARGETS,
    suffix: str = DEFAULT_SUFFIX,
) -> DataFrame:
    """Append ``suffix`` to the strings in ``value_json`` for rows whose ``targets`` include any of ``target_names``.

    Adds ``strings_changed`` and ``outcome``, which is "rewritten" or, for unchanged values, "skipped" or "bad_json".
    """
    is_target = exists("targets", lambda target: target.isin(*target_names))
    outcome = when(
        is_target,
        when(json_text.is_json("value_json"), "rewritten").otherwise("bad_json"),
    )
    validated = with_evaluated(literals, "outcome", outcome.otherwise("skipped"))
    tokens = when(col("outcome") == "rewritten", json_text.tokenize_json("value_json"))
    rewritten = json_text.suffix_strings("_tokens", suffix)
    changed_count = array_size(F.filter("_tokens", json_text.is_string_value))
    columns = {
        "value_json": coalesce(rewritten, "value_json"),
        "strings_changed": zeroifnull(changed_count).cast("bigint"),
    }
    return (
        with_evaluated(validated, "_tokens", tokens)
        .withColumns(columns)
        .drop("_tokens")
    )
