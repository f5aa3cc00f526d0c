"""Generate example values for JSON Schemas.

A schema is represented as an array of nodes in pre-order (see ``json_walk.Search``), with keyword values as JSON text.
Each node produces an opening and a closing token, and an example concatenates these tokens in document order.
This handles schemas of any depth within a single row, without recursion, iteration or a shuffle.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    forall,
    lit,
    map_from_arrays,
    repeat,
    replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from logweir.functions.columns import (
    ColumnOrName,
    as_column,
    parse_integer,
    seeded_random_int,
)
from logweir.functions.json_text import as_number, bind, parse_json_array, unquote

UNKNOWN_TYPE = "unknown_type"
BAD_BOUNDS = "bad_bounds"

# Default JSON example for each type, used when the schema provides nothing more specific.
TYPE_EXAMPLES = {
    "integer": "777",
    "string": '"I\'m string"',
    "number": "0.198",
    "boolean": "true",
    "array": '[1,2,3,"str",5]',
    "object": '{"root":{"child":10},"name":"I\'m name"}',
}

# JSON example for each supported string format.
FORMAT_EXAMPLES = {
    "date": '"2017-07-21"',
    "date-time": '"2017-07-21T17:32:28Z"',
    "byte": '"U3dhZ2dlciByb2Nrcw=="',
    "binary": '"\xde\xad\xbe\xef\xde\xad\xbe\xef"',
}

# Offset used to derive an integer's missing bound from the specified one.
IMPLIED_RANGE = 100

# Maps each node field used for example generation to its path in the schema.
EXAMPLE_KEYWORDS = {
    "type": "type",
    "format": "format",
    "first_enum": "enum/0",
    "minimum": "minimum",
    "maximum": "maximum",
}

# Additional constraint keywords checked by ``violated_keywords``.
LIMIT_KEYWORDS = {
    name: name
    for name in (
        "enum",
        "minLength",
        "maxLength",
        "exclusiveMinimum",
        "exclusiveMaximum",
    )
}

# Wide enough to hold the difference between any two 64-bit bounds.
_WIDE_INTEGER = "decimal(22,0)"

_INDENT = " " * 4


def _has_type(node: Column, type_name: str) -> Column:
    return node["type"] == f'"{type_name}"'


def is_typed(node: Column) -> Column:
    """Check whether the node has a type that is not null, false, zero or empty."""
    return ~coalesce(node["type"], lit("null")).isin(
        "null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"
    )


def has_unknown_type(node: Column) -> Column:
    """Check whether the node declares a type that is not exactly one of the six supported JSON Schema types."""
    return is_typed(node) & ~node["type"].isin([f'"{name}"' for name in TYPE_EXAMPLES])


def has_bad_bounds(node: Column) -> Column:
    """Check whether an integer node has a bound that is not a 64-bit integer, or a minimum above its maximum."""
    minimum, maximum = (parse_integer(node[name]) for name in ("minimum", "maximum"))
    is_unparseable = ((node["minimum"] != "null") & minimum.isNull()) | (
        (node["maximum"] != "null") & maximum.isNull()
    )
    return _has_type(node, "integer") & (is_unparseable | (minimum > maximum))


def schema_error(nodes: ColumnOrName) -> Column:
    """Return an error code if examples cannot be generated for these nodes, otherwise null."""
    return when(exists(nodes, has_unknown_type), UNKNOWN_TYPE).when(
        exists(nodes, has_bad_bounds), BAD_BOUNDS
    )


def _format_json(json_text: str, indented: bool) -> str:
    return json.dumps(json.loads(json_text), indent=_INDENT) if indented else json_text


def _lookup_example(
    examples: dict[str, str], json_key: Column, indented: bool
) -> Column:
    keys = [f'"{name}"' for name in examples]
    values = [_format_json(text, indented) for text in examples.values()]
    return try_element_at(map_from_arrays(lit(keys), lit(values)), json_key)


def _is_bounded_integer(node: Column) -> Column:
    return _has_type(node, "integer") & (
        (node["minimum"] != "null") | (node["maximum"] != "null")
    )


def _bounded_integer(node: Column, seed: int | None, document_id: Column) -> Column:
    minimum, maximum = (
        parse_integer(node[name]).cast(_WIDE_INTEGER) for name in ("minimum", "maximum")
    )
    lower_bound = coalesce(minimum, maximum - IMPLIED_RANGE)
    if seed is None:
        return lower_bound.cast("string")
    num_values = coalesce(maximum - minimum, lit(IMPLIED_RANGE)) + 1
    return (
        lower_bound + seeded_random_int(num_values, seed, document_id, node["pointer"])
    ).cast("string")


def _fixed_example(node: Column, indented: bool = False) -> Column:
    """Return the example for a typed leaf node whose value is not sampled, or null for an untyped node."""
    string_example = coalesce(
        node["first_enum"], _lookup_example(FORMAT_EXAMPLES, node["format"], indented)
    )
    return coalesce(
        when(_has_type(node, "string"), string_example),
        _lookup_example(TYPE_EXAMPLES, node["type"], indented),
    )


def _opening_token_index(node: Column, index: Column) -> Column:
    """Return the index of a node's opening token.

    Each earlier node contributes two tokens before it, except its ancestors, which are not closed yet.
    """
    return 2 * index - node["depth"]


def _indented_newline(node: Column) -> Column:
    return concat(lit("\n"), repeat(lit(_INDENT), node["depth"]))


def _build_tokens(
    nodes: Column, seed: int | None, document_id: Column, indented: bool = False
) -> Column:
    """Build two tokens per node, in document order. ``label`` holds the comma and key that precede ``text``."""
    # The parent array emits the brackets, so untyped items only supply the default array's elements.
    default_items = (
        _format_json(TYPE_EXAMPLES["array"], indented)[1:-1]
        .replace(_INDENT, "")
        .strip()
    )

    def build_token_pair(node: Column, index: Column) -> Column:
        is_parent = node["descendants"] > 0
        is_array = _has_type(node, "array")
        untyped_example = when(
            node["property"].isNull() & (node["depth"] > 0), default_items
        ).otherwise("null")
        opening = (
            when(is_parent, when(is_array, "[").otherwise("{"))
            .when(_is_bounded_integer(node), _bounded_integer(node, seed, document_id))
            .otherwise(coalesce(_fixed_example(node, indented), untyped_example))
        )
        closing = when(is_parent, when(is_array, "]").otherwise("}"))
        comma = when(node["child_index"] > 0, ",")
        key = concat(node["property"], lit(": " if indented else ":"))
        if indented:
            newline = _indented_newline(node)
            opening = replace(opening, lit("\n"), newline)
            closing = concat(newline, closing)
            key = concat_ws("", newline, key)
        label = concat_ws("", comma, key)
        position = _opening_token_index(node, index)
        return array(
            struct(
                position.alias("place"), label.alias("label"), opening.alias("text")
            ),
            struct(
                (position + 2 * node["descendants"] + 1).alias("place"),
                lit("").alias("label"),
                closing.alias("text"),
            ),
        )

    return sort_array(flatten(transform(nodes, build_token_pair)))


def _join_tokens(tokens: Column) -> Column:
    return array_join(
        transform(tokens, lambda token: concat_ws("", token["label"], token["text"])),
        "",
    )


def example_json(
    nodes: ColumnOrName, seed: int | None, document_id: ColumnOrName = "spec_id"
) -> Column:
    """Generate a compact JSON example for a schema that has no ``schema_error``.

    Bounded integers are sampled deterministically by ``seed``, document id and JSON pointer. Without a seed, the
    lower bound is used.
    """
    return _join_tokens(_build_tokens(as_column(nodes), seed, as_column(document_id)))


def node_examples(
    nodes: Column,
    seed: int | None,
    document_id: ColumnOrName = "spec_id",
    indented: bool = False,
) -> Column:
    """Return the typed nodes, each with its example in the ``json`` field. A parent's example includes its children's.

    With ``indented``, each example is formatted as a member of its node in a document indented by four spaces.
    """

    def add_examples(tokens: Column) -> Column:
        def add_example(node: Column, index: Column) -> Column:
            position = _opening_token_index(node, index)
            remaining_tokens = F.slice(
                tokens, position + 2, 2 * node["descendants"] + 1
            )
            example = concat(tokens[position]["text"], _join_tokens(remaining_tokens))
            if indented:
                indent = repeat(lit(_INDENT), size(split(node["pointer"], "/")))
                example = replace(
                    example, _indented_newline(node), concat(lit("\n"), indent)
                )
            return node.withField("json", example)

        return F.filter(transform(nodes, add_example), is_typed)

    return bind(
        _build_tokens(nodes, seed, as_column(document_id), indented), add_examples
    )


def violated_keywords(node: Column) -> Column:
    """Return the keywords that a node's example violates, since example generation ignores these constraints."""
    length = F.length(unquote(_fixed_example(node)))
    default_number = float(TYPE_EXAMPLES["number"])
    default_int = int(TYPE_EXAMPLES["integer"])
    is_string = _has_type(node, "string")
    is_number = _has_type(node, "number")
    is_unbounded_integer = _has_type(node, "integer") & ~coalesce(
        _is_bounded_integer(node), lit(False)
    )
    not_in_enum = forall(
        parse_json_array(node["enum"]),
        lambda item: ~as_number(to_json(item)).eqNullSafe(default_int),
    )
    checks = {
        "minLength": is_string & (as_number(node["minLength"]) > length),
        "maxLength": is_string & (as_number(node["maxLength"]) < length),
        "minimum": is_number & (as_number(node["minimum"]) > default_number),
        "maximum": is_number & (as_number(node["maximum"]) < default_number),
        "enum": is_unbounded_integer & (node["enum"] != "[]") & not_in_enum,
        "exclusiveMinimum": is_unbounded_integer
        & (as_number(node["exclusiveMinimum"]) >= default_int),
        "exclusiveMaximum": is_unbounded_integer
        & (as_number(node["exclusiveMaximum"]) <= default_int),
    }
    return array_compact(
        array(*(when(is_violated, keyword) for keyword, is_violated in checks.items()))
    )
