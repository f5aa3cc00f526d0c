"""JSON text handled by built-in functions: strict parsing, quoting and rewriting."""

from collections.abc import Callable
from json import dumps

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    length,
    lit,
    octet_length,
    overlay,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from logweir.functions import json_tokens
from logweir.functions.columns import ColumnOrName, as_column
from logweir.functions.json_tokens import MIN_BYTES_BEYOND_LIMITS, STRING_CONTENT

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_SPACE = r"[ \t\r\n]"
_STRING = f'"{STRING_CONTENT}"'
_KEY = f"{_STRING}{_SPACE}*+:"
_LOOKS_LIKE_OTHER_JSON = r"\A(?:[{\[\"]|(?:true|false|[-+.\deE]++)\z)"

# The escape of half a surrogate pair without its other half, which UTF-8 cannot hold.
_UNPAIRED_SURROGATE = r"(?i)\\ud[89ab]..(?!\\ud[c-f])|(?<!\\ud[89ab]..)\\ud[c-f]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return transform(array(value), use)[0]


def _parse_single_value(text: ColumnOrName, value_type: str) -> Column:
    """A list of the one value that the text holds; null unless the whole text is strict JSON.

    ``from_json`` ignores whatever follows the first value and keeps what it can of a damaged one. So the
    text is parsed inside a wrapper whose last member, a hash of the text, is reached only if all is well.
    """
    text = as_column(text)
    seal = xxhash64(text)
    wrapped = concat(
        lit('{"items":['), text, lit('],"seal":'), seal.cast("string"), lit("}")
    )
    parsed = from_json(
        wrapped,
        f"items array<{value_type}>, seal bigint, damage string",
        _STRICT_JSON_OPTIONS,
    )
    return bind(
        parsed,
        lambda it: when(
            it["damage"].isNull() & (it["seal"] == seal) & (size(it["items"]) == 1),
            it["items"],
        ),
    )


def _is_json_beyond_limits(text: str) -> Column:
    return when(
        octet_length(text) >= MIN_BYTES_BEYOND_LIMITS, json_tokens.is_json(text)
    ).otherwise(False)


def is_json(text: str) -> Column:
    """Whether the named column is exactly one strict JSON value, of any depth or size; false for null."""
    return _parse_single_value(text, "string").isNotNull() | _is_json_beyond_limits(
        text
    )


def extract_string_fields(text: str, *names: str) -> Column:
    """A struct of the named top-level members of a strict JSON object.

    A field is null unless the text is such an object and the member (the last, if repeated) is a string.
    """

    def fields(kind: str) -> str:
        return "struct<" + ", ".join(f"`{name}`: {kind}" for name in names) + ">"

    def if_string(member: Column, name: str) -> Column:
        # Any other value is read as its JSON text. Only the rare member that looks like such text is parsed again.
        is_plainly_text = member.isNull() | ~member.rlike(_LOOKS_LIKE_OTHER_JSON)
        is_confirmed = (
            variant_string(from_json(text, fields("variant"))[name]) == member
        )
        return when(is_plainly_text | is_confirmed, member).alias(name)

    found = _parse_single_value(text, fields("string"))
    parsed = transform(
        found, lambda it: struct(*(if_string(it[name], name) for name in names))
    )[0]
    from_tokens = struct(
        *(json_tokens.extract_string_field(text, name).alias(name) for name in names)
    )
    return coalesce(parsed, when(_is_json_beyond_limits(text), from_tokens))


def variant_string(value: Column) -> Column:
    """The text of a variant that is a string; null for any other variant."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_json_array(json: ColumnOrName) -> Column:
    """The elements of a JSON list as variants; null for any other JSON."""
    return try_variant_get(try_parse_json(json), "$", "array<variant>")


def quote(text: ColumnOrName) -> Column:
    """Text as a JSON string, non-ASCII characters unescaped."""
    return btrim(to_json(array(text)), lit("[]"))


def unquote(json: ColumnOrName) -> Column:
    """The text of a JSON string; null for any other JSON value."""
    json = as_column(json)
    plain = when(~json.contains("\\"), btrim(json, lit('"')))
    return when(
        json.startswith('"'), plain.otherwise(try_parse_json(json).cast("string"))
    )


def as_number(json: ColumnOrName, number_type: str = "double") -> Column:
    """The value of a JSON number; null for any other JSON value, quoted numbers included."""
    return as_column(json).try_cast(number_type)


def tokenize_json(json: ColumnOrName) -> Column:
    """Valid JSON cut into keys (with their colon), string values and runs of everything else but space."""
    return regexp_extract_all(json, lit(rf'{_KEY}|{_STRING}|[^" \t\r\n]++'), 0)


def is_string_value(token: Column) -> Column:
    """Whether one of the ``tokens`` is a string value."""
    return token.endswith('"')


def suffix_strings(pieces: ColumnOrName, suffix: str) -> Column:
    """Compact JSON from ``tokens``, non-ASCII characters unescaped, with ``suffix`` on each string value.

    Working on tokens needs no recursion, and keeps key order and every digit of every number.
    """

    def unescaped(string: Column) -> Column:
        has_needless_escapes = string.contains("\\") & ~string.rlike(
            _UNPAIRED_SURROGATE
        )
        return when(has_needless_escapes, quote(unquote(string))).otherwise(string)

    def rewritten(token: Column) -> Column:
        suffixed = bind(
            unescaped(token), lambda it: overlay(it, lit(ending), length(it), 1)
        )
        key = concat(unescaped(rtrim(token, lit(" \t\r\n:"))), lit(":"))
        return (
            when(is_string_value(token), suffixed)
            .when(token.startswith('"'), key)
            .otherwise(token)
        )

    ending = dumps(suffix, ensure_ascii=False).removeprefix('"')
    return array_join(transform(pieces, rewritten), "")


def json_skeleton(text: ColumnOrName) -> Column:
    """The text with its string values emptied and its numbers shortened.

    Keys, types and syntax errors all survive, so a large set of documents has few distinct skeletons.
    """
    no_strings = regexp_replace(
        text, rf'\G((?:[^"]++|(?<!:){_KEY})*+){_STRING}', '$1""'
    )
    return regexp_replace(
        no_strings, rf'\G((?:[^"1-9]++|{_STRING})*+)[1-9]\d*+', r"$1\1"
    )
