"""Token-based JSON validation and extraction of top-level string fields.

Spark's parser rejects valid JSON that is nested about 1,000 levels deep or has a very long number or key. These
expressions have no such limits but are slower, so they are used only as a fallback for input that Spark rejects.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Text shorter than this cannot reach any of the parser's limits.
MIN_BYTES_BEYOND_LIMITS = 1000

STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'

_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?|true|false|null"
_TOKEN = rf'"{STRING_CONTENT}"|{_SCALAR}|[^ \t\r\n]'

# Outline symbols: s is a string, v is any value, ( is an opening brace plus a key, and ; is a comma plus a key.
_OUTLINE_REPLACEMENTS = {"{s:": "(", ",s:": ";", "s": "v", "[]": "v", "{}": "v"}
_ITEM = r"[\[(]*+v[\]}]*+"


def _tokenize_sql(column: str) -> str:
    return f"regexp_extract_all(`{column}`, r'{_TOKEN}', 0)"


def is_json(column: str) -> Column:
    """Check whether the text is one strict JSON value by validating adjacent tokens and matching brackets with a stack."""
    token_type_sql = """CASE WHEN startswith(token, '"') AND token != '"' THEN 's'
                   WHEN length(token) > 1 OR token BETWEEN '0' AND '9' THEN 'v'
                   WHEN contains('{}[],:', token) THEN token ELSE '!' END"""
    outline_sql = (
        f"array_join(transform({_tokenize_sql(column)}, token -> {token_type_sql}), '')"
    )
    for old, new in _OUTLINE_REPLACEMENTS.items():
        outline_sql = f"replace({outline_sql}, '{old}', '{new}')"
    merge_sql = """CASE WHEN mark IN ('[', '(') THEN mark || stack
                   WHEN NOT startswith(stack, if(mark IN (']', ','), '[', '(')) THEN '!'
                   WHEN mark IN (']', '}') THEN substr(stack, 2) ELSE stack END"""
    return expr(
        f"""exists(array({outline_sql}), outline -> outline RLIKE r'\\A{_ITEM}(?:[,;]{_ITEM})*+\\z'
            AND aggregate(regexp_extract_all(outline, '[^v]', 0), '', (stack, mark) -> {merge_sql}) = '')"""
    )


def extract_string_field(column: str, field_name: str) -> Column:
    """Extract a top-level field from text that passes ``is_json``, returning null unless it is a string.

    For duplicate keys, the last value is used. ``field_name`` must be a plain name, as it is not escaped.
    """

    def unquote_sql(token: str) -> str:
        return f"""if(startswith({token}, '"'), cast(try_parse_json({token}) AS string), NULL)"""

    merge_sql = f"""struct(
        seen.depth + CASE WHEN token IN ('{{', '[') THEN 1 WHEN token IN ('}}', ']') THEN -1 ELSE 0 END AS depth,
        token AS previous,
        seen.depth = 1 AND token = ':' AND {unquote_sql("seen.previous")} = '{field_name}' AS is_next,
        if(seen.is_next, token, seen.found) AS found)"""
    initial_sql = "struct(0 AS depth, '' AS previous, false AS is_next, '' AS found)"
    return expr(
        f"aggregate({_tokenize_sql(column)}, {initial_sql}, (seen, token) -> {merge_sql}, seen -> {unquote_sql('seen.found')})"
    )
