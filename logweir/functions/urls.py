"""Column functions for parsing logged URLs. These are often malformed, so no function requires a valid URL."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

from logweir.functions.columns import ColumnOrName, as_column, extract_or_null

STATIC_PREFIX = "/static/"
API_PREFIX = "/api/"

_MALFORMED_ESCAPE = r"%(?!\p{XDigit}{2})"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def url_path(url: ColumnOrName) -> Column:
    """Return the part of the URL before the first question mark."""
    return substring_index(url, "?", 1)


def file_extension(url: ColumnOrName) -> Column:
    """Return the path's ASCII alphanumeric file extension in lowercase, or an empty string if it has none."""
    return lower(regexp_extract(url_path(url), r"\.([A-Za-z0-9]++)\z", 1))


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of an HTTP or HTTPS URL, or null for any other URL."""
    return lower(extract_or_null(url, r"(?i)\Ahttps?://([^/:?#]*)"))


def site_path(url: ColumnOrName, host: str) -> Column:
    """Return the path of an HTTPS URL on ``host``, or null for any other URL."""
    url, origin = as_column(url), f"https://{host}"
    return when(
        url.startswith(f"{origin}/"), url_path(substr(url, lit(len(origin) + 1)))
    )


def decode_component(text: Column) -> Column:
    """Decode one level of form encoding. Text with a malformed escape or invalid UTF-8 is returned unchanged."""
    # The decoder replaces invalid bytes with U+FFFD, so mask any U+FFFD already in the input first.
    masked = regexp_replace(text, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_undecodable = text.rlike(_MALFORMED_ESCAPE) | try_url_decode(masked).contains(
        _REPLACEMENT_CHARACTER
    )
    return (
        when(~text.contains("%"), replace(text, lit("+"), lit(" ")))
        .when(is_undecodable, text)
        .otherwise(try_url_decode(text))
    )


def encode_component(text: ColumnOrName) -> Column:
    """Percent-encode text for use in a path segment or a query string."""
    return replace(url_encode(text), lit("+"), lit("%20"))


def query_pieces(url: ColumnOrName) -> Column:
    """Split a URL's query string on ``&`` and return the non-empty parameters without decoding them."""
    return array_remove(split(get(split(url, r"\?", 2), 1), "&"), "")


def query_parameter(raw_param: ColumnOrName) -> Column:
    """Parse a query parameter into a struct of decoded ``name`` and ``value``. Without ``=``, the value is empty."""
    parts = split(raw_param, "=", 2)
    return struct(
        decode_component(parts[0]).alias("name"),
        decode_component(coalesce(get(parts, 1), lit(""))).alias("value"),
    )
