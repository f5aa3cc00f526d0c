"""Column expressions that derive request outcomes and client attributes from access log fields."""

import hmac
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    replace,
    substring_index,
    when,
)

from logweir.functions.columns import ColumnOrName, as_column, extract_or_null

# User agent keywords that identify bots.
BOT_KEYWORDS = ("bot", "crawler", "spider")

# Signatures of path traversal, script injection and SQL injection in an undecoded URL.
INJECTION_SIGNATURES = ("../", "..%2f", "<script", "'%20or", "%27--")

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def is_success(status: ColumnOrName = "status") -> Column:
    """Check whether the HTTP status is 2xx."""
    return as_column(status).between(200, 299)


def is_client_error(status: ColumnOrName = "status") -> Column:
    """Check whether the HTTP status is 4xx."""
    return as_column(status).between(400, 499)


def is_auth_error(status: ColumnOrName = "status") -> Column:
    """Check whether the HTTP status is 401 or 403."""
    return as_column(status).isin(401, 403)


def is_server_error(status: ColumnOrName = "status") -> Column:
    """Check whether the HTTP status is 5xx."""
    return as_column(status).between(500, 599)


def is_present(field: ColumnOrName) -> Column:
    """Check whether a log field has a value other than null, an empty string or a dash."""
    return coalesce(~as_column(field).isin("", "-"), lit(False))


def ipv4_network(address: ColumnOrName) -> Column:
    """Zero the last octet of an IPv4 address, returning null for any other text."""
    address = as_column(address)
    return when(
        address.rlike(_IPV4), concat(substring_index(address, ".", 3), lit(".0"))
    )


def _contains_any(text: ColumnOrName, substrings: tuple[str, ...]) -> Column:
    """Check whether the text contains any of the substrings, ignoring ASCII case. Return false for null."""
    return coalesce(
        as_column(text).rlike("(?i)" + "|".join(map(re.escape, substrings))), lit(False)
    )


def is_bot_agent(user_agent: ColumnOrName) -> Column:
    """Check whether a user agent contains any of the ``BOT_KEYWORDS``."""
    return _contains_any(user_agent, BOT_KEYWORDS)


def is_injection_attempt(url: ColumnOrName) -> Column:
    """Check whether a URL contains any of the ``INJECTION_SIGNATURES``."""
    return _contains_any(url, INJECTION_SIGNATURES)


def _trim_agent(user_agent: ColumnOrName) -> Column:
    return btrim(user_agent, lit(" '"))


def agent_product(user_agent: ColumnOrName) -> Column:
    """Extract the leading product name of a user agent in lowercase, or null if it is missing."""
    return nullif(
        lower(extract_or_null(_trim_agent(user_agent), r"\A([^/ ]*)")), lit("-")
    )


def agent_major_version(user_agent: ColumnOrName) -> Column:
    """Extract the major version (the digits after ``product/``) as a string, or null if it is missing."""
    return extract_or_null(_trim_agent(user_agent), r"\A(?!-/)[^/ ]++/(\d+)")


def escape_apostrophes(text: ColumnOrName) -> Column:
    """Escape each apostrophe with a single backslash."""
    return replace(text, lit("'"), lit("\\'"))


def hmac_sha256(text: ColumnOrName, secret: bytes) -> Column:
    """Compute the hex HMAC-SHA-256 (RFC 2104) of the text, which is deterministic but opaque without the secret.

    Built-in functions would need the key as a literal, which would leak into logs through query plans. The key is
    captured in the UDF's closure instead. Each digest is computed once per distinct value in a batch.
    """

    @arrow_udf("string")
    def token(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        digests = [
            hmac.digest(secret, value, "sha256").hex()
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(digests, pa.string()).take(encoded.indices)

    return token(as_column(text).cast("binary"))
