"""Parse JSON-wrapped nginx log lines into typed rows, in one pass and without a shuffle.

Each parser keeps every input row and adds the typed columns and ``reason``, which is null for a valid line.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    instr,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    try_to_timestamp,
    when,
)

from logweir.functions.columns import parse_integer
from logweir.functions.json_text import extract_string_fields
from logweir.functions.times import parse_log_time
from logweir.operators.rows import with_evaluated
from logweir.schemas import ACCESS_LOGS
from logweir.sources.log_files import ACCESS_FOLDER, is_under

EMPTY = "empty"
BAD_ENVELOPE = "bad_envelope"
NO_MATCH = "no_match"
BAD_INTEGER = "bad_integer"
BAD_TIMESTAMP = "bad_timestamp"


@dataclass(frozen=True)
class Grammar:
    """An access-log format.

    The eleven capture groups of ``pattern`` map to the table's columns, in order. The last group includes its
    opening quote to distinguish an empty field from a missing one.
    """

    pattern: str
    allows_dash_for_bytes: bool = False


# ADDR - [USER ]- [TIME] "METHOD URL PROTOCOL" STATUS BYTES "REFERER" "AGENT" "RATIO"
STRICT = Grammar(
    r'(\S*) - (\S*)\s?- \[([^\]]*)\] "(\S*) (\S*) (\S*)" (\S*) (\S*) "([^"]*)" "([^"]*)" ("[^"]*)"\n?'
)

# Also accepts a user with no trailing dash, a missing ratio, a trailing CRLF and a dash for the byte count.
LENIENT = Grammar(
    r"(\S*) - (\S*(?=\s?- \[)|\S+)(?:\s?-)? "
    r'\[([^\]]*)\] "(\S*) (\S*) (\S*)" (\S*) (\S*) "([^"]*)" "([^"]*)"(?: ("[^"]*)")?(?:\r?\n)?',
    allows_dash_for_bytes=True,
)

GRAMMARS = {"strict": STRICT, "lenient": LENIENT}

# TIME [LEVEL] PID#TID: REST, where REST may be *CONNECTION MESSAGE, client: ADDR, server: HOST, request: "..."
_ERROR_LINE_PATTERN = (
    r"(?d)\A((?!0000)\d{4}/\d\d/\d\d \d\d:\d\d:\d\d) \[([a-z]+)\] \d+#\d+: (.*)\z"
)
_ERROR_REQUEST_PATTERN = (
    r'(?d)\A\*\d+ (.*?), client: ([^,]*), server: [^,]*, request: "(.*)"\z'
)
_ERROR_TIME_FORMAT = "yyyy/MM/dd HH:mm:ssX"


def extract_payload(lines: DataFrame, with_insert_id: bool = False) -> DataFrame:
    """Add ``payload``: the ``textPayload`` string from the JSON envelope in ``line_text``, or null if unavailable."""
    fields = {"payload": "textPayload"} | (
        {"insert_id": "insertId"} if with_insert_id else {}
    )
    envelope = when(
        is_valid_utf8("line_text"), extract_string_fields("line_text", *fields.values())
    )
    parsed = with_evaluated(lines, "_envelope", envelope)
    return parsed.withColumns(
        {name: col("_envelope")[key] for name, key in fields.items()}
    ).drop("_envelope")


def parse_payloads(df: DataFrame, grammar: Grammar = STRICT) -> DataFrame:
    """Parse the access-log line in ``payload`` into the eleven typed columns and ``reason``.

    Text fields are preserved as logged. ``reason`` is the first failed check: envelope, pattern, integers, timestamp.
    """
    # Running the regex once is five times faster than once per group. The groups are joined with delimiters
    # they cannot contain: a space for the first seven, a bracket for the timestamp and a quote for the rest.
    joined = regexp_replace(
        "payload", rf"(?U)\A{grammar.pattern}\z", '$1 $2 $4 $5 $6 $7 $8 $3]$9"$10$11'
    )
    df = with_evaluated(df, "_joined", joined)
    is_match = col("_joined") != col("payload")
    df = with_evaluated(df, "_words", when(is_match, split("_joined", " ", 8)))
    address, user, method, url, protocol, status, size, rest = (
        get("_words", index) for index in range(8)
    )
    converted = struct(
        parse_log_time(substring_index(rest, "]", 1)).alias("time"),
        parse_integer(status).alias("status"),
        parse_integer(size).alias("size"),
    )
    df = with_evaluated(df, "_converted", converted)
    quoted_fields = split(substr(rest, instr(rest, "]") + 1), '"')
    size_is_valid = col("_converted.size").isNotNull() | (
        (size == "-") & grammar.allows_dash_for_bytes
    )
    reason = (
        when(col("payload").isNull(), BAD_ENVELOPE)
        .when(col("_words").isNull(), NO_MATCH)
        .when(col("_converted.status").isNull() | ~size_is_valid, BAD_INTEGER)
        .when(col("_converted.time").isNull(), BAD_TIMESTAMP)
    )
    columns = {
        "remote_addr": address,
        "remote_user": user,
        "time_local": col("_converted.time"),
        "http_method": method,
        "request_url": url,
        "http_protocol": protocol,
        "status": col("_converted.status"),
        "body_bytes_sent": col("_converted.size"),
        "http_referer": get(quoted_fields, 0),
        "http_user_agent": get(quoted_fields, 1),
        "gzip_ratio": get(quoted_fields, 2),
        "reason": reason,
    }
    return df.withColumns(columns).drop("_joined", "_words", "_converted")


def _mark_empty(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "reason", when(col("line_text") == "", EMPTY).otherwise(col("reason"))
    )


def _keep_raw_text(parsed: DataFrame) -> DataFrame:
    """Replace ``line_text`` and ``payload`` with ``raw_text``, which is populated only for rejected lines."""
    reason = col("reason")
    raw_text = when(reason == BAD_ENVELOPE, make_valid_utf8("line_text")).when(
        reason.isNotNull(), col("payload")
    )
    return parsed.withColumn("raw_text", raw_text).drop("line_text", "payload")


def parse_access_lines(lines: DataFrame, grammar: Grammar = STRICT) -> DataFrame:
    """Unwrap and parse ``line_text`` as an access-log entry."""
    return _keep_raw_text(_mark_empty(parse_payloads(extract_payload(lines), grammar)))


def parse_error_lines(lines: DataFrame) -> DataFrame:
    """Unwrap and parse ``line_text`` as an error-log entry. Client and request are null when absent."""
    time, level, rest = (
        regexp_extract("payload", _ERROR_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    entry = struct(
        try_to_timestamp(concat(time, lit("Z")), lit(_ERROR_TIME_FORMAT)).alias("time"),
        level.alias("level"),
        rest.alias("rest"),
    )
    entries = with_evaluated(
        extract_payload(lines),
        "_entry",
        when(col("payload").rlike(_ERROR_LINE_PATTERN), entry),
    )
    has_request = col("_entry.rest").rlike(_ERROR_REQUEST_PATTERN)
    message, client, request = (
        when(has_request, regexp_extract("_entry.rest", _ERROR_REQUEST_PATTERN, group))
        for group in (1, 2, 3)
    )
    columns = {
        "logged_at": col("_entry.time"),
        "log_level": col("_entry.level"),
        "message": coalesce(message, "_entry.rest"),
        "remote_addr": client,
        "request_line": request,
        "reason": when(col("payload").isNull(), BAD_ENVELOPE)
        .when(col("_entry").isNull(), NO_MATCH)
        .when(col("_entry.time").isNull(), BAD_TIMESTAMP),
    }
    return _keep_raw_text(_mark_empty(entries.withColumns(columns).drop("_entry")))


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed.filter(col("reason").isNull())


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return non-empty invalid lines with their file path, line number, rejection reason and raw text."""
    return parsed.filter(col("reason") != EMPTY).select(
        "file_path", "line_no", "reason", "raw_text"
    )


def parse_valid_requests(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse a bucket's access-log lines and return the valid rows, with ``extra_columns`` before the typed columns."""
    parsed = parse_access_lines(lines.filter(is_under(ACCESS_FOLDER)))
    return filter_valid_lines(parsed).select(*extra_columns, *ACCESS_LOGS.names)


def reparse_rejects(rejects: DataFrame, grammar: Grammar = LENIENT) -> DataFrame:
    """Reparse rejected lines with a more lenient grammar and return the valid ones with typed columns added."""
    candidates = rejects.filter(col("reason").isin(NO_MATCH, BAD_INTEGER))
    parsed = parse_payloads(
        candidates.withColumnRenamed("raw_text", "payload"), grammar
    )
    return filter_valid_lines(parsed).drop("reason", "payload")
