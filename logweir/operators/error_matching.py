"""Match failed requests to their error-log entries. Supports both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    sequence,
    unix_seconds,
)

from logweir.functions.requests import is_server_error
from logweir.functions.times import time_slot_index
from logweir.operators.log_parsing import (
    filter_valid_lines,
    parse_error_lines,
    parse_valid_requests,
)
from logweir.operators.rows import drop_nulls
from logweir.operators.sequences import with_time_blocks
from logweir.sources.log_files import ERROR_FOLDER, is_under

FAILURE_COLUMNS = ("file_path", "line_no", "remote_addr", "time_local", "status")

_JOIN_KEYS = ["remote_addr", "request_line", "block", "salt"]


def _parse_failed_requests(lines: DataFrame) -> DataFrame:
    """Return valid requests with a server error, prefiltering the raw text to avoid parsing most other lines.

    After the request's closing quote, a 5xx status starts with 5, a plus sign or a zero. Unicode escapes can
    hide that prefix, so escaped lines are parsed too.
    """
    text = col("line_text")
    may_have_failed = (
        text.contains('" 5')
        | text.contains('" +')
        | text.contains('" 0')
        | text.contains("\\u00")
    )
    failures = parse_valid_requests(
        lines.filter(may_have_failed), "file_path", "line_no"
    ).filter(is_server_error())
    request_line = concat_ws(" ", "http_method", "request_url", "http_protocol")
    return failures.select(*FAILURE_COLUMNS, request_line.alias("request_line"))


def match_failures_to_errors(
    lines: DataFrame, lead_seconds: int = 5, num_salts: int = 16
) -> DataFrame:
    """Return one row per failed request with null error columns, plus one row per matching error.

    An error matches if it has the same client and request and was logged at most ``lead_seconds`` earlier.
    The join key includes a short time block to limit fan-out for clients that fail all day. Hot keys cannot
    be measured on a stream, so all failures are salted into ``num_salts`` buckets and errors are replicated
    to each. Both union branches reuse the shuffled failures, so the access log is scanned and parsed once.
    """
    block_seconds = 2 * lead_seconds + 1
    failures = _parse_failed_requests(lines).withColumn(
        "block", time_slot_index("time_local", block_seconds)
    )
    failures = failures.withColumn(
        "salt", pmod(F.hash("file_path", "line_no"), lit(num_salts))
    )
    # These are never null, but the join would add null filters to its branch only, preventing exchange reuse.
    failures = drop_nulls(failures, "time_local", *_JOIN_KEYS).repartition(*_JOIN_KEYS)
    errors = filter_valid_lines(parse_error_lines(lines.filter(is_under(ERROR_FOLDER))))
    errors = (
        with_time_blocks(errors, "logged_at", block_seconds, lead_seconds)
        .withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
        .select(*_JOIN_KEYS, "logged_at", "file_path", "line_no", "message")
        .withColumnsRenamed({"file_path": "error_file", "line_no": "error_line"})
    )
    lead_time = unix_seconds("time_local") - unix_seconds("logged_at")
    matches = failures.join(errors, _JOIN_KEYS).filter(
        lead_time.between(0, lead_seconds)
    )
    pairs = matches.select(*FAILURE_COLUMNS, "error_file", "error_line", "message")
    # On a stream, the first branch of a union gets a separate scan plan unless its columns are re-aliased.
    return pairs.toDF(*pairs.columns).unionByName(
        failures.select(*FAILURE_COLUMNS), allowMissingColumns=True
    )
