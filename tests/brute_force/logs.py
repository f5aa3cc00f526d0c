"""Line-by-line reference implementation of log parsing."""

import re
from datetime import datetime, timedelta
from urllib.parse import unquote_plus

from tests.brute_force.json_values import parse_json, get_string

LINE_PATTERN = re.compile(
    r'(\S*) - (\S*)\s?- \[([^\]]*)\] "(\S*) (\S*) (\S*)" (\S*) (\S*) "([^"]*)" "([^"]*)" "([^"]*)"\n?'
)


def parse_envelope(line_text):
    return get_string(parse_json(line_text), "textPayload")


def parse_integer(text):
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_timestamp(text):
    try:
        timestamp = datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    return timestamp if abs(timestamp.utcoffset()) <= timedelta(hours=18) else None


def parse_request(payload):
    """Return the eleven fields of an access log payload, or the rejection reason if it is invalid."""
    if payload is None:
        return "bad_envelope"
    if not (match := LINE_PATTERN.fullmatch(payload)):
        return "no_match"
    fields = list(match.groups())
    fields[2], fields[6], fields[7] = (
        parse_timestamp(fields[2]),
        parse_integer(fields[6]),
        parse_integer(fields[7]),
    )
    if None in fields[6:8]:
        return "bad_integer"
    return tuple(fields) if fields[2] else "bad_timestamp"


def split_file_lines(file_bytes):
    """Yield the line number, byte length and text (None for invalid UTF-8) of each non-empty line."""
    for line_no, line_bytes in enumerate(file_bytes.split(b"\n"), start=1):
        if line_bytes:
            try:
                yield line_no, len(line_bytes), line_bytes.decode()
            except UnicodeDecodeError:
                yield line_no, len(line_bytes), None


def decode_url_component(text):
    if re.search("%(?![0-9a-fA-F]{2})", text):
        return text
    try:
        return unquote_plus(text, errors="strict")
    except UnicodeDecodeError:
        return text


def parse_query_params(url):
    pairs = filter(None, (url or "").partition("?")[2].split("&"))
    return [
        (decode_url_component(name), decode_url_component(value))
        for name, _, value in (pair.partition("=") for pair in pairs)
    ]


def extract_url_path(url):
    return None if url is None else url.partition("?")[0]
