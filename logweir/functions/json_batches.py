"""Calling a small Python function on each JSON document of a column, without changing any value on the way."""

import json
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from decimal import Decimal
from json.encoder import encode_basestring
from json.scanner import py_make_scanner
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct, try_validate_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Brackets a number that Python would change or refuse, which travels as a string in order to keep its digits.
_RAW_NUMBER_MARKER = uuid4().hex
_MAX_INTEGER_LENGTH = 100

_COMPACT_ENCODER = json.JSONEncoder(
    ensure_ascii=False, separators=(",", ":"), check_circular=False
)
_INDENTED_ENCODER = json.JSONEncoder(indent=4, check_circular=False)

# Even a short document can have a large result, so results are sent back as soon as they add up to this size.
_SLICE_BYTES = 256 << 10


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _mark_raw_number(digits: str) -> str:
    return (
        f"{_RAW_NUMBER_MARKER}{digits}{_RAW_NUMBER_MARKER}"
        if digits.isascii()
        else _refuse(digits)
    )


def _exact_number(digits: str) -> float | str:
    with suppress(ArithmeticError):
        if digits.isascii() and Decimal(repr(number := float(digits))) == Decimal(
            digits
        ):
            return number
    return _mark_raw_number(digits)


def _exact_integer(digits: str) -> int | str:
    return (
        int(digits)
        if len(digits) <= _MAX_INTEGER_LENGTH and digits.isascii()
        else _mark_raw_number(digits)
    )


def _restore_raw_numbers(text: str) -> str:
    return text.replace(f'"{_RAW_NUMBER_MARKER}', "").replace(
        f'{_RAW_NUMBER_MARKER}"', ""
    )


def load(text: str) -> Any:
    """Parse strict JSON of any depth. Of repeated keys the last counts."""
    decoder = json.JSONDecoder(
        parse_constant=_refuse, parse_float=_exact_number, parse_int=_exact_integer
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        # The C parser is bound by the machine's stack, and the Python one only by this limit.
        usual_limit, decoder.scan_once = sys.getrecursionlimit(), py_make_scanner(
            decoder
        )
        sys.setrecursionlimit(usual_limit + 2 * len(text))
        try:
            return decoder.decode(text)
        finally:
            sys.setrecursionlimit(usual_limit)


def _encode_without_recursion(encoder: json.JSONEncoder, root: Any) -> str:
    def line(depth: int) -> str:
        return "\n" + " " * encoder.indent * depth if encoder.indent else ""

    pieces, pending = [], [(root, 0)]
    while pending:
        if isinstance(step := pending.pop(), str):
            pieces.append(step)
            continue
        value, depth = step
        if not value or not isinstance(value, dict | list):
            pieces.append(encoder.encode(value))
            continue
        is_object, steps = isinstance(value, dict), []
        for key, child in value.items() if is_object else enumerate(value):
            label = encoder.encode(key) + encoder.key_separator if is_object else ""
            steps += [
                ("," if steps else "[{"[is_object]) + line(depth + 1) + label,
                (child, depth + 1),
            ]
        pending += [line(depth) + "]}"[is_object], *reversed(steps)]
    return "".join(pieces)


def _encode(encoder: json.JSONEncoder, value: Any) -> str:
    try:
        return _restore_raw_numbers(encoder.encode(value))
    except RecursionError:
        return _restore_raw_numbers(_encode_without_recursion(encoder, value))


def compact(value: Any) -> str:
    """JSON without spaces, non-ASCII characters unescaped."""
    if type(value) is str and _RAW_NUMBER_MARKER not in value:
        return encode_basestring(value)
    return str(value) if type(value) is int else _encode(_COMPACT_ENCODER, value)


def to_indented_json(value: Any) -> str:
    """JSON indented by four spaces, non-ASCII characters escaped."""
    return str(value) if type(value) is int else _encode(_INDENTED_ENCODER, value)


def escape_surrogates(value: Any) -> Any:
    """JSON may hold half of a surrogate pair, which UTF-8 cannot; such a half is written as its escape."""
    if isinstance(value, list | tuple):
        return type(value)(map(escape_surrogates, value))
    return (
        value.encode(errors="backslashreplace").decode()
        if isinstance(value, str)
        else value
    )


def _chunk_results(results: Iterable) -> Iterator[list]:
    """All results in order, in lists that end on reaching ``_SLICE_BYTES``. Pickling is a quick way to weigh one."""
    held, size = [], 0
    for result in results:
        held.append(result)
        size += len(pickle.dumps(result))
        if size >= _SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def map_json_documents(
    function: Callable, result_type: str, text: Column | str, *arguments: Column
) -> Column:
    """Call ``function`` on each parsed text, in Arrow batches. Text that is not strict JSON gives null."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def on_row(source: str | None, *rest: Any) -> Any:
        try:
            document = load(source or "")
        except ValueError:
            return None
        return function(document, *rest)

    def to_arrow(results: list) -> pa.Array:
        try:
            return pa.array(results, arrow_type)
        except UnicodeEncodeError:
            return pa.array(escape_surrogates(results), arrow_type)

    def on_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results = (
                on_row(*(value.as_py() for value in row))
                for row in zip(*batch.flatten())
            )
            yield from map(to_arrow, _chunk_results(results))

    on_batches.__name__ = function.__name__
    inputs = (
        it.alias(f"c{place}")
        for place, it in enumerate([try_validate_utf8(text), *arguments])
    )
    return arrow_udf(on_batches, spark_type)(struct(*inputs))
