"""Builders for small test inputs. All addresses, accounts and log lines are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir import schemas

START_TIME = datetime(2024, 2, 5, tzinfo=UTC)
SITE = "www.site.example"


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def request(seconds: float | None = 0, **changes) -> dict:
    """Build a parsed access log record timestamped ``seconds`` after ``START_TIME``."""
    defaults = {
        "remote_addr": "192.0.2.7",
        "remote_user": "",
        "time_local": None if seconds is None else at(seconds),
        "http_method": "GET",
        "request_url": "/",
        "http_protocol": "HTTP/1.1",
        "status": 200,
        "body_bytes_sent": 10,
        "http_referer": "-",
        "http_user_agent": "tester/1.0",
        "gzip_ratio": "-",
    }
    return defaults | changes


def logs(spark: SparkSession, requests: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, requests, schemas.ACCESS_LOGS)


def make_access_payload(seconds: float = 0, **changes) -> str:
    """Format ``request(seconds, **changes)`` as an access log line."""
    fields = request(seconds, **changes)
    user = f"{fields['remote_user']} " if fields["remote_user"] else ""
    return (
        '{remote_addr} - {user}- [{time_local:%d/%b/%Y:%H:%M:%S %z}] "{http_method} {request_url} {http_protocol}" '
        '{status} {body_bytes_sent} "{http_referer}" "{http_user_agent}" "{gzip_ratio}"'
    ).format(user=user, **fields)


def make_error_payload(
    seconds: float, message: str, url: str = "/", client: str = "192.0.2.7"
) -> str:
    return (
        f"{at(seconds):%Y/%m/%d %H:%M:%S} [error] 7#7: *1 {message}, "
        f'client: {client}, server: {SITE}, request: "GET {url} HTTP/1.1"'
    )


def envelope(text: str, **members) -> str:
    return json.dumps({**members, "textPayload": text})


def make_log_line_rows(
    file_path: str, lines: Iterable[str], delivery_seconds: float = 0
) -> list[tuple]:
    return [
        (file_path, line_no, at(delivery_seconds), text)
        for line_no, text in enumerate(lines, start=1)
    ]


def make_log_lines_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, schemas.LOG_LINES)


def make_api_document(*parameter_schemas: dict, **members) -> dict:
    """Build an API document with a single endpoint that has one query parameter per schema."""
    parameters = [
        {"name": f"p{index}", "in": "query", "schema": schema}
        for index, schema in enumerate(parameter_schemas)
    ]
    return {"paths": {"/things": {"get": {"parameters": parameters}}}, **members}


def make_spec_upload(
    spec_id: int,
    content: dict | str | None,
    service: str | None = "shop",
    seconds: float = 0,
) -> dict:
    spec_json = json.dumps(content) if isinstance(content, dict) else content
    return {
        "spec_id": spec_id,
        "service": service,
        "published_at": at(seconds),
        "spec_json": spec_json,
    }


def specs(spark: SparkSession, *contents: dict | str | None) -> DataFrame:
    return make_dataframe(
        spark,
        [make_spec_upload(index, content) for index, content in enumerate(contents)],
        schemas.API_SPECS,
    )


def write_files(root: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


# Files that Spark's built-in readers would skip (hidden paths) or alter (leading BOM).
HIDDEN_FILES = {
    **{
        f"stdout/{name}": envelope(make_access_payload(), insertId=name)
        for name in ("_b.json", ".c.json", "_d/e.json")
    },
    "stdout/marked.json": "\N{BOM}"
    + envelope(make_access_payload(), insertId="marked"),
}
