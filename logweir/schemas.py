"""Schemas for tables shared by multiple jobs. All columns are nullable."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


EVENTS = build_schema(random_character=STRING, random_digit=LONG)

SNAPSHOTS = build_schema(
    snapshot_at=TIMESTAMP,
    event_character=STRING,
    sum_digits=LONG,
    count_all=LONG,
    max_digit=LONG,
)

LINE_LOCATION = build_schema(file_path=STRING, line_no=LONG)

LOG_LINES = build_schema(LINE_LOCATION, delivered_at=TIMESTAMP, line_text=STRING)

LOG_FILES = build_schema(
    bucket_name=STRING, file_path=STRING, delivered_at=TIMESTAMP, file_bytes=BINARY
)

ACCESS_LOGS = build_schema(
    remote_addr=STRING,
    remote_user=STRING,
    time_local=TIMESTAMP,
    http_method=STRING,
    request_url=STRING,
    http_protocol=STRING,
    status=LONG,
    body_bytes_sent=LONG,
    http_referer=STRING,
    http_user_agent=STRING,
    gzip_ratio=STRING,
)

LOGS_WITH_LOCATION = build_schema(
    build_schema(bucket_name=STRING), LINE_LOCATION, ACCESS_LOGS
)

ERROR_LOGS = build_schema(
    LINE_LOCATION,
    logged_at=TIMESTAMP,
    log_level=STRING,
    message=STRING,
    remote_addr=STRING,
    request_line=STRING,
)

REJECTS = build_schema(LINE_LOCATION, reason=STRING, raw_text=STRING)

BOT_LABELS = build_schema(remote_addr=STRING, is_bot=BOOLEAN)

API_SPECS = build_schema(
    spec_id=LONG, service=STRING, published_at=TIMESTAMP, spec_json=STRING
)
