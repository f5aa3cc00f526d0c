"""Load whole files from multiple buckets in one run, with all-or-nothing semantics per bucket."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when, zeroifnull

from logweir.functions.columns import total
from logweir.jobs.log_loads import load_name
from logweir.jobs.log_store import LogStore
from logweir.operators.log_parsing import (
    BAD_ENVELOPE,
    filter_valid_lines,
    parse_access_lines,
)
from logweir.operators.lookups import lookup_join
from logweir.sources.log_files import ACCESS_FOLDER, is_under, split_lines
from logweir.sources.workspace import materialize

BAD_ENCODING = "bad_encoding"


def _build_bucket_report(files: DataFrame, parsed: DataFrame) -> DataFrame:
    is_valid = col("reason").isNull()
    fatal_path = when(col("is_fatal"), col("file_path"))
    bucket_stats = parsed.groupBy("bucket_name").agg(
        count_distinct(fatal_path).alias("fatal_files"),
        F.min(fatal_path).alias("first_fatal_path"),
        count_if(is_valid).alias("loaded_rows"),
        count_if(~is_valid).alias("skipped_lines"),
        total(when(is_valid, col("body_bytes_sent"))).alias("bytes_sent"),
    )
    file_counts = files.groupBy("bucket_name").agg(
        count_if(is_under(ACCESS_FOLDER)).alias("files_read")
    )

    def zero_if_failed(col_name: str) -> Column:
        return when(col("fatal_files") == 0, col(col_name)).otherwise(0).alias(col_name)

    return file_counts.join(bucket_stats, "bucket_name", "left").select(
        "bucket_name",
        "files_read",
        zeroifnull("fatal_files").alias("fatal_files"),
        "first_fatal_path",
        col("first_fatal_path").isNull().alias("succeeded"),
        *map(zero_if_failed, ["loaded_rows", "skipped_lines", "bytes_sent"]),
    )


def load_buckets(
    files: DataFrame, store: LogStore, load_id: str | None = None
) -> DataFrame:
    """Load whole ``files`` from multiple buckets, all or nothing per bucket, and return one report row per bucket.

    Invalid UTF-8 or a bad envelope is a fatal file error that fails the bucket; other invalid lines are skipped.
    Both kinds are written to ``bucket_rejects``. Retrying with the same ``load_id`` does not duplicate rows.
    """
    store.logs.create_if_absent()
    lines = split_lines(files.filter(is_under(ACCESS_FOLDER)))
    lines = lines.withColumns(
        {
            "is_utf8": col("line_text").isNotNull(),
            "line_text": col("line_bytes").cast("string"),
        }
    )
    validation_cols = {
        "is_fatal": col("reason").eqNullSafe(BAD_ENVELOPE),
        "reason": when(col("is_utf8"), col("reason")).otherwise(BAD_ENCODING),
    }
    # Every file in a bucket must be validated before any of the bucket's lines are staged for the log table.
    parsed = materialize(
        parse_access_lines(lines.drop("line_bytes")).withColumns(validation_cols)
    )
    report = materialize(_build_bucket_report(files, parsed))
    batch_id = load_name(load_id)
    if store.logs.staged(batch_id) is None:
        store.bucket_rejects.stage(
            parsed.filter(col("reason").isNotNull()), batch_id, anew=True
        )
        rows_to_load = lookup_join(
            filter_valid_lines(parsed),
            report.filter("NOT succeeded"),
            ["bucket_name"],
            "anti",
        )
        store.placed_logs.stage(rows_to_load, batch_id)
    store.bucket_rejects.publish(batch_id)
    store.placed_logs.publish(batch_id)
    return report
