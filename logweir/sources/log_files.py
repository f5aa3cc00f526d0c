"""Readers for log buckets: directories with access logs under ``stdout/`` and error logs under ``stderr/``.

Returned paths are relative to the bucket, e.g. ``stdout/2024/02/27/0600_S0.json``. All files are read as stored,
regardless of name. A missing log directory is treated as empty; a missing bucket raises an error.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    lit,
    posexplode,
    split,
    try_validate_utf8,
)

from logweir.sources import raw_files
from logweir.sources.raw_files import BLOCK_BYTES, Folder

ACCESS_FOLDER = "stdout"
ERROR_FOLDER = "stderr"


def is_under(folder: str) -> Column:
    """Check whether ``file_path`` is at any depth under the top-level ``folder`` (case-sensitive)."""
    return col("file_path").startswith(f"{folder}/")


def read_log_files(
    spark: SparkSession, bucket: str, folder: str = ACCESS_FOLDER
) -> DataFrame:
    """Read one row per file: ``bucket_name``, ``file_path``, ``delivered_at``, ``byte_count`` and ``file_bytes``."""
    root = Folder.at(spark, bucket)
    files_df = raw_files.read_whole(root, raw_files.list_files(spark, root, folder))
    return files_df.select(lit(bucket).alias("bucket_name"), "*")


def read_file_lines(
    bucket: str, files_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the lines of the bucket files listed in ``files_df``. ``line_text`` preserves invalid UTF-8 bytes."""
    lines_df = raw_files.read_lines(
        Folder.at(files_df.sparkSession, bucket), files_df, block_bytes
    )
    new_cols = {
        "bucket_name": lit(bucket),
        "line_text": col("line_bytes").cast("string"),
    }
    return lines_df.withColumns(new_cols).drop("line_bytes")


def read_log_folder(
    spark: SparkSession,
    bucket: str,
    folder: str = ACCESS_FOLDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Recursively read the files under a bucket's ``folder`` as numbered lines, splitting on LF only."""
    return read_file_lines(
        bucket,
        raw_files.list_files(spark, Folder.at(spark, bucket), folder),
        block_bytes,
    )


def _list_bucket_access_files(spark: SparkSession, buckets_dir: str) -> DataFrame:
    files_df = raw_files.list_files(spark, Folder.at(spark, buckets_dir))
    return files_df.filter(col("file_path").rlike(rf"\A[^/]+/{ACCESS_FOLDER}/"))


def _split_bucket_path(df: DataFrame) -> DataFrame:
    path_parts = split("file_path", "/", 2)
    return df.withColumns({"bucket_name": path_parts[0], "file_path": path_parts[1]})


def list_bucket_folders(spark: SparkSession, buckets_dir: str) -> DataFrame:
    """List the access log files of every bucket in ``buckets_dir`` without opening them."""
    files_df = _split_bucket_path(_list_bucket_access_files(spark, buckets_dir))
    return files_df.select("bucket_name", *raw_files.LISTING.names)


def read_bucket_folders(spark: SparkSession, buckets_dir: str) -> DataFrame:
    """Read the access logs of every bucket in ``buckets_dir`` as numbered lines."""
    return _split_bucket_path(
        read_file_lines(buckets_dir, _list_bucket_access_files(spark, buckets_dir))
    )


def split_lines(files_df: DataFrame) -> DataFrame:
    """Split each file's bytes on LF into lines numbered from 1, then drop empty lines.

    ``line_text`` is null for lines that are not valid UTF-8; ``line_bytes`` always holds the raw bytes.
    """
    # Latin-1 maps bytes to characters one-to-one, so splitting preserves invalid UTF-8 bytes.
    raw_lines = split(decode("file_bytes", "ISO-8859-1"), "\n")
    lines_df = files_df.select(
        "bucket_name", "file_path", posexplode(raw_lines).alias("index", "piece")
    )
    line_bytes = encode("piece", "ISO-8859-1")
    return lines_df.filter("piece != ''").select(
        "bucket_name",
        "file_path",
        (col("index").cast("bigint") + 1).alias("line_no"),
        line_bytes.alias("line_bytes"),
        try_validate_utf8(line_bytes.cast("string")).alias("line_text"),
    )
