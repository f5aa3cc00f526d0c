"""Read and write whole JSON documents as rows of ``spec_id`` and ``spec_json``."""

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logweir.sources.datasets import read_parquet
from logweir.sources.filesystem import FileSystem
from logweir.sources.raw_files import Folder, list_files, read_whole, write_files

Layout = Literal["table", "files"]


def _check_layout(layout: str) -> None:
    if layout not in get_args(Layout):
        raise ValueError(f"layout must be one of {get_args(Layout)}, not {layout!r}")


def read_documents(
    spark: SparkSession, path: str, layout: Layout = "table"
) -> DataFrame:
    """Read documents from a Parquet ``"table"``, or from individual ``"files"`` with the file path as the ID.

    All files are included, even hidden or empty ones, and their bytes are preserved.
    """
    _check_layout(layout)
    if layout == "table":
        return read_parquet(spark, path, spread=True)
    folder = Folder.at(spark, path)
    df = read_whole(folder, list_files(spark, folder))
    return df.select(
        col("file_path").alias("spec_id"),
        col("file_bytes").cast("string").alias("spec_json"),
    )


def write_documents(df: DataFrame, path: str, layout: Layout = "table") -> None:
    """Write documents to a new directory: a Parquet ``"table"`` with all columns, or JSON ``"files"`` named by ID."""
    _check_layout(layout)
    if layout == "table":
        df.write.parquet(path)
        return
    FileSystem(df.sparkSession, path).make_new_folder(path)
    files_df = df.selectExpr(
        "cast(spec_id AS string) AS file_path",
        "cast(spec_json AS binary) AS file_bytes",
    )
    write_files(files_df, Folder.at(df.sparkSession, path))
