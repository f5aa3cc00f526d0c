"""Readers for input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweir import schemas

# Tables that are not listed have their schema inferred from the files.
_SCHEMAS = {
    "char_events": schemas.EVENTS,
    "aggregated_events": schemas.SNAPSHOTS,
    "log_lines": schemas.LOG_LINES,
    "log_files": schemas.LOG_FILES,
    "access_logs": schemas.ACCESS_LOGS,
    "bot_labels": schemas.BOT_LABELS,
    "api_specs": schemas.API_SPECS,
}

# Raw text tables, whose rows cost far more to parse than to shuffle.
_RAW_TEXT_TABLES = {"log_lines", "log_files", "api_specs", "named_literals"}

# Spark's minimum file split size.
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, as recorded when Spark listed them."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read a Parquet file or directory.

    A small input has too few row groups to use every core; ``spread`` repartitions it to the default parallelism.
    A large input is never shuffled.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if spread and get_input_size_bytes(df) < cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_parquet(
        spark,
        get_table_path(data_dir, name),
        _SCHEMAS.get(name),
        spread=name in _RAW_TEXT_TABLES,
    )
