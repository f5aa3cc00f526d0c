"""Append-only tables stored as plain Parquet directories that any Parquet reader can open."""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, substring_index, when
from pyspark.sql.types import StructType

from logweir.functions.times import utc_day
from logweir.schemas import DATE, build_schema
from logweir.sources.filesystem import FileSystem

logger = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"
_PUBLISHED_MARKER = "_PUBLISHED"

# Partition directories of a staging write: the table's rows and the side output.
_OWN_ROWS = "is_aside=false"
_OTHER_ROWS = "is_aside=true"


def validate_batch_name(batch: str) -> str:
    """Validate and return a batch name. It is used in file names, so only safe characters are allowed."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", batch):
        raise ValueError(
            f"a batch name may hold only letters, digits, '-' and '_': {batch!r}"
        )
    return batch


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from the plan."""
    return spark.range(0).limit(0).select().to(schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` by name and cast them to the declared types."""
    return df.select(schema.names).to(schema)


def write_new_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a directory that must not exist yet, and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


class Table:
    """A directory of Parquet files with a declared schema, supporting one writer at a time.

    ``append`` adds rows on every call. ``append_once`` appends a named batch idempotently: the batch is
    first *staged* in a hidden directory, and only a fully staged batch is *published* by moving its files
    into the table. Existing rows are never overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._files = FileSystem(spark, path)

    def create_if_absent(self) -> "Table":
        """Create an empty table with the declared schema if the table does not exist."""
        if not self._files.data_names(self.path):
            empty_table(self.spark, self.schema).write.mode("append").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist yet."""
        return self._read(self.path)

    def read_with_row_ids(self) -> DataFrame:
        """Return all rows, each with a unique, stable ``row_id``."""
        return self.read().withColumn(
            "row_id", concat_ws("#", "_metadata.file_name", "_metadata.row_index")
        )

    def append(self, df: DataFrame, by_name: bool = True) -> None:
        """Append rows by column name or position, creating the table if needed. A failed write adds no rows."""
        named_df = df if by_name else df.toDF(*self.schema.names)
        self._writer(named_df).mode("append").parquet(self.path)

    def append_once(self, df: DataFrame, batch: str) -> None:
        """Append ``df`` as the named batch, unless that batch has already been appended."""
        self.stage(df, batch)
        self.publish(batch)

    def stage(self, df: DataFrame, batch: str, anew: bool = False) -> DataFrame:
        """Stage a batch without publishing it. Return the staged rows, which may come from an earlier attempt.

        ``anew`` supersedes earlier attempts; use it only if publishing of the batch cannot have started.
        """
        if anew or self._staged_folder(batch) is None:
            attempt_dir = f"{self._batch_folder(batch)}/{len(self._files.names(self._batch_folder(batch))):09d}"
            self._writer(df).parquet(f"{attempt_dir}/{_OWN_ROWS}")
            self._files.touch(f"{attempt_dir}/{COMPLETE_MARKER}")
        else:
            logger.info(
                "batch %s of %s was stored before and is not written again",
                batch,
                self.path,
            )
        return self.staged(batch)

    @contextmanager
    def staging(
        self, df: DataFrame, batch: str, aside: Column
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Stage a new batch in one pass over ``df``, routing rows with a non-null ``aside`` struct to a side output.

        Yields the staged rows and the side output, which holds the struct's fields and is readable only inside
        the ``with`` block. The batch is marked as staged only if the block succeeds. Its files contain an extra,
        all-null ``_aside`` column.
        """
        flagged_df = df.withColumns({"_aside": aside, "is_aside": aside.isNotNull()})
        with self._files.tentative_folder(
            self._batch_folder(batch), "attempt", _OTHER_ROWS
        ) as attempt_dir:
            self._writer(flagged_df, "_aside", "is_aside").mode("append").parquet(
                attempt_dir
            )
            side_output = Table(
                self.spark,
                f"{attempt_dir}/{_OTHER_ROWS}",
                flagged_df.select("_aside").schema,
            )
            yield self._read(f"{attempt_dir}/{_OWN_ROWS}"), side_output.read().select(
                "_aside.*"
            )
        self._files.touch(f"{attempt_dir}/{COMPLETE_MARKER}")

    def staged(self, batch: str) -> DataFrame | None:
        """Return the unpublished rows of a batch, or None if it was never fully staged."""
        attempt_dir = self._staged_folder(batch)
        return None if attempt_dir is None else self._read(f"{attempt_dir}/{_OWN_ROWS}")

    def publish(self, batch: str) -> None:
        """Move the remaining files of a staged batch into the table."""
        attempt_dir = self._staged_folder(batch)
        if attempt_dir is None:
            raise LookupError(f"batch {batch!r} is not staged in {self.path}")
        staged_dir = f"{attempt_dir}/{_OWN_ROWS}"
        renames = {
            file: re.sub("([^/]+)$", rf"{batch}.\1", file)
            for file in self._files.data_files(staged_dir)
        }
        self._files.move_all(
            {
                f"{staged_dir}/{old}": f"{self.path}/{new}"
                for old, new in renames.items()
            }
        )
        self._files.touch(f"{attempt_dir}/{_PUBLISHED_MARKER}")

    def read_batch(self, batch: str) -> DataFrame:
        """Return the published rows of a batch."""
        return self._read(self.path, pathGlobFilter=f"{validate_batch_name(batch)}.*")

    def batches(self) -> list[str]:
        """Return the sorted names of all batches, including incomplete ones."""
        return self._files.names(f"{self.path}/_batches")

    def next_run(self) -> tuple[int, str]:
        """Return the number and batch name of a job's next run, resuming the last run if it is unpublished."""
        runs = [batch for batch in self.batches() if re.fullmatch(r"run-\d{9}", batch)]
        last_run_number = int(runs[-1].removeprefix("run-")) if runs else 0
        run_number = (
            last_run_number
            if runs and not self._is_published(runs[-1])
            else last_run_number + 1
        )
        return run_number, f"run-{run_number:09d}"

    def _read(self, path: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(
            recursiveFileLookup="true", **options
        )
        return reader.parquet(*filter(self._files.exists, [path]))

    def _folder_columns(self, df: DataFrame) -> dict[str, Column]:
        """Return the partition column expressions, keyed by name."""
        return {}

    def _writer(self, df: DataFrame, *staging_cols: str) -> DataFrameWriter:
        """Build a writer for the declared columns and any ``staging_cols``, partitioning first by the last of those."""
        output_df = conform_to_schema(
            df,
            build_schema(self.schema, StructType([df.schema[c] for c in staging_cols])),
        )
        partition_cols = self._folder_columns(output_df)
        return output_df.withColumns(partition_cols).write.partitionBy(
            *staging_cols[-1:], *partition_cols
        )

    def _batch_folder(self, batch: str) -> str:
        return f"{self.path}/_batches/{validate_batch_name(batch)}"

    def _staged_folder(self, batch: str) -> str | None:
        batch_dir = self._batch_folder(batch)
        attempt_dirs = (
            f"{batch_dir}/{name}" for name in reversed(self._files.names(batch_dir))
        )
        return next(
            (
                path
                for path in attempt_dirs
                if self._files.exists(f"{path}/{COMPLETE_MARKER}")
            ),
            None,
        )

    def _is_published(self, batch: str) -> bool:
        attempt_dir = self._staged_folder(batch)
        return attempt_dir is not None and self._files.exists(
            f"{attempt_dir}/{_PUBLISHED_MARKER}"
        )


class DailyTable(Table):
    """A table of requests partitioned by ``log_day``, the UTC date of ``time_local``."""

    def read_with_days(self) -> DataFrame:
        """Return all rows with their ``log_day``. Filtering on that column enables partition pruning."""
        # Spark would silently ignore files outside the partition directories.
        unpartitioned_files = [
            name for name in self._files.data_names(self.path) if "=" not in name
        ]
        if unpartitioned_files and not self.read_files(unpartitioned_files).isEmpty():
            raise ValueError(
                f"{self.path} has rows outside its day folders; append them to a new table first"
            )
        reader = self.spark.read.schema(build_schema(self.schema, log_day=DATE))
        return reader.parquet(*filter(self._files.exists, [self.path]))

    def files_where(self, condition: Column) -> DataFrame:
        """Return the relative path (``file``) of each file with a ``read_with_days`` row matching ``condition``."""
        relative_path = substring_index("_metadata.file_path", "/", -2).alias("file")
        return self.read_with_days().filter(condition).select(relative_path).distinct()

    def read_files(self, files: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{file}" for file in files)
        )

    def retire(self, files: Sequence[str], batch: str) -> None:
        """Remove files from the table and archive them, unchanged, in ``_retired/BATCH``."""
        archive_dir = f"{self.path}/_retired/{validate_batch_name(batch)}"
        self._files.move_all(
            {f"{self.path}/{file}": f"{archive_dir}/{file}" for file in files}
        )

    def _folder_columns(self, df: DataFrame) -> dict[str, Column]:
        log_day = utc_day("time_local")
        return {
            "log_day": (
                when(~col("is_aside"), log_day) if "is_aside" in df.columns else log_day
            )
        }
