"""Tables with one row per key, stored as plain Parquet."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lead, lit, row_number, struct, when
from pyspark.sql.types import StructType

from logweir.schemas import BOOLEAN, LONG, build_schema
from logweir.sources.filesystem import FileSystem
from logweir.sources.tables import (
    COMPLETE_MARKER,
    validate_batch_name,
    conform_to_schema,
    empty_table,
)

logger = logging.getLogger(__name__)

_FULL_COPY = "_full"


class _Version(NamedTuple):
    number: int
    batch: str
    path: str


class KeyedTable:
    """A merge-on-read table that accepts upserts in named batches from one writer at a time.

    Each batch writes only its changed rows to a new version directory, and reads select the latest row per key.
    After ``max_changes`` versions, the table is compacted into a full snapshot to bound the read cost;
    earlier versions remain as history. Batches are atomic, and replayed batches are ignored.
    Null is a valid key value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self._max_changes = max_changes
        self._stored_schema = build_schema(schema, _version=LONG, _deleted=BOOLEAN)
        self._files = FileSystem(spark, path)

    def has_batch(self, batch: str) -> bool:
        return self._version_of(batch) is not None

    def read(self, monotonic_filter: Column | bool = True) -> DataFrame:
        """Return the current row for each key, or an empty DataFrame if the table does not exist yet.

        ``monotonic_filter`` is applied at scan time, before the latest row is selected. If it matches a row, it
        must therefore match all later rows for that key, e.g. a lower bound on a non-decreasing value.
        """
        return self._newest(self._live_versions(), monotonic_filter).select(
            self.schema.names
        )

    def read_with_outcome(self, batch: str) -> DataFrame:
        """Return the table as of ``batch``, with an ``outcome`` column of "inserted", "updated" or "kept"."""
        version = self._version_of(batch)
        if version is None:
            raise LookupError(f"batch {batch!r} was not applied to {self.path}")
        outcome = (
            when(col("_version") < version.number, "kept")
            .when(col("_replaces"), "updated")
            .otherwise("inserted")
        )
        snapshot_df = self._newest(self._live_versions(up_to=version.number))
        return snapshot_df.select(*self.schema.names, outcome.alias("outcome"))

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the table by key, adding the matching row as the struct ``stored`` (null if none)."""
        stored_df = self.read().select(struct("*").alias("stored"))
        return df.join(
            stored_df,
            [df[key].eqNullSafe(stored_df["stored"][key]) for key in self.keys],
            "left",
        )

    def upsert(
        self, df: DataFrame, batch: str, delete_if: Column | bool = False
    ) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows matching ``delete_if`` delete their key."""
        if self.has_batch(validate_batch_name(batch)):
            logger.info(
                "batch %s of %s was applied before and is ignored", batch, self.path
            )
            return
        if len(self._live_versions()) > self._max_changes:
            self._write(self.read(), _FULL_COPY, False)
        self._write(df, batch, delete_if)

    def _write(self, df: DataFrame, batch: str, is_deleted: Column | bool) -> None:
        next_version = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        version_dir = f"{self.path}/{next_version:09d}.{batch}"
        versioned_df = df.withColumns(
            {"_version": lit(next_version), "_deleted": lit(is_deleted)}
        )
        conform_to_schema(versioned_df, self._stored_schema).write.parquet(version_dir)
        self._files.touch(f"{version_dir}/{COMPLETE_MARKER}")

    def _versions(self) -> list[_Version]:
        """List all versions, newest first, including incomplete ones left by failed writes."""
        name_parts = (
            name.split(".", 1) for name in reversed(self._files.data_names(self.path))
        )
        return [
            _Version(int(number), batch, f"{self.path}/{number}.{batch}")
            for number, batch in name_parts
        ]

    def _is_complete(self, version: _Version) -> bool:
        return self._files.exists(f"{version.path}/{COMPLETE_MARKER}")

    def _version_of(self, batch: str) -> _Version | None:
        return next(
            (v for v in self._versions() if v.batch == batch and self._is_complete(v)),
            None,
        )

    def _live_versions(self, up_to: float = float("inf")) -> list[_Version]:
        """List the committed versions from ``up_to`` back to the most recent full snapshot."""
        live_versions = []
        for version in self._versions():
            if version.number <= up_to and self._is_complete(version):
                live_versions.append(version)
                if version.batch == _FULL_COPY:
                    break
        return live_versions

    def _newest(
        self, versions: list[_Version], scan_filter: Column | bool = True
    ) -> DataFrame:
        """Return the latest row for each non-deleted key, with ``_replaces`` set if it supersedes an older row."""
        if versions:
            df = self.spark.read.schema(self._stored_schema).parquet(
                *(v.path for v in versions)
            )
        else:
            df = empty_table(self.spark, self._stored_schema)
        df = df.filter(lit(scan_filter))
        if len(versions) <= 1:
            return df.filter("NOT _deleted").withColumn("_replaces", lit(False))
        key_window = Window.partitionBy(self.keys).orderBy(desc("_version"))
        ranked_df = df.withColumns(
            {
                "_age": row_number().over(key_window),
                "_replaces": ~lead("_deleted", 1, True).over(key_window),
            }
        )
        return ranked_df.filter("_age = 1 AND NOT _deleted")
