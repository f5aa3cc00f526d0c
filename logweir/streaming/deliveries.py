"""A streaming source that detects new and appended files in a bucket, regardless of file name."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.schemas import LONG, build_schema
from logweir.sources.filesystem import FileSystem
from logweir.sources.raw_files import LISTING, Folder, listing_table
from logweir.streaming.runner import Schedule

_DELIVERY_SCHEMA = build_schema(LISTING, read_from=LONG)


class _DeliveryReader(DataSourceStreamReader):
    """Records each listing's changes in a numbered manifest under the checkpoint. The offset is the manifest count."""

    def __init__(self, options: dict[str, str]):
        self._bucket, self._manifests = (
            Folder(*json.loads(options[name])) for name in ("bucket", "manifests")
        )
        self._subfolder = options["subfolder"]
        self._most_files = int(options["most_files"]) or None
        self._lists_once = options["lists_once"] == "true"
        self._sizes = None
        self._listing = None
        self._count = 0

    def _manifest(self, manifest_id: int) -> list[list]:
        with self._manifests.open(f"{manifest_id}.json") as file:
            return json.loads(file.read())

    def _recover(self) -> None:
        """Replay the manifests. A partially written final one was never reported to Spark and will be rewritten."""
        self._sizes = {}
        while True:
            try:
                self._sizes |= {
                    path: size for path, _, size, _ in self._manifest(self._count)
                }
            except (FileNotFoundError, json.JSONDecodeError):
                return
            self._count += 1

    def initialOffset(self) -> dict:
        return {"manifests": 0}

    def latestOffset(self) -> dict:
        if self._sizes is None:
            self._recover()
        if self._listing is None or not self._lists_once:
            self._listing = self._bucket.entries(self._subfolder, recursive=True)[0]
        changed = sorted(
            (mtime, path, size)
            for path, mtime, size in self._listing
            if size != self._sizes.get(path, 0)
        )
        if changed := changed[: self._most_files]:
            old_sizes = (self._sizes.get(path, 0) for _, path, _ in changed)
            entries = [
                (path, mtime, size, old * (old < size))
                for (mtime, path, size), old in zip(changed, old_sizes)
            ]
            with self._manifests.create(f"{self._count}.json") as file:
                file.write(json.dumps(entries).encode())
            self._sizes |= {path: size for _, path, size in changed}
            self._count += 1
        return {"manifests": self._count}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(range(start["manifests"], end["manifests"]))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files = {}
        for manifest_id in partition.value:
            for path, mtime, size, read_from in self._manifest(manifest_id):
                files[path] = (
                    path,
                    mtime,
                    size,
                    min(read_from, files[path][-1] if path in files else read_from),
                )
        yield from listing_table(
            files.values(), to_arrow_schema(_DELIVERY_SCHEMA)
        ).to_batches()


class _DeliverySource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "logweir_deliveries"

    def schema(self) -> StructType:
        return _DELIVERY_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _DeliveryReader(self.options)


def watch_bucket(
    spark: SparkSession, bucket: str, subfolder: str, schedule: Schedule
) -> DataFrame:
    """Stream the metadata of each new or appended file under ``subfolder``, with a ``read_from`` byte offset.

    Files are assumed to be append-only; a truncated file is treated as new.
    """
    paths = {"bucket": bucket, "manifests": f"{schedule.checkpoint}/deliveries"}
    for path in f"{bucket}/{subfolder}", paths["manifests"]:
        FileSystem(spark, path).make_folder(path)
    folders = {name: Folder.at(spark, path) for name, path in paths.items()}
    spark.dataSource.register(_DeliverySource)
    return spark.readStream.format(_DeliverySource.name()).load(
        subfolder=subfolder,
        most_files=schedule.max_files_per_batch or 0,
        lists_once=schedule.interval is None,
        **{
            name: json.dumps([folder.store_uri, folder.path])
            for name, folder in folders.items()
        },
    )
