"""Running numpy and Arrow code over the rows of a DataFrame, a bounded slice at a time."""

import ctypes
import pickle
import platform
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from logweir.llm.arrays import chunks_by_size, list_lengths
from logweir.operators.rows import limit_arrow_batches

# Working arrays take tens of bytes per byte of text, so Spark's batches are cut into slices of about this size.
_SLICE_BYTES = 1 << 20
_ROW_BYTES = 64


def sanitize_text(column: str = "text") -> Column:
    """A text column as the operators read it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return coalesce(make_valid_utf8(quoted(column).cast("string")), lit(""))


def quoted(name: str) -> Column:
    """The column of exactly this name, whatever dots or backticks it holds."""
    return col("`" + name.replace("`", "``") + "`")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each slice holds a bounded amount of the text or list ``column``."""
    for batch in batches:
        values = batch.column(column)
        is_list = pa.types.is_list(values.type)
        sizes = (
            list_lengths(values)
            if is_list
            else pc.binary_length(values).fill_null(0).to_numpy()
        )
        for start, stop in chunks_by_size(
            sizes.astype(np.int64) + _ROW_BYTES, _SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)


def _release_freed_memory() -> None:
    """Hand back what earlier tasks freed. A worker is reused, and each of its allocators would keep its own peak."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_rows(
    rows: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """The columns ``keep`` of each row, followed by those of ``schema``, which replace any of the same name.

    ``compute`` gets one Arrow array per input, sliced by the size of the first, and returns one array or list per
    column of ``schema``. Nothing is shuffled. A session that sets no size for Arrow batches is given a small one.
    """
    limit_arrow_batches(rows)
    added = StructType.fromDDL(schema)
    types = arrow_schema(schema).types
    kept = [name for name in keep if name.lower() not in map(str.lower, added.names)]
    narrow = rows.select(
        *(
            it.alias(f"c{place}")
            for place, it in enumerate([*map(quoted, kept), *inputs])
        )
    )
    fields = [*narrow.schema.fields[: len(kept)], *added.fields]
    by_place = StructType(
        [StructField(f"c{place}", field.dataType) for place, field in enumerate(fields)]
    )

    def on_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_freed_memory()
        for part in slice_batches(batches, len(kept)):
            results = zip(compute(*part.columns[len(kept) :]), types, strict=True)
            columns = [
                it.cast(kind) if isinstance(it, pa.Array) else pa.array(it, kind)
                for it, kind in results
            ]
            yield pa.record_batch(
                [*part.columns[: len(kept)], *columns], names=by_place.names
            )

    on_partition.__name__ = getattr(compute, "__name__", "compute")
    return narrow.mapInArrow(on_partition, by_place).toDF(*kept, *added.names)


class _PickleByValue:
    """Unpickles as the wrapped object, also where its class cannot be imported."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Send a model of fixed size to each Python worker once, where it stays from task to task."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
