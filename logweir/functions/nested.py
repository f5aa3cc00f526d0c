"""Expressions over typed nested columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import struct, to_json, transform, transform_values, when
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType


def map_strings(
    col: Column, data_type: DataType, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to every string in a column of type ``data_type``, recursing into structs, arrays and maps.

    Map keys, non-string values and null containers are left unchanged.
    """
    match data_type:
        case StringType():
            return func(col)
        case ArrayType():
            return transform(
                col, lambda item: map_strings(item, data_type.elementType, func)
            )
        case MapType():
            return transform_values(
                col, lambda _, item: map_strings(item, data_type.valueType, func)
            )
        case StructType():
            fields = (
                map_strings(col[field.name], field.dataType, func).alias(field.name)
                for field in data_type
            )
            return when(col.isNotNull(), struct(*fields))
        case _:
            return col


def to_compact_json(col: Column | str) -> Column:
    """Serialize a nested column as compact JSON, including null fields."""
    return to_json(col, {"ignoreNullFields": "false"})
