"""Tables in the Spark session catalog, identified as ``namespace.table``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class CatalogTable:
    """A catalog table with a declared schema. An existing table's format, column order and data are preserved."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType):
        self.spark = spark
        self.name = name
        self.schema = schema

    def create_if_absent(self) -> "CatalogTable":
        """Create the namespace and an empty Parquet table if they do not exist."""
        if namespace := self.name.rpartition(".")[0]:
            self.spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({self.schema.toDDL()}) USING parquet",
            [self.name],
        )
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame, by_name: bool = True) -> None:
        """Append rows, matching columns by name or by position. A failed write commits no rows."""
        (df.select(self.read().columns) if by_name else df).write.insertInto(self.name)
