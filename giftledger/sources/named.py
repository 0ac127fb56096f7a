"""Expose layers as Spark catalog schemas so their tables can be queried by name in SQL."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from giftledger.functions.text import quoted


@dataclass(frozen=True)
class Schema:
    """A schema in the session catalog and its storage location.

    Tables are external, so they use the same safe overwrite as path-based tables. The catalog
    holds only their metadata.
    """

    spark: SparkSession
    name: str
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> "Schema":
        """Return the schema, creating it if needed at ``location`` or in the Spark warehouse."""
        location_clause = f"LOCATION {location!r}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} {location_clause}")
        return cls(spark, name, spark.catalog.getDatabase(name).locationUri)

    def qualified(self, table: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def read(self, table: str) -> DataFrame:
        """Read a table through the catalog, regardless of how it was written."""
        return self.spark.table(self.qualified(table))

    def register(
        self, table: str, path: str, schema: StructType, partition_column: str | None
    ) -> None:
        """Register the Parquet files at ``path`` as the external table ``table``.

        Raises:
            FileExistsError: If a managed table or a view has the name. Dropping it would lose data.
        """
        spark, name = self.spark, self.qualified(table)
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise FileExistsError(f"{name} is not an external table")
            spark.sql(f"DROP TABLE {name}")
        partition_clause = (
            f"PARTITIONED BY ({quoted(partition_column)})" if partition_column else ""
        )
        columns_ddl = schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {path!r}"
        )
        if partition_column:
            spark.catalog.recoverPartitions(name)


# The location of a layer's tables: a directory path or a catalog schema.
TableLocation = str | Schema
