"""A read-only folder of input tables, each stored as ``<table name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from convoqa.functions.expressions import quote_identifier
from convoqa.sources import storage
from convoqa.sources.tables import Table

# By default, Spark's file stream source ignores files more than a week older than the newest one seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    location: str

    def path(self, table: Table) -> str:
        return f"{str(self.location).rstrip('/')}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return bool(storage.glob_paths(self.spark, self.path(table)))

    def read(self, table: Table) -> DataFrame:
        """Read the table using its declared schema."""
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def query(self, table: Table) -> str:
        """Return SQL that reads the table, for use in a persistent view."""
        return f"SELECT * FROM parquet.{quote_identifier(storage.qualify_path(self.spark, self.path(table)))}"

    def find(self, table: Table) -> DataFrame | None:
        """Read the table using the schema inferred from its files, or return None if it does not exist."""
        return self.spark.read.parquet(self.path(table)) if self.has(table) else None

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        if not self.has(table):
            raise FileNotFoundError(self.path(table))
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the path can be either a single file or a folder.
        return reader.parquet(self.path(table).removesuffix("parquet") + "{parquet}")
