"""Append-only streaming sink tables with one partition directory per micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiprisk.sources.filesystem import exists
from shiprisk.sources.tables import create_local_df, write_table


@dataclass(frozen=True)
class BatchTable:
    """A plain Parquet table partitioned by ``batch``. A replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch to its partition and read it back."""
        return write_table(
            batch_df.select(*self.schema.names), self.path, f"batch={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read all batches written so far."""
        if not exists(self.spark, self.path):
            return create_local_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
