"""Parquet I/O with explicit schemas. Each table in a data directory is a file or directory named ``NAME.parquet``."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiprisk import schemas
from shiprisk.concurrency import map_concurrently

# Write options for outputs whose readers rely on the _SUCCESS marker, which the cluster config may have disabled.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class FreightTables(NamedTuple):
    """The shipments fact table with its supplier and route dimension tables."""

    shipments: DataFrame
    suppliers: DataFrame
    routes: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.shipments.sparkSession


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from :data:`shiprisk.schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_freight_tables(
    spark: SparkSession, data_dir: str, shipments: DataFrame | None = None
) -> FreightTables:
    """Read the shipments, suppliers and routes tables. If given, ``shipments`` overrides the stored table."""
    if shipments is None:
        shipments = read_table(spark, data_dir, "shipments")
    return FreightTables(
        shipments, *read_tables(spark, data_dir, "suppliers", "routes")
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder/name``, overwriting any existing data, and read it back."""
    path = f"{folder}/{name}"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to a subdirectory with its name."""
    return map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which for a plain scan is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small Python collection, such as model coefficients.

    Converting through Arrow embeds the rows in the query plan, so their size is known and no Python worker is started.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
