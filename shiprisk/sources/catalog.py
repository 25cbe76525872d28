"""Register shipments, suppliers and routes in the Spark catalog so that SQL users can query them by name."""

import hashlib
import json

from pyspark.sql import SparkSession

from shiprisk.schemas import TABLE_SCHEMAS
from shiprisk.sources.filesystem import qualify_path
from shiprisk.sources.tables import FreightTables, get_table_path


def get_default_database(spark: SparkSession, data_dir: str) -> str:
    """Return the default database name for ``data_dir``, unique per directory to avoid table name collisions."""
    return f"shiprisk_{hashlib.sha256(qualify_path(spark, data_dir).encode()).hexdigest()[:12]}"


def _build_location_clause(spark: SparkSession, path: str) -> str:
    escaped_path = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped_path}'"


def register_external_tables(
    spark: SparkSession, data_dir: str, database_dir: str, database: str | None = None
) -> dict[str, str]:
    """Register the three typed tables in ``data_dir`` if they do not exist, and return their qualified names.

    The tables are external, so creating or dropping them does not affect the data. ``database_dir`` is the location
    used if the database has to be created, and must be writable.
    """
    database = database or get_default_database(spark, data_dir)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) {_build_location_clause(spark, database_dir)}",
        args=[database],
    )
    qualified_names = {table: f"{database}.{table}" for table in FreightTables._fields}
    for table, qualified_name in qualified_names.items():
        path = get_table_path(data_dir, table)
        if spark.catalog.tableExists(qualified_name):
            _validate_table_location(spark, qualified_name, path)
            spark.catalog.refreshTable(qualified_name)
        else:
            definition = f"({TABLE_SCHEMAS[table].toDDL()}) USING parquet {_build_location_clause(spark, path)}"
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) {definition}",
                args=[qualified_name],
            )
    return qualified_names


def _validate_table_location(spark: SparkSession, name: str, path: str) -> None:
    """Raise if an existing table is not located at ``path``, since a job would read or overwrite the wrong data."""
    (metadata_json,) = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(?) AS JSON", args=[name]
    ).first()
    location = json.loads(metadata_json).get("location")
    if location != qualify_path(spark, path):
        raise ValueError(
            f"The table {name} already exists at {location}, not at {path}. Choose another database."
        )
