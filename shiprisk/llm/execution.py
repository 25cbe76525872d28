"""Execution helpers for the text operators: worker setup, materialization and join strategy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.session import default_settings
from shiprisk.sources.scratch import stage
from shiprisk.workers import distribute_package

# Larger than Spark's default threshold, because the alternative is to shuffle the text of the whole corpus.
MAX_BROADCAST_BYTES = 32 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def prepare_workers(spark: SparkSession) -> None:
    """Configure the session and distribute this package for operators that run on Python workers.

    Unless a limit is already set, Arrow batches are capped at a few megabytes for the rest of the session, because the
    executor and each worker hold several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    distribute_package(spark)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage ``rows`` in the shared scratch directory and immediately clean up the upstream shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(rows, purpose)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most ``MAX_BROADCAST_BYTES``. Assumes a flat schema."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
        return rows
    lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(lengths, F.lit(32 + 8 * len(rows.columns)).cast("long"))
    total_bytes = rows.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return F.broadcast(rows) if total_bytes <= MAX_BROADCAST_BYTES else rows


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names.

    Uses a generator to evaluate the struct once per row. A projection would be inlined into every downstream filter.
    """
    expanded_df = rows.select("*", F.inline(F.array(struct)))
    added_columns = expanded_df.columns[len(rows.columns) :]
    replaced_names = {name.lower() for name in added_columns}
    return expanded_df.drop(
        *(rows[name] for name in rows.columns if name.lower() in replaced_names)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
