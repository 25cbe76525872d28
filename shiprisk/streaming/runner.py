"""Shared streaming utilities: file sources, triggers, deduplication and micro-batch execution."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shiprisk.schemas import TABLE_SCHEMAS
from shiprisk.session import default_settings
from shiprisk.sources.scratch import scratch_scope, stage
from shiprisk.sources.tables import get_table_path

BatchHandler = Callable[[DataFrame, int], None]

# RocksDB keeps state on disk rather than on the executor heap. Changelog checkpointing uploads only each micro-batch's
# changes, and disabling row count tracking saves a lookup per write. Disk preallocation is disabled because it would
# cost megabytes per partition, however little state the partition holds.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Pacing:
    """Trigger and micro-batch size settings for a stream.

    Without an ``interval``, the stream processes all available files and stops, which suits scheduled runs. With one,
    such as ``"5 minutes"``, it keeps running and polls for new files at that interval.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pacing()


def create_stream_reader(spark: SparkSession, pacing: Pacing) -> DataStreamReader:
    """Create a stream reader that limits the number of files per micro-batch."""
    return spark.readStream.option("maxFilesPerTrigger", pacing.files_per_batch)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, pacing: Pacing
) -> DataFrame:
    """Stream a Parquet table with its declared schema. The braces make the path a glob, so a single file works too."""
    return (
        create_stream_reader(spark, pacing)
        .schema(TABLE_SCHEMAS[name])
        .parquet(get_table_path(data_dir, f"{{{name}}}"))
    )


def run_stream(
    stream: DataFrame, handler: BatchHandler, output_dir: str, pacing: Pacing
) -> None:
    """Call ``handler`` with each micro-batch and its ID, resuming from the checkpoint in ``output_dir``.

    After a failure, the last batch is replayed with the same ID and rows, so ``handler`` must be idempotent.
    """
    spark = stream.sparkSession

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(batch_df, batch_id)

    trigger = (
        {"processingTime": pacing.interval}
        if pacing.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_in_scope)
        .trigger(**trigger)
    )
    with default_settings(spark, _STATE_STORE_CONF):
        query = writer.start(checkpointLocation=f"{output_dir}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_deduplicated_stream(
    stream: DataFrame, handler: BatchHandler, output_dir: str, pacing: Pacing
) -> None:
    """Like :func:`run_stream`, but deduplicate across all micro-batches so ``handler`` gets each distinct row once.

    This requires one state entry per distinct row, which must never be evicted by a watermark. An aggregation is used
    instead of ``dropDuplicates`` because partial aggregation combines duplicates before the shuffle; otherwise a row
    resent millions of times would skew a single task. A row is new if its first and last batch timestamps are equal.
    """
    spark = stream.sparkSession
    deduplicated_stream = (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )

    def stage_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(stage(batch_df, "micro-batch", spark), batch_id)

    run_stream(deduplicated_stream, stage_and_process_batch, output_dir, pacing)
