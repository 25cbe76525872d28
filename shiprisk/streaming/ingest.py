"""Ingest shipment CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.schemas import CSV_LINES_SCHEMA, SHIPMENTS_SCHEMA
from shiprisk.sources.csv_feeds import ARCHIVE_TABLES, build_csv_glob, is_archived
from shiprisk.sources.csv_parsing import (
    filter_valid_lines,
    is_header,
    flag_invalid_lines,
    parse_lines,
    get_rejected_lines,
    flag_missing_key,
)
from shiprisk.sources.scratch import resolve_output_dir
from shiprisk.sql_fragments import valid_rows_sql
from shiprisk.stores.batches import BatchTable
from shiprisk.streaming.runner import (
    AVAILABLE_NOW,
    Pacing,
    create_stream_reader,
    run_deduplicated_stream,
    read_table_stream,
)


def _stream_lines(spark: SparkSession, data_dir: str, pacing: Pacing) -> DataFrame:
    """Stream the raw CSV lines. The text file source has no line numbers, so its headers are detected by content."""
    if is_archived(spark, data_dir, "shipments"):
        return read_table_stream(spark, data_dir, ARCHIVE_TABLES["shipments"], pacing)
    raw_lines = create_stream_reader(spark, pacing).text(
        build_csv_glob(data_dir, "shipments")
    )
    return raw_lines.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.when(is_header(F.col("value"), SHIPMENTS_SCHEMA), 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def stream_ingest_shipments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Append new shipment records to ``output_dir/shipments`` and return that table.

    Exact duplicates are dropped; distinct rows with the same ID are all kept. Lines that are malformed or missing a key
    go to ``output_dir/quarantine``. Unlike the batch readers, this job requires the columns to be in schema order.
    """
    output_dir = resolve_output_dir(spark, output_dir, "stream_ingest_shipments")
    parsed_lines = parse_lines(_stream_lines(spark, data_dir, pacing), SHIPMENTS_SCHEMA)
    lines = flag_missing_key(
        flag_invalid_lines(parsed_lines, SHIPMENTS_SCHEMA), "shipment_id"
    )
    # Null out source metadata on valid lines so duplicates compare equal. Invalid lines keep it for the quarantine.
    lines = lines.withColumns(
        {
            name: F.when(F.col("defect").isNotNull(), F.col(name))
            for name in CSV_LINES_SCHEMA.names
        }
    )
    shipments_table = BatchTable(spark, f"{output_dir}/shipments", SHIPMENTS_SCHEMA)
    quarantine_table = BatchTable(
        spark, f"{output_dir}/quarantine", get_rejected_lines(lines).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        shipments_table.append(filter_valid_lines(batch_df), batch_id)
        quarantine_table.append(get_rejected_lines(batch_df), batch_id)

    run_deduplicated_stream(lines, write_batch, output_dir, pacing)
    return shipments_table.read()


INGESTED_SHIPMENTS_SQL = f"""
    SELECT DISTINCT * FROM ({valid_rows_sql("shipment_csv", "shipments")}) WHERE shipment_id IS NOT NULL"""
