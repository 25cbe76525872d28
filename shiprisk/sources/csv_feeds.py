"""Read a CSV feed of shipments, suppliers or routes, and quarantine invalid lines.

A feed is either raw files named after the table (``shipments.csv``, ``shipments_0001.csv.gz``, or any CSV files in a
``shipments`` directory) or an archive of such files: a Parquet table with one row per line. The archive is used if
the data directory has one, and its fields are in schema order. In raw files, columns are matched by the exact names
in each file's header. Unknown columns are ignored, and a file with a missing column is quarantined entirely.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiprisk.operators.joins import lookup_join
from shiprisk.operators.ordering import running_totals
from shiprisk.schemas import PRIMARY_KEYS, TABLE_SCHEMAS
from shiprisk.sources.csv_parsing import (
    UNEXPECTED_HEADER,
    filter_valid_lines,
    parse_header_layout,
    align_to_schema,
    flag_invalid_lines,
    missing_columns,
    parse_lines,
    get_rejected_lines,
)
from shiprisk.sources.filesystem import exists, glob
from shiprisk.sources.scratch import stage
from shiprisk.sources.tables import read_table, get_table_path, write_table

logger = logging.getLogger(__name__)

# The table of archived lines for each feed.
ARCHIVE_TABLES = {
    "shipments": "shipment_csv",
    "suppliers": "supplier_csv",
    "routes": "route_csv",
}

_CSV_SUFFIX_GLOB = ".{csv,csv.gz,csv.bz2,csv.deflate,csv.lz4,csv.snappy,csv.zst}"


def is_archived(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether ``data_dir`` contains an archive table for the feed."""
    return exists(spark, get_table_path(data_dir, ARCHIVE_TABLES[table]))


def build_csv_glob(data_dir: str, table: str) -> str:
    """Build a glob that matches the table's plain or compressed CSV files, excluding suffixes such as ``.csv.bak``."""
    return f"{data_dir}/{table}*{_CSV_SUFFIX_GLOB}"


def read_feed(
    spark: SparkSession, data_dir: str, table: str, keep_text: bool = False
) -> DataFrame:
    """Parse a feed once and return its lines with ``line_id``, ``file_name``, ``line_no``, values and ``defect``.

    The raw ``line`` is kept for lines that are malformed or have a null primary key, or for all with ``keep_text``.
    """
    schema = TABLE_SCHEMAS[table]
    has_archive = is_archived(spark, data_dir, table)
    if has_archive:
        parsed = parse_lines(read_table(spark, data_dir, ARCHIVE_TABLES[table]), schema)
    else:
        parsed = _parse_by_header(_scan(spark, data_dir, table), schema)
    if not keep_text:
        needs_raw_line = ~F.col("well_formed") | F.col(PRIMARY_KEYS[table]).isNull()
        parsed = parsed.withColumn("line", F.when(needs_raw_line, F.col("line")))
    parsed = stage(parsed, f"parsed-{table}")
    return flag_invalid_lines(
        parsed if has_archive else _add_line_numbers(parsed), schema
    )


def _scan(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table's CSV files as lines. Large files are split; ``_split`` is the byte offset of a line's split."""
    pattern = build_csv_glob(data_dir, table)
    subdir_pattern = f"{data_dir}/{{{table},{table}*.csv}}/*{_CSV_SUFFIX_GLOB}"
    files = [
        path
        for file_glob in (pattern, subdir_pattern)
        for path in glob(spark, file_glob, files_only=True)
    ]
    if not files:
        raise FileNotFoundError(f"No CSV files match {pattern}")
    return spark.read.text(files).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"),
    )


def _add_sequence_column(lines: DataFrame) -> DataFrame:
    """Add ``_sequence``, which increments by one per line within a split."""
    return lines.withColumn("_sequence", F.monotonically_increasing_id())


def _parse_by_header(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line using its file's header, and add that file's ``missing_columns``."""
    first_splits = _add_sequence_column(lines.filter(F.col("_split") == 0))
    headers = first_splits.groupBy("file_name").agg(
        F.min_by("line", "_sequence").alias("header")
    )
    layouts = stage(
        headers.select(
            "file_name", parse_header_layout(F.col("header"), schema).alias("_layout")
        ),
        "layouts",
    )
    layout = F.col("_layout")
    aligned = lookup_join(
        _add_sequence_column(lines), layouts, "file_name"
    ).withColumns(
        {
            "_ordered": align_to_schema(F.col("line"), layout, schema),
            "missing_columns": missing_columns(layout, schema),
        }
    )
    return parse_lines(aligned, schema, "_ordered").drop("_layout", "_ordered")


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Derive ``line_no`` and ``line_id`` from the number of lines in each split, without sorting the lines."""
    split_keys = ["file_name", "_split"]
    split_sizes = lines.groupBy(*split_keys).agg(
        F.min("_sequence").alias("first"), F.count("*").alias("lines")
    )
    line_id_offset = F.col("lines_before") + 1 - F.col("first")
    offsets = running_totals(split_sizes, split_keys, ["lines"]).select(
        *split_keys,
        line_id_offset.alias("_to_line_id"),
        (
            line_id_offset - F.min("lines_before").over(Window.partitionBy("file_name"))
        ).alias("_to_line_no"),
    )
    return (
        lines.join(stage(offsets, "line-offsets"), split_keys)
        .withColumn("line_id", F.col("_sequence") + F.col("_to_line_id"))
        .withColumn("line_no", F.col("_sequence") + F.col("_to_line_no"))
        .drop("_split", "_sequence", "_to_line_id", "_to_line_no")
    )


def quarantine_invalid_lines(
    lines: DataFrame, output_dir: str, table: str
) -> DataFrame:
    """Write invalid lines to ``output_dir/quarantine/table``, log a warning if there are any, and return them."""
    quarantined = write_table(
        get_rejected_lines(lines), f"{output_dir}/quarantine", table
    )
    bad_header_file = F.when(F.col("defect") == UNEXPECTED_HEADER, F.col("file_name"))
    rejected_count, bad_header_count, example_file = quarantined.agg(
        F.count("*"), F.count(bad_header_file), F.min(bad_header_file)
    ).first()
    if rejected_count:
        logger.warning(
            "%d lines of the %s feed are set aside in %s/quarantine",
            rejected_count,
            table,
            output_dir,
        )
    if bad_header_count:
        logger.warning(
            "%d files of the %s feed have an unexpected header, such as %s",
            bad_header_count,
            table,
            example_file,
        )
    return quarantined


def load_feed(
    spark: SparkSession, data_dir: str, table: str, output_dir: str
) -> DataFrame:
    """Return a feed's valid lines as typed rows, including duplicates and null keys, and quarantine the rest."""
    lines = read_feed(spark, data_dir, table)
    quarantine_invalid_lines(lines, output_dir, table)
    return filter_valid_lines(lines).select(*TABLE_SCHEMAS[table].names)
