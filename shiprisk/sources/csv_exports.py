"""Write the three CSV exports to stable paths, so that links from spreadsheets and dashboards stay valid across runs.

Each export is written to a staging directory and then renamed, so readers never see partial output and a failed write
leaves the previous export readable.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from shiprisk.sources.csv_parsing import CSV_DIALECT
from shiprisk.sources.filesystem import (
    exists,
    glob,
    is_directory,
    create_directory,
    remove_owned_directory,
    rename,
)

RISK_SCORES_CSV = "shipment_risk_scores_output.csv"
SUPPLIER_RISK_CSV = "supplier_risk_output.csv"
MONTHLY_TREND_CSV = "monthly_delay_trend_output.csv"


def export_csv(df: DataFrame, output_dir: str, name: str) -> None:
    """Write ``df`` in parallel as a directory of CSV files with headers. Empty strings are quoted; nulls are not."""
    _publish_csv(df, output_dir, name, single_file=False)


def export_sorted_csv(
    report: DataFrame,
    sort_cols: Sequence[Column | str],
    output_dir: str,
    name: str,
    single_file: bool = True,
) -> None:
    """Write an aggregated report sorted by ``sort_cols``, by default as a single CSV file that users can open directly.

    A single file is written by one task, which suits reports but not shipment-level data; upstream stages still run
    in parallel. With ``single_file=False`` the sort is also distributed, and part file names follow the sort order.
    """
    sorted_df = (
        report.repartition(1).sortWithinPartitions(*sort_cols)
        if single_file
        else report.orderBy(*sort_cols)
    )
    _publish_csv(sorted_df, output_dir, name, single_file)


def read_export(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read an export as string columns, taking the column names from its header."""
    return spark.read.options(header=True, multiLine=True, **CSV_DIALECT).csv(
        f"{output_dir}/{name}"
    )


def _publish_csv(df: DataFrame, output_dir: str, name: str, single_file: bool) -> None:
    """Write ``df`` to a staging directory, then rename the output to the target path.

    A rename can only overwrite a file with another file. Otherwise, the previous export is moved to ``_superseded``.
    """
    spark = df.sparkSession
    attempt_id = uuid.uuid4().hex
    staging_dir = f"{output_dir}/_draft-{attempt_id}"
    target_path = f"{output_dir}/{name}"
    try:
        df.write.options(header=True, **CSV_DIALECT).csv(staging_dir)
        if is_directory(spark, target_path) or (
            not single_file and exists(spark, target_path)
        ):
            create_directory(spark, f"{output_dir}/_superseded")
            rename(spark, target_path, f"{output_dir}/_superseded/{name}-{attempt_id}")
        rename(
            spark,
            glob(spark, f"{staging_dir}/part-*")[0] if single_file else staging_dir,
            target_path,
        )
    finally:
        remove_owned_directory(spark, staging_dir)
