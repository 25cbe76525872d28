"""Incremental table updates. Each job resumes from the state in its output directory and is safe to rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.operators import changes
from shiprisk.operators.loading import last_row_per_key
from shiprisk.schemas import SUPPLIERS_SCHEMA
from shiprisk.sources.csv_feeds import quarantine_invalid_lines, read_feed
from shiprisk.sources.csv_parsing import flag_missing_key
from shiprisk.sources.scratch import resolve_output_dir, stage
from shiprisk.sources.tables import read_table
from shiprisk.sql_fragments import (
    ORDER_MONTH_SQL,
    APPLY_SHIPMENT_UPDATES_SQL,
    ratio_half_up_sql,
    parsed_lines_sql,
)
from shiprisk.stores.shipments import ShipmentStore
from shiprisk.stores.versioned import SEGMENT_ROWS, VersionedTable


def upsert_shipments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Merge corrections, new shipments and cancellations into ``output_dir/shipments``, and return that table.

    The first run initialises the table from the shipment export. The latest change per shipment is applied, and each
    change rewrites at most ``segment_rows`` existing rows.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'upsert_shipments')}/shipments"
    store = ShipmentStore(spark, path, segment_rows=segment_rows)
    store.initialise(lambda: read_table(spark, data_dir, "shipments"))
    store.merge(read_table(spark, data_dir, "shipment_updates"))
    return store.shipments()


UPDATED_SHIPMENTS_SQL = APPLY_SHIPMENT_UPDATES_SQL


def upsert_suppliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a supplier CSV export into ``output_dir/suppliers``, and return every supplier with its merge status.

    The first run starts from the supplier master table. The export is deduplicated to the last valid line per supplier.
    Malformed lines and lines with a null key are written to ``output_dir/quarantine``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "upsert_suppliers")
    lines = flag_missing_key(read_feed(spark, data_dir, "suppliers"), "supplier_id")
    quarantine_invalid_lines(lines, output_dir, "suppliers")
    table = VersionedTable(
        spark, f"{output_dir}/suppliers", SUPPLIERS_SCHEMA, ["supplier_id"]
    )
    existing = (
        table.read() if table.exists() else read_table(spark, data_dir, "suppliers")
    )
    merged = stage(
        changes.merge_suppliers(existing, last_row_per_key(lines, "suppliers")),
        "merged-suppliers",
    )
    table.write(merged)
    return merged


MERGED_SUPPLIERS_SQL = f"""
    WITH export AS (
        SELECT DISTINCT ON (supplier_id) * EXCLUDE (line_id, good) FROM ({parsed_lines_sql("supplier_csv", "suppliers")})
        WHERE good AND supplier_id IS NOT NULL ORDER BY line_id DESC)
    SELECT *, 'kept' AS status FROM suppliers ANTI JOIN export USING (supplier_id)
    UNION ALL SELECT *, 'inserted' FROM export ANTI JOIN suppliers USING (supplier_id)
    UNION ALL SELECT *, 'unchanged' FROM (FROM export INTERSECT FROM suppliers)
    UNION ALL SELECT *, 'updated' FROM (FROM export EXCEPT FROM suppliers) SEMI JOIN suppliers USING (supplier_id)"""


def refresh_monthly_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply late-arriving corrections to the monthly delay report in ``output_dir/monthly_delay``, and return it.

    The first run writes a baseline report from the shipment export. Each run then applies the change feed, which
    contains all changes since that export, and rewrites only the months whose metrics changed. Each row contains both
    the baseline and the current metrics for its month.
    """
    output_dir = resolve_output_dir(spark, output_dir, "refresh_monthly_delay")
    shipments = read_table(spark, data_dir, "shipments")
    baseline = changes.monthly_report_from_export(shipments)
    month_segment = F.coalesce(F.translate("month", "-", "").cast("int"), F.lit(0))
    report = VersionedTable(
        spark, f"{output_dir}/monthly_delay", baseline.schema, ["month"], month_segment
    )
    if not report.exists():
        report.write(baseline)

    latest_states = changes.get_latest_states(
        read_table(spark, data_dir, "shipment_updates"), changes.MONTHLY_COLUMNS
    )
    restated = changes.restate_months(
        report.read(), shipments, stage(latest_states, "changed-shipments")
    )
    restated = stage(restated, "restated-months")
    if not restated.isEmpty():
        report.write(restated)
    return report.read().filter(
        (F.col("old_shipments") > 0) | (F.col("total_shipments") > 0)
    )


RESTATED_MONTHS_SQL = f"""
    SELECT {ORDER_MONTH_SQL} AS month, count(*) FILTER (is_old) AS old_shipments,
        count(*) FILTER (is_old AND is_delayed = 1) AS old_delayed, count(*) FILTER (NOT is_old) AS total_shipments,
        count(*) FILTER (NOT is_old AND is_delayed = 1) AS delayed,
        {ratio_half_up_sql("100 * delayed", "total_shipments")} AS delay_rate_pct
    FROM (SELECT DISTINCT *, true AS is_old FROM shipments UNION ALL SELECT *, false FROM ({APPLY_SHIPMENT_UPDATES_SQL}))
    GROUP BY 1"""
