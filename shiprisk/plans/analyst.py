"""Descriptive analyst reports and CSV exports, runnable individually or as a batch job over raw CSV feeds."""

from pyspark.sql import DataFrame, SparkSession

from shiprisk.concurrency import map_concurrently, run_concurrently
from shiprisk.operators import analyst_reports, enrichment
from shiprisk.operators.analyst_reports import Rollups, Source
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.sources.csv_exports import (
    MONTHLY_TREND_CSV,
    SUPPLIER_RISK_CSV,
    export_sorted_csv,
)
from shiprisk.sources.csv_feeds import load_feed
from shiprisk.sources.scratch import checkpoint, resolve_output_dir
from shiprisk.sources.tables import FreightTables, read_freight_tables, write_tables
from shiprisk.sql_fragments import (
    ENRICHED_SQL,
    ORDER_MONTH_SQL,
    UNPIVOT_FACTORS_SQL,
    valid_rows_sql,
    round_half_even_sql,
)


def enrich_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join shipments with supplier and route attributes, dropping unmatched shipments."""
    return enrichment.enrich_shipments(read_freight_tables(spark, data_dir))


ENRICHED_SHIPMENTS_SQL = ENRICHED_SQL


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table, overall delay rate and total order value for load validation."""
    return analyst_reports.load_summary(read_freight_tables(spark, data_dir))


LOAD_SUMMARY_SQL = f"""
    SELECT (SELECT count(*) FROM shipments) AS shipments, (SELECT count(*) FROM suppliers) AS suppliers,
        (SELECT count(*) FROM routes) AS routes, avg(is_delayed) AS delay_rate,
        coalesce(sum(order_value), 0)::DECIMAL(22, 2) AS total_order_value
    FROM ({ENRICHED_SQL})"""

_LABELLED_RATE_SQL = "sum(is_delayed) / count(is_delayed)"


def mode_delay_rates(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the delay rate and severity per transport mode, based on labelled shipments."""
    return analyst_reports.mode_delay_rates(read_freight_tables(spark, data_dir), rules)


MODE_DELAY_RATES_SQL = f"""
    SELECT transport_mode, {round_half_even_sql(_LABELLED_RATE_SQL, 3)} AS delay_rate, count(is_delayed) AS shipments,
        {round_half_even_sql("delay_rate * 100")} AS delay_rate_pct,
        CASE WHEN delay_rate_pct > 40 THEN 'high' WHEN delay_rate_pct > 25 THEN 'medium' ELSE 'low' END AS severity
    FROM ({ENRICHED_SQL}) WHERE transport_mode IS NOT NULL GROUP BY transport_mode ORDER BY transport_mode"""


def mode_severity(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return each transport mode's severity band for the dashboard, lowest delay rate first."""
    return analyst_reports.mode_severity(read_freight_tables(spark, data_dir), rules)


MODE_SEVERITY_SQL = f"SELECT transport_mode, delay_rate_pct, severity FROM ({MODE_DELAY_RATES_SQL}) ORDER BY 2, 1"


def factor_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay rate lift of each risk factor, in percentage points."""
    return analyst_reports.factor_lift(read_freight_tables(spark, data_dir))


FACTOR_LIFT_SQL = f"""
    SELECT factor, 100 * avg(is_delayed) FILTER (flag = 1) AS with_pct,
        100 * avg(is_delayed) FILTER (flag = 0) AS without_pct, with_pct - without_pct AS delta_pp
    FROM unnest(['weather_risk', 'port_congestion', 'supplier_issue', 'demand_spike']) factors(factor)
    LEFT JOIN (SELECT * FROM ({ENRICHED_SQL}) {UNPIVOT_FACTORS_SQL}) USING (factor) GROUP BY factor"""


def top_delayed_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by delay rate, based on labelled shipments."""
    return analyst_reports.top_delayed_suppliers(read_freight_tables(spark, data_dir))


_DESCRIBED_SQL = f"({ENRICHED_SQL} WHERE country IS NOT NULL AND tier IS NOT NULL AND reliability_score IS NOT NULL)"

TOP_DELAYED_SUPPLIERS_SQL = f"""
    SELECT supplier_id, country, tier, reliability_score AS reliability,
        {round_half_even_sql(f"{_LABELLED_RATE_SQL} * 100")} AS delay_rate, count(is_delayed) AS shipments
    FROM {_DESCRIBED_SQL} GROUP BY 1, 2, 3, 4 ORDER BY {_LABELLED_RATE_SQL} DESC NULLS LAST, supplier_id LIMIT 5"""


def supplier_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay rate of each supplier with a non-null country, tier and reliability score, highest first."""
    return analyst_reports.supplier_risk(read_freight_tables(spark, data_dir))


SUPPLIER_RISK_SQL = f"""
    SELECT supplier_id, country, tier, reliability_score, count(is_delayed) AS total,
        coalesce(sum(is_delayed), 0)::BIGINT AS delayed, {round_half_even_sql(f"{_LABELLED_RATE_SQL} * 100")} AS delay_rate_pct
    FROM {_DESCRIBED_SQL} GROUP BY ALL ORDER BY delay_rate_pct DESC NULLS LAST, supplier_id"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly delay rate, based on labelled shipments."""
    return analyst_reports.monthly_trend(read_freight_tables(spark, data_dir))


MONTHLY_TREND_SQL = f"""
    SELECT {ORDER_MONTH_SQL} AS order_date, count(is_delayed) AS shipments, {_LABELLED_RATE_SQL} AS delay_rate,
        {round_half_even_sql("delay_rate * 100")} AS delay_rate_pct
    FROM ({ENRICHED_SQL} WHERE order_date IS NOT NULL) GROUP BY 1 ORDER BY 1"""


def write_supplier_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Export the supplier risk table as one CSV file, highest delay rate first, and return its rows.

    If the output is too large for one task, set ``single_file=False`` to write sorted part files in parallel.
    """
    output_dir = resolve_output_dir(spark, output_dir, "write_supplier_risk")
    return _export_supplier_risk(
        read_freight_tables(spark, data_dir), output_dir, single_file
    )


def write_monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the monthly delay trend as one CSV file sorted by month, and return its rows."""
    output_dir = resolve_output_dir(spark, output_dir, "write_monthly_trend")
    return _export_monthly_trend(read_freight_tables(spark, data_dir), output_dir)


def _export_supplier_risk(
    source: Source, output_dir: str, single_file: bool
) -> DataFrame:
    report = checkpoint(analyst_reports.supplier_risk(source))
    export_sorted_csv(
        report,
        analyst_reports.supplier_risk_order(),
        output_dir,
        SUPPLIER_RISK_CSV,
        single_file,
    )
    return report


def _export_monthly_trend(source: Source, output_dir: str) -> DataFrame:
    report = checkpoint(analyst_reports.monthly_trend(source))
    export_sorted_csv(report, ["order_date"], output_dir, MONTHLY_TREND_CSV)
    return report


def publish_descriptive_reports(
    rollups: Rollups,
    output_dir: str,
    single_file: bool,
    rules: BusinessRules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Export supplier risk and monthly trend CSVs; write other reports to ``output_dir/reports`` and return those."""
    spark = rollups.tables.spark
    reports = {
        "load_summary": analyst_reports.load_summary(rollups),
        "mode_delay_rates": analyst_reports.mode_delay_rates(rollups, rules),
        "factor_lift": analyst_reports.factor_lift(rollups),
        "top_delayed_suppliers": analyst_reports.top_delayed_suppliers(rollups),
        "delay_rate_overview": analyst_reports.delay_rate_overview(rollups),
    }
    written_reports, *_ = run_concurrently(
        spark,
        lambda: write_tables(spark, reports, f"{output_dir}/reports"),
        lambda: _export_supplier_risk(rollups, output_dir, single_file),
        lambda: _export_monthly_trend(rollups, output_dir),
    )
    return written_reports


def csv_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = True,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Build delay reports from raw CSV feeds and export the supplier risk and monthly trend files.

    Malformed lines are written to ``output_dir/quarantine``. No other cleaning is applied: duplicate shipments are
    counted, and duplicate supplier or route keys cause join fan-out. Each run overwrites all outputs. Returns the delay
    rate overall and by mode, month, supplier and risk factor. See :func:`write_supplier_risk` for ``single_file``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "csv_report_job")
    feeds = map_concurrently(
        spark,
        lambda table: load_feed(spark, data_dir, table, output_dir),
        FreightTables._fields,
    )
    rollups = Rollups.of(FreightTables(**feeds))
    return publish_descriptive_reports(rollups, output_dir, single_file, rules)[
        "delay_rate_overview"
    ]


DELIVERY_OVERVIEW_SQL = f"""
    WITH shipments AS ({valid_rows_sql("shipment_csv", "shipments")}),
    suppliers AS ({valid_rows_sql("supplier_csv", "suppliers")}),
    routes AS ({valid_rows_sql("route_csv", "routes")}),
    enriched AS ({ENRICHED_SQL}),
    items AS (
        SELECT 'overall' AS section, 'all' AS item, is_delayed FROM enriched
        UNION ALL SELECT 'mode', transport_mode, is_delayed FROM enriched
        UNION ALL SELECT 'month', {ORDER_MONTH_SQL}, is_delayed FROM enriched
        UNION ALL SELECT 'supplier', supplier_id::VARCHAR, is_delayed FROM enriched
        UNION ALL SELECT if(flag = 1, 'with_factor', 'without_factor'), factor, is_delayed
            FROM enriched {UNPIVOT_FACTORS_SQL} WHERE flag IN (0, 1))
    SELECT section, item, count(is_delayed) AS shipments, avg(is_delayed) AS delay_rate
    FROM items WHERE item IS NOT NULL GROUP BY ALL"""
