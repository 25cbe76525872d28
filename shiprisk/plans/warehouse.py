"""Query plans for the eight standard warehouse reports, and a job that writes them all."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.functions.outcomes import coalesce_zero
from shiprisk.operators import enrichment, warehouse_reports
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.sources.catalog import register_external_tables
from shiprisk.sources.scratch import resolve_output_dir
from shiprisk.sources.tables import (
    FreightTables,
    read_freight_tables,
    read_table,
    read_tables,
    write_tables,
)
from shiprisk.sql_fragments import (
    DELAYED_COUNT_SQL,
    ORDER_MONTH_SQL,
    UNPIVOT_FACTORS_SQL,
    ratio_half_up_sql,
    risk_flag,
)

_RATE_SQL = ratio_half_up_sql("100 * sum(is_delayed)", "count(*)")
_MEAN_DELAY_SQL = ratio_half_up_sql("sum(delay_days)", "count(delay_days)")


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall delay rate, mean delay and value at risk."""
    return warehouse_reports.delay_summary(read_table(spark, data_dir, "shipments"))


DELAY_SUMMARY_SQL = f"""
    SELECT count(*) AS total_shipments, sum(is_delayed)::BIGINT AS delayed_shipments, {_RATE_SQL} AS delay_rate_pct,
        {_MEAN_DELAY_SQL} AS avg_delay_days, {ratio_half_up_sql("sum(late_days)", "count(late_days)")} AS avg_delay_when_late,
        (sum(order_value) FILTER (is_delayed = 1))::DECIMAL(22, 2) AS value_at_risk
    FROM (SELECT *, if(is_delayed = 1, delay_days, NULL) AS late_days FROM shipments)"""


def delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate, mean delay and mean order value per transport mode."""
    return warehouse_reports.delay_by_mode(read_table(spark, data_dir, "shipments"))


DELAY_BY_MODE_SQL = f"""
    SELECT transport_mode, count(*) AS total, sum(is_delayed)::BIGINT AS delayed, {_RATE_SQL} AS delay_rate_pct,
        {_MEAN_DELAY_SQL} AS avg_delay_days,
        {ratio_half_up_sql("100 * sum(order_value)", "100 * count(order_value)", digits=0)} AS avg_order_value
    FROM shipments GROUP BY transport_mode ORDER BY delay_rate_pct DESC NULLS FIRST, transport_mode"""


def worst_suppliers(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the 15 suppliers with the highest delay rate, each with a risk flag."""
    return warehouse_reports.worst_suppliers(
        *read_tables(spark, data_dir, "shipments", "suppliers"), rules=rules
    )


def flagged_suppliers(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the delay rate and risk flag of every supplier that has shipments."""
    return warehouse_reports.flagged_suppliers(
        *read_tables(spark, data_dir, "shipments", "suppliers"), rules=rules
    )


FLAGGED_SUPPLIERS_SQL = f"""
    SELECT supplier_id, supplier_name, country, tier, reliability_score, count(*) AS total_shipments,
        sum(is_delayed)::BIGINT AS delayed, {_RATE_SQL} AS delay_rate_pct, {_MEAN_DELAY_SQL} AS avg_delay_days,
        {risk_flag("sum(is_delayed)", "count(*)")} AS risk_flag
    FROM shipments JOIN suppliers USING (supplier_id) GROUP BY ALL"""

WORST_SUPPLIERS_SQL = f"{FLAGGED_SUPPLIERS_SQL} ORDER BY delay_rate_pct DESC NULLS FIRST, supplier_id LIMIT 15"


def root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate for each of the four risk factors."""
    return warehouse_reports.root_causes(read_table(spark, data_dir, "shipments"))


ROOT_CAUSES_SQL = f"""
    SELECT risk_factor, coalesce(sum(is_delayed), 0)::BIGINT AS delayed_with_factor,
        count(flag) AS shipments_with_factor,
        {ratio_half_up_sql("100 * delayed_with_factor", "shipments_with_factor")} AS delay_rate_pct
    FROM (VALUES (1, 'Weather Risk'), (2, 'Port Congestion'), (3, 'Supplier Issue'), (4, 'Demand Spike'))
        titles(place, risk_factor)
    LEFT JOIN (SELECT * FROM shipments {UNPIVOT_FACTORS_SQL} WHERE flag = 1) USING (place)
    GROUP BY risk_factor ORDER BY delay_rate_pct DESC NULLS FIRST, risk_factor"""


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's actual versus expected transit time and its delay rate."""
    return warehouse_reports.route_performance(
        *read_tables(spark, data_dir, "shipments", "routes")
    )


ROUTE_PERFORMANCE_SQL = f"""
    SELECT route_id, origin_city, dest_city, routes.transport_mode, distance_km, avg_days AS expected_days,
        count(*) AS shipments, {ratio_half_up_sql("sum(actual_days)", "count(actual_days)")} AS actual_avg_days,
        {ratio_half_up_sql("sum(actual_days::BIGINT - avg_days)", "count(actual_days)")} AS avg_overrun_days,
        {_RATE_SQL} AS delay_rate_pct
    FROM shipments JOIN routes USING (route_id) GROUP BY ALL ORDER BY delay_rate_pct DESC NULLS FIRST, route_id"""


def monthly_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly delay rate and its rolling three-month mean."""
    return warehouse_reports.monthly_rolling_delay(
        read_table(spark, data_dir, "shipments")
    )


MONTHLY_ROLLING_DELAY_SQL = f"""
    WITH months AS (
        SELECT {ORDER_MONTH_SQL} AS month, count(*) AS total_shipments, sum(is_delayed)::BIGINT AS delayed,
            {_RATE_SQL} AS delay_rate_pct, {_MEAN_DELAY_SQL} AS avg_delay
        FROM shipments GROUP BY 1),
    recent AS (
        SELECT *, list([delayed, total_shipments]::HUGEINT[]) FILTER (delayed IS NOT NULL)
            OVER (ORDER BY month ROWS 2 PRECEDING) AS fractions
        FROM months),
    summed AS (
        SELECT *, list_reduce(fractions, lambda a, b: [a[1] * b[2] + b[1] * a[2], a[2] * b[2]]) AS total FROM recent)
    SELECT * EXCLUDE (fractions, total),
        {ratio_half_up_sql("100 * total[1]", "total[2] * len(fractions)")} AS rolling_3m_delay_rate
    FROM summed ORDER BY month"""


def category_financial_impact(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the delayed order value and the holding cost per product category."""
    return warehouse_reports.category_financial_impact(
        read_table(spark, data_dir, "shipments"), rules.cost_per_day
    )


CATEGORY_FINANCIAL_IMPACT_SQL = f"""
    SELECT product_category, count(*) AS total_shipments, {DELAYED_COUNT_SQL} AS delayed_count, {_RATE_SQL} AS delay_rate_pct,
        round(sum(order_value) FILTER (is_delayed = 1))::DECIMAL(22, 0) AS delayed_order_value,
        (50 * sum(delay_days) FILTER (is_delayed = 1))::BIGINT AS est_holding_cost
    FROM shipments GROUP BY ALL ORDER BY delayed_order_value DESC NULLS FIRST, product_category"""


def prediction_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw shipment, supplier and route attributes with the label, as input for modelling."""
    return enrichment.prediction_input(read_freight_tables(spark, data_dir))


PREDICTION_INPUT_SQL = """
    SELECT shipment_id, reliability_score, tier, country AS supplier_country, distance_km, routes.transport_mode,
        weight_kg, order_value, expected_days, weather_risk, port_congestion, supplier_issue, demand_spike,
        product_category, is_delayed AS label_to_predict
    FROM shipments JOIN suppliers USING (supplier_id) JOIN routes USING (route_id) ORDER BY shipment_id"""

# Maps each aggregated report to its shipment count column.
_SHIPMENT_COUNTS = {
    "delay_summary": "total_shipments",
    "delay_by_mode": "total",
    "worst_suppliers": "total_shipments",
    "root_causes": "shipments_with_factor",
    "route_performance": "shipments",
    "monthly_rolling_delay": "total_shipments",
    "category_financial_impact": "total_shipments",
}


def sql_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Register the three input tables in the catalog and write all eight warehouse reports.

    Each report overwrites ``output_dir/NAME``. Returns control totals computed from the written output: each report's
    row count, shipment count and maximum delay rate.
    """
    output_dir = resolve_output_dir(spark, output_dir, "sql_report_job")
    shipments, suppliers, routes = map(
        spark.table,
        register_external_tables(spark, data_dir, output_dir, database).values(),
    )
    reports = {
        "delay_summary": warehouse_reports.delay_summary(shipments),
        "delay_by_mode": warehouse_reports.delay_by_mode(shipments),
        "worst_suppliers": warehouse_reports.worst_suppliers(
            shipments, suppliers, rules=rules
        ),
        "root_causes": warehouse_reports.root_causes(shipments),
        "route_performance": warehouse_reports.route_performance(shipments, routes),
        "monthly_rolling_delay": warehouse_reports.monthly_rolling_delay(shipments),
        "category_financial_impact": warehouse_reports.category_financial_impact(
            shipments, rules.cost_per_day
        ),
        "prediction_input": enrichment.prediction_input(
            FreightTables(shipments, suppliers, routes)
        ),
    }
    written_reports = write_tables(spark, reports, output_dir)
    return reduce(
        DataFrame.union,
        (
            _compute_control_totals(name, report)
            for name, report in written_reports.items()
        ),
    )


def _compute_control_totals(name: str, report: DataFrame) -> DataFrame:
    is_aggregated = name in _SHIPMENT_COUNTS
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        (
            coalesce_zero(F.sum(_SHIPMENT_COUNTS[name]))
            if is_aggregated
            else F.count("*")
        ).alias("shipments_counted"),
        (
            F.max("delay_rate_pct") if is_aggregated else F.lit(None).cast("double")
        ).alias("max_delay_rate_pct"),
    )


CONTROL_TOTALS_SQL = f"""
    SELECT 'prediction_input' AS report, count(*) AS row_count, count(*) AS shipments_counted,
        NULL::DOUBLE AS max_delay_rate_pct
    FROM ({PREDICTION_INPUT_SQL})""" + "".join(
    f" UNION ALL SELECT '{name}', count(*), coalesce(sum({count_col}), 0)::BIGINT, max(delay_rate_pct) FROM ({sql})"
    for name, count_col, sql in [
        ("delay_summary", "total_shipments", DELAY_SUMMARY_SQL),
        ("delay_by_mode", "total", DELAY_BY_MODE_SQL),
        ("worst_suppliers", "total_shipments", WORST_SUPPLIERS_SQL),
        ("root_causes", "shipments_with_factor", ROOT_CAUSES_SQL),
        ("route_performance", "shipments", ROUTE_PERFORMANCE_SQL),
        ("monthly_rolling_delay", "total_shipments", MONTHLY_ROLLING_DELAY_SQL),
        ("category_financial_impact", "total_shipments", CATEGORY_FINANCIAL_IMPACT_SQL),
    ]
)
