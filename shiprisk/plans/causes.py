"""Delay root cause analysis: risk factors, seasonality, and hotspots by month, mode, supplier and route."""

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators import causes, sketches
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.sources.tables import read_table, read_tables
from shiprisk.sql_fragments import (
    DELAYED_COUNT_SQL,
    ORDER_MONTH_SQL,
    UNPIVOT_FACTORS_SQL,
)


def factor_combinations(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the delay rate and holding cost per risk factor combination, to identify interaction effects."""
    return causes.factor_combinations(
        read_table(spark, data_dir, "shipments"), rules.cost_per_day
    )


FACTOR_COMBINATIONS_SQL = f"""
    WITH clean AS (
        SELECT * FROM shipments WHERE is_delayed IN (0, 1) AND weather_risk IN (0, 1) AND port_congestion IN (0, 1)
            AND supplier_issue IN (0, 1) AND demand_spike IN (0, 1))
    SELECT weather_risk, port_congestion, supplier_issue, demand_spike, count(*) AS shipments, {DELAYED_COUNT_SQL} AS delayed,
        avg(is_delayed) AS delay_rate,
        coalesce(50 * sum(delay_days) FILTER (is_delayed = 1), 0)::BIGINT AS holding_cost,
        avg(is_delayed) / (SELECT nullif(avg(is_delayed), 0) FROM clean
            WHERE weather_risk + port_congestion + supplier_issue + demand_spike = 0) AS relative_risk
    FROM clean GROUP BY 1, 2, 3, 4"""


def mode_factor_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and delay rate lift of each risk factor per transport mode."""
    return causes.mode_factor_lift(read_table(spark, data_dir, "shipments"))


MODE_FACTOR_LIFT_SQL = f"""
    SELECT transport_mode, factor, count(*) FILTER (flag = 1) AS with_shipments,
        count(*) FILTER (flag = 0) AS without_shipments, 100 * avg(is_delayed) FILTER (flag = 1) AS with_pct,
        100 * avg(is_delayed) FILTER (flag = 0) AS without_pct, with_pct - without_pct AS delta_pp
    FROM shipments {UNPIVOT_FACTORS_SQL} WHERE is_delayed IN (0, 1) AND transport_mode IS NOT NULL GROUP BY 1, 2"""


def peak_season_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delay rates between Q4 and the other quarters, per year and product category."""
    return causes.peak_season_effect(read_table(spark, data_dir, "shipments"))


PEAK_SEASON_EFFECT_SQL = """
    SELECT year(order_date)::INT AS year, product_category, count(*) FILTER (in_peak) AS peak_shipments,
        count(*) FILTER (NOT in_peak) AS other_shipments, 100 * avg(is_delayed) FILTER (in_peak) AS peak_pct,
        100 * avg(is_delayed) FILTER (NOT in_peak) AS other_pct, peak_pct - other_pct AS delta_pp
    FROM (SELECT *, quarter(order_date) = 4 AS in_peak FROM shipments)
    WHERE is_delayed IN (0, 1) AND order_date IS NOT NULL GROUP BY 1, 2"""


def delay_cube(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Build a cube of delay and cost totals over month, mode, supplier country and tier, for drill-down."""
    return causes.delay_cube(
        *read_tables(spark, data_dir, "shipments", "suppliers"), rules.cost_per_day
    )


DELAY_CUBE_SQL = f"""
    SELECT grouping(month, transport_mode, country, tier)::INT AS rolled_up, month, transport_mode, country, tier,
        count(*) AS total_shipments, {DELAYED_COUNT_SQL} AS delayed, 100 * delayed / total_shipments AS delay_rate_pct,
        coalesce(sum(order_value) FILTER (is_delayed = 1), 0)::DECIMAL(22, 2) AS value_at_risk,
        coalesce(50 * sum(delay_days) FILTER (is_delayed = 1), 0)::BIGINT AS holding_cost
    FROM (SELECT *, {ORDER_MONTH_SQL} AS month FROM shipments JOIN suppliers USING (supplier_id))
    GROUP BY CUBE (month, transport_mode, country, tier) HAVING count(*) > 0"""


def approx_active_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active and delayed suppliers per month and mode, to show how widespread a disruption is."""
    return sketches.approx_active_suppliers(read_table(spark, data_dir, "shipments"))


def approx_delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: supplier-route pairs that each account for at least 0.1% of delayed shipments."""
    return sketches.approx_delay_hotspots(read_table(spark, data_dir, "shipments"))


DELAY_HOTSPOTS_SQL = """
    SELECT supplier_id, route_id, count(*) AS delayed, (sum(count(*)) OVER ())::BIGINT AS total_delayed
    FROM shipments WHERE is_delayed = 1 AND supplier_id IS NOT NULL AND route_id IS NOT NULL
    GROUP BY 1, 2 QUALIFY delayed >= 0.001 * total_delayed"""
