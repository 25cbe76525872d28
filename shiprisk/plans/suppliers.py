"""Query plans for supplier performance reports."""

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators import effects
from shiprisk.operators import suppliers as reviews
from shiprisk.operators.enrichment import enrich_labelled
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.sources.tables import read_freight_tables, read_table, read_tables
from shiprisk.sql_fragments import DELAYED_COUNT_SQL, UNPIVOT_FACTORS_SQL, risk_flag


def supplier_scorecard(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per supplier with its delay rate, risk flag, value at risk, median delay and top risk factor."""
    return reviews.supplier_scorecard(
        *read_tables(spark, data_dir, "shipments", "suppliers"), rules
    )


SUPPLIER_SCORECARD_SQL = f"""
    WITH causes AS (
        SELECT DISTINCT ON (supplier_id) supplier_id, factor FROM shipments {UNPIVOT_FACTORS_SQL}
        WHERE is_delayed = 1 AND flag = 1 GROUP BY supplier_id, factor, place ORDER BY count(*) DESC, place)
    SELECT supplier_id, count(shipment_id) AS total_shipments, {DELAYED_COUNT_SQL} AS delayed,
        100 * delayed / nullif(total_shipments, 0) AS delay_rate_pct,
        {risk_flag("delayed", "total_shipments")} AS risk_flag,
        (sum(order_value) FILTER (is_delayed = 1))::DECIMAL(22, 2) AS value_at_risk,
        median(delay_days::DOUBLE) FILTER (is_delayed = 1) AS median_delay_days, any_value(factor) AS top_factor
    FROM suppliers LEFT JOIN shipments USING (supplier_id) LEFT JOIN causes USING (supplier_id) GROUP BY supplier_id"""


def supplier_monthly_watch(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each supplier's rolling three-month delay rate and mark the months in which its risk flag worsens."""
    return reviews.supplier_monthly_watch(
        read_table(spark, data_dir, "shipments"), rules
    )


SUPPLIER_MONTHLY_WATCH_SQL = f"""
    WITH months AS (
        SELECT supplier_id, date_trunc('month', order_date) AS first_day, count(*) AS total_shipments,
            {DELAYED_COUNT_SQL} AS delayed
        FROM shipments WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
    pooled AS (
        SELECT m.*, sum(p.delayed) AS late, sum(p.total_shipments) AS total
        FROM months m JOIN months p
            ON p.supplier_id = m.supplier_id AND date_diff('month', p.first_day, m.first_day) BETWEEN 0 AND 2
        GROUP BY ALL)
    SELECT supplier_id, strftime(first_day, '%Y-%m') AS month, total_shipments, delayed,
        100 * late / total AS pooled_3m_rate_pct, {risk_flag("late", "total")} AS risk_flag,
        band > lag(band, 1, band) OVER (PARTITION BY supplier_id ORDER BY first_day) AS worsened
    FROM (SELECT *, (100 * late > 25 * total)::INT + (100 * late > 40 * total)::INT AS band FROM pooled)"""


def worst_suppliers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by delay rate in each product category, excluding low-volume suppliers."""
    return reviews.worst_suppliers_per_category(
        *read_tables(spark, data_dir, "shipments", "suppliers")
    )


WORST_SUPPLIERS_PER_CATEGORY_SQL = f"""
    WITH pairs AS (
        SELECT product_category, supplier_id, supplier_name, count(*) AS shipments, {DELAYED_COUNT_SQL} AS delayed,
            sum({DELAYED_COUNT_SQL}) OVER category / sum(count(*)) OVER category AS category_delay_rate
        FROM shipments JOIN suppliers USING (supplier_id) WHERE is_delayed IN (0, 1) AND product_category IS NOT NULL
        GROUP BY 1, 2, 3 WINDOW category AS (PARTITION BY product_category))
    SELECT product_category,
        row_number() OVER (PARTITION BY product_category ORDER BY delayed / shipments DESC, supplier_id)::INT AS rank,
        supplier_id, supplier_name, shipments, delayed, delayed / shipments AS delay_rate, category_delay_rate
    FROM pairs WHERE shipments >= 20 QUALIFY rank <= 5"""


def supplier_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each planned shipment, compute its supplier's delivery performance in the 90 days before the order date."""
    return reviews.supplier_track_record(
        *read_tables(spark, data_dir, "planned_shipments", "shipments")
    )


SUPPLIER_TRACK_RECORD_SQL = f"""
    SELECT p.shipment_id, p.supplier_id, p.order_date, count(h.shipment_id) AS prior_shipments,
        {DELAYED_COUNT_SQL} AS prior_delayed, avg(is_delayed) AS prior_delay_rate
    FROM (SELECT DISTINCT * FROM planned_shipments) p
    LEFT JOIN (SELECT DISTINCT * FROM shipments WHERE is_delayed IN (0, 1) AND actual_days >= 0) h
        ON h.supplier_id = p.supplier_id AND p.order_date - h.order_date - h.actual_days BETWEEN 1 AND 90
    GROUP BY ALL"""


def holding_cost_pareto(
    spark: SparkSession, data_dir: str, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Rank suppliers by the holding cost of their delays, with the cumulative share for Pareto analysis."""
    return reviews.holding_cost_pareto(
        read_table(spark, data_dir, "shipments"), rules.cost_per_day
    )


HOLDING_COST_PARETO_SQL = """
    SELECT supplier_id, holding_cost, row_number() OVER ranking AS rank,
        (sum(holding_cost) OVER ranking)::BIGINT AS cumulative_cost,
        sum(holding_cost) OVER ranking / sum(holding_cost) OVER () AS cumulative_share
    FROM (SELECT supplier_id, (50 * sum(delay_days))::BIGINT AS holding_cost FROM shipments
          WHERE is_delayed = 1 AND supplier_id IS NOT NULL GROUP BY ALL HAVING holding_cost > 0)
    WINDOW ranking AS (ORDER BY holding_cost DESC, supplier_id)"""


def tier_reliability_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all delays by supplier tier and reliability band (split at a score of 0.65)."""
    return reviews.tier_reliability_share(
        *read_tables(spark, data_dir, "shipments", "suppliers")
    )


TIER_RELIABILITY_SHARE_SQL = f"""
    SELECT tier, CASE WHEN reliability_score < 0.65 THEN 'low' WHEN reliability_score >= 0.65 THEN 'normal'
            ELSE 'unknown' END AS reliability_band,
        count(DISTINCT supplier_id) AS suppliers, count(*) AS shipments, {DELAYED_COUNT_SQL} AS delayed,
        avg(is_delayed) AS delay_rate, sum(is_delayed) / nullif(sum(sum(is_delayed)) OVER (), 0) AS share_of_delays
    FROM shipments JOIN suppliers USING (supplier_id) WHERE is_delayed IN (0, 1) GROUP BY 1, 2"""


def adjusted_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier delay rates adjusted for route effects, and vice versa, for a fair ranking."""
    return effects.adjusted_delay_rates(
        enrich_labelled(read_freight_tables(spark, data_dir))
    )
