"""Inventory planning reports: goods in transit and estimated arrival dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators import transit
from shiprisk.sources.tables import read_table

# Snapshot date of the shipment export.
REPORT_DATE = date(2026, 9, 10)

_DATED_SQL = """
    SELECT DISTINCT *, coalesce(actual_days, delay_days, is_delayed) IS NULL AS is_open
    FROM shipments WHERE order_date IS NOT NULL"""


def goods_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and order value of in-transit and overdue shipments by day and product category."""
    return transit.goods_in_transit(read_table(spark, data_dir, "shipments"))


GOODS_IN_TRANSIT_SQL = f"""
    WITH days AS (
        SELECT *, unnest(range(least(if(is_open, NULL, coalesce(actual_days, 0)),
            (SELECT max(order_date) FROM shipments) - order_date + 1)))::INT AS age
        FROM ({_DATED_SQL}))
    SELECT order_date + age AS day, product_category, count(*) AS in_transit,
        count(*) FILTER (age >= expected_days) AS overdue,
        coalesce(sum(order_value), 0)::DECIMAL(22, 2) AS value_in_transit,
        coalesce(sum(order_value) FILTER (age >= expected_days), 0)::DECIMAL(22, 2) AS value_overdue
    FROM days GROUP BY 1, 2"""


def open_shipment_eta(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate the arrival date and delay probability of each open shipment.

    Estimates use completed shipments on the same route whose transit time exceeds the open shipment's elapsed time.
    """
    return transit.open_shipment_eta(
        read_table(spark, data_dir, "shipments"), report_date
    )


OPEN_SHIPMENT_ETA_SQL = f"""
    WITH dated AS (SELECT *, (DATE '{REPORT_DATE}' - order_date)::INT AS elapsed_days FROM ({_DATED_SQL}))
    SELECT o.shipment_id, o.route_id, o.elapsed_days, count(p.actual_days) AS peers,
        o.order_date + list_sort(list(p.actual_days))[(peers + 1) // 2] AS eta,
        avg((p.actual_days > o.expected_days)::INT) AS late_probability
    FROM dated o LEFT JOIN (FROM dated WHERE actual_days <= elapsed_days) p
        ON o.route_id = p.route_id AND p.actual_days > o.elapsed_days
    WHERE o.is_open AND o.elapsed_days >= 0 GROUP BY 1, 2, 3, o.order_date"""
