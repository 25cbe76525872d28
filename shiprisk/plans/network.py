"""Route performance and network analysis."""

from pyspark.sql import DataFrame, SparkSession

from shiprisk.operators import network, sketches
from shiprisk.sources.tables import read_table, read_tables


def lane_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each route, find the same-lane alternative with the lowest delay rate among routes with enough shipments."""
    return network.find_lane_alternatives(
        *read_tables(spark, data_dir, "shipments", "routes")
    )


LANE_ALTERNATIVES_SQL = """
    WITH rated AS (
        SELECT route_id, origin_city, dest_city, toll_cost, count(*) AS shipments,
            sum(is_delayed) / count(*) AS delay_rate
        FROM shipments JOIN routes USING (route_id) WHERE is_delayed IN (0, 1) GROUP BY ALL)
    SELECT DISTINCT ON (r.route_id) r.route_id, r.origin_city, r.dest_city, r.shipments, r.delay_rate,
        b.route_id AS better_route_id, b.delay_rate AS better_delay_rate,
        b.toll_cost::BIGINT - r.toll_cost AS extra_toll
    FROM rated r LEFT JOIN rated b ON b.origin_city = r.origin_city AND b.dest_city = r.dest_city
        AND b.shipments >= 20 AND b.delay_rate < r.delay_rate
    ORDER BY b.delay_rate, b.route_id"""


def fastest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path between each pair of cities by observed transit time, compared with the direct route."""
    return network.find_fastest_connections(
        *read_tables(spark, data_dir, "shipments", "routes")
    )


FASTEST_CONNECTIONS_SQL = """
    WITH RECURSIVE route_days AS (
        SELECT origin_city, dest_city,
            coalesce(ceil(avg(actual_days) FILTER (actual_days > 0)), any_value(avg_days))::BIGINT AS days
        FROM routes LEFT JOIN shipments USING (route_id) WHERE origin_city <> dest_city GROUP BY route_id, 1, 2),
    direct AS (SELECT origin_city, dest_city, min(days) AS direct_days FROM route_days WHERE days > 0 GROUP BY ALL),
    walks AS (
        SELECT origin_city, dest_city, direct_days AS total_days, 1 AS legs FROM direct
        UNION ALL
        SELECT w.origin_city, d.dest_city, min(w.total_days + d.direct_days), w.legs + 1
        FROM walks w JOIN direct d ON d.origin_city = w.dest_city AND d.dest_city <> w.origin_city
        WHERE w.legs < (SELECT count(DISTINCT dest_city) FROM direct) GROUP BY 1, 2, 4)
    SELECT DISTINCT ON (origin_city, dest_city) origin_city, dest_city, total_days, legs, direct_days
    FROM walks LEFT JOIN direct USING (origin_city, dest_city) ORDER BY total_days, legs"""


def approx_route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of transit days and delayed order values per route, for sizing buffers."""
    return sketches.approx_route_percentiles(read_table(spark, data_dir, "shipments"))
