"""Shared SQL fragments for the DuckDB reference queries. They are run by the tests only, never by Spark."""

from shiprisk.schemas import SHIPMENTS_SCHEMA, TABLE_SCHEMAS

ENRICHED_SQL = """
    SELECT s.*, u.reliability_score, u.country, u.tier, u.category, r.distance_km, r.avg_days
    FROM shipments s JOIN suppliers u USING (supplier_id) JOIN routes r USING (route_id)"""

VALID_FORECASTS_SQL = (
    "SELECT * FROM past_forecasts WHERE is_delayed IN (0, 1) AND score BETWEEN 0 AND 1"
)

ORDER_MONTH_SQL = "strftime(order_date, '%Y-%m')"

DELAYED_COUNT_SQL = "count(*) FILTER (is_delayed = 1)"

RISK_LEVEL_SQL = """CASE WHEN score <= 0 OR score > 1 THEN NULL WHEN score <= 0.3 THEN 'Low'
    WHEN score <= 0.6 THEN 'Medium' WHEN score <= 1 THEN 'High' END"""

# Append to a shipments table in a FROM clause to unpivot the flags into one row per shipment and risk factor.
UNPIVOT_FACTORS_SQL = """, LATERAL (VALUES (1, 'weather_risk', weather_risk), (2, 'port_congestion', port_congestion),
    (3, 'supplier_issue', supplier_issue), (4, 'demand_spike', demand_spike)) f(place, factor, flag)"""

APPLY_SHIPMENT_UPDATES_SQL = f"""
    SELECT DISTINCT * FROM shipments WHERE shipment_id NOT IN (SELECT shipment_id FROM shipment_updates)
    UNION ALL
    SELECT {", ".join(SHIPMENTS_SCHEMA.names)}
    FROM (SELECT DISTINCT ON (shipment_id) * FROM shipment_updates ORDER BY changed_at DESC, update_id DESC)
    WHERE change_type <> 'cancel'"""


def ratio_half_up_sql(numerator: str, denominator: str, digits: int = 1) -> str:
    """Return SQL for the ratio of two integers, using exact half-up rounding (ties away from zero)."""
    scaled = f"abs({numerator})::HUGEINT * {10**digits}"
    divisor = f"nullif({denominator}, 0)"
    rounded = (
        f"({scaled} // {divisor} + (2 * ({scaled} % {divisor}) >= {divisor})::INT)"
    )
    return f"((sign({numerator}) * {rounded})::DOUBLE / {10**digits})"


def round_half_even_sql(value: str, digits: int = 1) -> str:
    """Return SQL that scales a double by ``10**digits``, rounds half to even and scales it back."""
    return f"(round_even(({value}) * {10**digits}, 0) / {10**digits})"


def risk_flag(delayed: str, total: str) -> str:
    """Return SQL for the supplier risk flag, given ``delayed`` out of ``total`` shipments."""
    return f"""CASE WHEN 100 * {delayed} > 40 * {total} THEN '🔴 HIGH RISK'
        WHEN 100 * {delayed} > 25 * {total} THEN '🟡 MEDIUM RISK' ELSE '🟢 LOW RISK' END"""


def grouped_auc_sql(group_keys: str, forecasts_sql: str = VALID_FORECASTS_SQL) -> str:
    """Return SQL for the label counts and AUC per group, using the rank-sum formula."""
    return f"""
    SELECT {group_keys}, {DELAYED_COUNT_SQL} AS delayed, count(*) FILTER (is_delayed = 0) AS on_time,
        (sum(mid_rank) FILTER (is_delayed = 1) - delayed * (delayed + 1) / 2) / nullif(delayed * on_time, 0) AS auc
    FROM (SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mid_rank
          FROM ({forecasts_sql}) WINDOW ranked AS (PARTITION BY {group_keys} ORDER BY score))
    GROUP BY {group_keys}"""


def parsed_lines_sql(archive: str, table: str) -> str:
    """Return SQL that parses archived CSV data lines into ``line_id``, typed columns and a ``good`` validity flag."""
    patterns = {
        "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
        "int": "-?[0-9]+",
        "bigint": "-?[0-9]+",
    }
    columns = []
    checks = [
        f"len(fields) = {len(TABLE_SCHEMAS[table])}",
        "array_to_string(pieces, '') = line || ','",
    ]
    for position, field in enumerate(TABLE_SCHEMAS[table], start=1):
        text = f"fields[{position}]"
        sql_type = field.dataType.simpleString()
        columns.append(f"try_cast({text} AS {sql_type}) AS {field.name}")
        if sql_type != "string":
            pattern = (
                patterns.get(sql_type)
                or f"-?[0-9]+([.][0-9]{{1,{field.dataType.scale}}})?"
            )
            checks.append(
                f"({text} IS NULL OR regexp_full_match({text}, '{pattern}') AND {field.name} IS NOT NULL)"
            )
    return f"""
    SELECT line_id, {", ".join(columns)}, {" AND ".join(checks)} AS good
    FROM (SELECT *, regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]+("[^",]*"[^",]*)*|),') AS pieces,
              [nullif(if(p[1] = '"', replace(p[2:-3], '""', '"'), left(p, -1)), '') FOR p IN pieces] AS fields
          FROM {archive} WHERE line_no <> 1 AND line <> '')"""


def valid_rows_sql(archive: str, table: str) -> str:
    """Return SQL that selects an archive's valid lines as typed rows."""
    return f"SELECT * EXCLUDE (line_id, good) FROM ({parsed_lines_sql(archive, table)}) WHERE good"
