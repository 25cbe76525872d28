"""Load CSV feeds into typed tables and run data quality checks on existing tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shiprisk.concurrency import map_concurrently
from shiprisk.operators import loading, quality
from shiprisk.operators.joins import lookup_join
from shiprisk.operators.network import LANE
from shiprisk.schemas import PRIMARY_KEYS, TABLE_SCHEMAS, MAX_STRING_LENGTHS
from shiprisk.sources.catalog import register_external_tables
from shiprisk.sources.csv_feeds import load_feed, quarantine_invalid_lines, read_feed
from shiprisk.sources.csv_parsing import filter_valid_lines, flag_missing_key
from shiprisk.sources.filesystem import create_directory
from shiprisk.sources.scratch import resolve_output_dir, stage
from shiprisk.sources.tables import (
    FreightTables,
    read_freight_tables,
    read_table,
    get_table_path,
    write_table,
)
from shiprisk.sql_fragments import valid_rows_sql, parsed_lines_sql


def read_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the shipment CSV feed into typed rows, quarantining malformed lines and unexpected headers."""
    return load_feed(
        spark,
        data_dir,
        "shipments",
        resolve_output_dir(spark, output_dir, "read_shipments"),
    )


def read_suppliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the supplier CSV feed into typed rows, quarantining malformed lines and unexpected headers."""
    return load_feed(
        spark,
        data_dir,
        "suppliers",
        resolve_output_dir(spark, output_dir, "read_suppliers"),
    )


def read_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the route CSV feed into typed rows, quarantining malformed lines and unexpected headers."""
    return load_feed(
        spark, data_dir, "routes", resolve_output_dir(spark, output_dir, "read_routes")
    )


DELIVERED_SHIPMENTS_SQL = valid_rows_sql("shipment_csv", "shipments")
DELIVERED_SUPPLIERS_SQL = valid_rows_sql("supplier_csv", "suppliers")
DELIVERED_ROUTES_SQL = valid_rows_sql("route_csv", "routes")


def load_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV feeds into three typed tables, regardless of the column order in each file.

    Unlike :func:`create_tables`, this does not enforce key or length constraints. Malformed lines and files with
    missing columns are written to ``output_dir/quarantine``. ``output_dir`` can then be used as a ``data_dir``.
    Returns every loaded shipment enriched with its main supplier and route attributes, which are null if unmatched.
    """
    output_dir = resolve_output_dir(spark, output_dir, "load_delivery")

    def load_table(table: str) -> DataFrame:
        return write_table(
            load_feed(spark, data_dir, table, output_dir),
            output_dir,
            f"{table}.parquet",
        )

    shipments, suppliers, routes = map_concurrently(
        spark, load_table, FreightTables._fields
    ).values()
    supplier_cols = ["country", "reliability_score", "tier"]
    route_cols = [*LANE, "distance_km", "toll_cost"]
    with_routes = lookup_join(
        shipments, routes.select("route_id", *route_cols), "route_id", "left"
    )
    enriched = lookup_join(
        with_routes,
        suppliers.select("supplier_id", *supplier_cols),
        "supplier_id",
        "left",
    )
    return enriched.select(*shipments.columns, *supplier_cols, *route_cols)


DESCRIBED_DELIVERY_SQL = f"""
    SELECT s.*, country, reliability_score, tier, origin_city, dest_city, distance_km, toll_cost
    FROM ({DELIVERED_SHIPMENTS_SQL}) s LEFT JOIN ({DELIVERED_SUPPLIERS_SQL}) USING (supplier_id)
    LEFT JOIN ({DELIVERED_ROUTES_SQL}) USING (route_id)"""


def create_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the three typed tables in ``output_dir`` and load the CSV feeds, enforcing key and length constraints.

    A line is rejected with the first reason that applies: malformed line, null primary key, string too long, reference
    to a supplier or route that was not loaded, or duplicate key of an earlier accepted line. Rejected lines are written
    to ``output_dir/quarantine``. The tables are overwritten, so reruns are idempotent, and ``output_dir`` can then be
    used as the ``data_dir`` of any report. Returns line counts by table and outcome.
    """
    output_dir = resolve_output_dir(spark, output_dir, "create_tables")
    for table in FreightTables._fields:
        create_directory(spark, get_table_path(output_dir, table))
    names = register_external_tables(spark, output_dir, output_dir, database)
    feeds = map_concurrently(
        spark, lambda table: read_feed(spark, data_dir, table, keep_text=True), names
    )

    def load_table(table: str, **parent_tables: DataFrame) -> DataFrame:
        lines = _validate_lines(feeds[table], table, parent_tables)
        filter_valid_lines(lines).select(*TABLE_SCHEMAS[table].names).write.insertInto(
            names[table], overwrite=True
        )
        return loading.count_outcomes(
            spark.table(names[table]),
            quarantine_invalid_lines(lines, output_dir, table),
            table,
        )

    dimension_counts = map_concurrently(spark, load_table, ["suppliers", "routes"])
    shipment_counts = load_table(
        "shipments",
        route_id=spark.table(names["routes"]),
        supplier_id=spark.table(names["suppliers"]),
    )
    return reduce(DataFrame.union, [shipment_counts, *dimension_counts.values()])


def _validate_lines(
    lines: DataFrame, table: str, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    key = PRIMARY_KEYS[table]
    lines = loading.reject_long_text(flag_missing_key(lines, key), table)
    for foreign_key, parent in parent_tables.items():
        lines = loading.reject_orphans(lines, parent, foreign_key)
    return loading.reject_duplicates(
        lines, stage(loading.repeated_keys(lines, key), "repeated-keys"), key
    )


def _build_load_outcomes_sql(
    source: str, table: str, too_long_predicate: str, orphan_predicate: str = "false"
) -> str:
    key = PRIMARY_KEYS[table]
    return f"""
        SELECT '{table}' AS table_name, {key} AS id,
            row_number() OVER (PARTITION BY {key}, fault ORDER BY line_id) = 1 AS is_first,
            coalesce(fault, if(is_first, 'loaded', 'duplicate_key')) AS outcome
        FROM (SELECT *, CASE WHEN NOT good THEN 'malformed' WHEN {key} IS NULL THEN 'null_key'
                  WHEN {too_long_predicate} THEN 'too_long' WHEN {orphan_predicate} THEN 'orphan' END AS fault
              FROM ({parsed_lines_sql(source, table)}))"""


_SUPPLIER_OUTCOMES_SQL = _build_load_outcomes_sql(
    "supplier_csv",
    "suppliers",
    "length(supplier_name) > 30 OR length(country) > 20 OR length(category) > 30 OR length(tier) > 10",
)
_ROUTE_OUTCOMES_SQL = _build_load_outcomes_sql(
    "route_csv",
    "routes",
    "length(origin_city) > 30 OR length(dest_city) > 30 OR length(transport_mode) > 10",
)
_SHIPMENT_OUTCOMES_SQL = _build_load_outcomes_sql(
    "shipment_csv",
    "shipments",
    "length(product_category) > 30 OR length(transport_mode) > 10",
    """supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM supplier_lines WHERE outcome = 'loaded')
        OR route_id IS NOT NULL AND route_id NOT IN (SELECT id FROM route_lines WHERE outcome = 'loaded')""",
)
LOAD_OUTCOMES_SQL = f"""
    WITH supplier_lines AS ({_SUPPLIER_OUTCOMES_SQL}), route_lines AS ({_ROUTE_OUTCOMES_SQL}),
    all_lines AS (FROM supplier_lines UNION ALL FROM route_lines UNION ALL {_SHIPMENT_OUTCOMES_SQL}),
    cells AS (
        SELECT table_name, unnest(['malformed', 'null_key', 'too_long', 'orphan', 'duplicate_key', 'loaded']) AS outcome
        FROM unnest(['shipments', 'suppliers', 'routes']) names(table_name))
    SELECT table_name, outcome, count(all_lines.outcome) AS line_count
    FROM cells LEFT JOIN all_lines USING (table_name, outcome) GROUP BY ALL"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, foreign key and string length violations in the three tables."""
    return quality.check_constraints(*read_freight_tables(spark, data_dir))


CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, {count_expr} AS violations FROM {table}"
    for table, rule, column, count_expr in [
        *(
            (name, "null_key", key, f"count(*) - count({key})")
            for name, key in PRIMARY_KEYS.items()
        ),
        *(
            (name, "duplicate_key", key, f"count({key}) - count(DISTINCT {key})")
            for name, key in PRIMARY_KEYS.items()
        ),
        *(
            (
                "shipments",
                "orphan",
                key,
                f"count({key}) FILTER ({key} NOT IN (SELECT {key} FROM {parent}))",
            )
            for key, parent in [("supplier_id", "suppliers"), ("route_id", "routes")]
        ),
        *(
            (
                table,
                "too_long",
                column,
                f"count(*) FILTER (length({column}) > {max_length})",
            )
            for table, max_lengths in MAX_STRING_LENGTHS.items()
            for column, max_length in max_lengths.items()
        ),
    ]
)


def outcome_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with inconsistent labels, day counts or flags. Reports and models do not validate these."""
    return quality.check_outcome_consistency(read_table(spark, data_dir, "shipments"))


INCONSISTENT_OUTCOMES_SQL = """
    SELECT DISTINCT shipment_id, rule, supplier_id, expected_days, actual_days, delay_days, is_delayed
    FROM shipments, LATERAL (VALUES
        ('bad_flag', is_delayed NOT IN (0, 1) OR weather_risk NOT IN (0, 1) OR port_congestion NOT IN (0, 1)
            OR supplier_issue NOT IN (0, 1) OR demand_spike NOT IN (0, 1)),
        ('label_vs_delay', is_delayed IN (0, 1) AND (is_delayed = 1) <> (delay_days > 0)),
        ('delay_vs_days', actual_days IS NOT NULL AND expected_days IS NOT NULL
            AND delay_days <> greatest(0, actual_days::BIGINT - expected_days))) rules(rule, broken)
    WHERE broken"""
