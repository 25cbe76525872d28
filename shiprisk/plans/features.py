"""Feature engineering steps, each exposed as a query so its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from shiprisk.ml import drift, encoding, features, scaling, splitting
from shiprisk.operators import enrichment
from shiprisk.operators.joins import lookup_join
from shiprisk.plans.analyst import enrich_shipments
from shiprisk.sources.scratch import checkpoint
from shiprisk.sources.tables import read_freight_tables, read_table, read_tables
from shiprisk.sql_fragments import ENRICHED_SQL

_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({ENRICHED_SQL})"

_DERIVED_COLUMNS_SQL = """
    month(order_date)::INT AS month, quarter(order_date)::INT AS quarter, (isodow(order_date) - 1)::INT AS day_of_week,
    if(quarter(order_date) = 4, 1, 0) AS is_peak_season,
    order_value::DOUBLE / if(weight_kg < 0.1, 0.1, weight_kg)::DOUBLE AS value_per_kg,
    expected_days::BIGINT - avg_days AS days_buffer"""


def enrich_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join planned shipments with supplier and route attributes, dropping unmatched shipments."""
    bookings = read_table(spark, data_dir, "planned_shipments")
    return enrichment.enrich_shipments(read_freight_tables(spark, data_dir, bookings))


ENRICHED_BOOKINGS_SQL = ENRICHED_SQL.replace("FROM shipments", "FROM planned_shipments")


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar, peak-season, value-density and schedule-slack features per shipment, preserving nulls."""
    return features.derived_features(enrich_shipments(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month, quarter and day of week from each shipment's order date."""
    return features.derived_features(
        read_table(spark, data_dir, "shipments"), "month", "quarter", "day_of_week"
    )


def is_peak_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shipments ordered between October and December."""
    return features.derived_features(
        read_table(spark, data_dir, "shipments"), "is_peak_season"
    )


def value_per_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipment's order value per kilogram."""
    return features.derived_features(
        read_table(spark, data_dir, "shipments"), "value_per_kg"
    )


def days_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipment's schedule slack as expected days minus the route average; null for unmatched routes."""
    shipments, routes = read_tables(spark, data_dir, "shipments", "routes")
    shipments_with_routes = lookup_join(
        shipments, routes.select("route_id", "avg_days"), "route_id", "left"
    )
    return features.derived_features(shipments_with_routes, "days_buffer")


DERIVED_FEATURES_SQL = (
    f"SELECT shipment_id, {_DERIVED_COLUMNS_SQL} FROM ({_DISTINCT_SQL})"
)
_OF_EVERY_SHIPMENT_SQL = f"""
    SELECT DISTINCT shipment_id, {_DERIVED_COLUMNS_SQL} FROM shipments LEFT JOIN routes USING (route_id)"""
CALENDAR_FEATURES_SQL = (
    f"SELECT shipment_id, month, quarter, day_of_week FROM ({_OF_EVERY_SHIPMENT_SQL})"
)
IS_PEAK_SEASON_SQL = (
    f"SELECT shipment_id, is_peak_season FROM ({_OF_EVERY_SHIPMENT_SQL})"
)
VALUE_PER_KG_SQL = f"SELECT shipment_id, value_per_kg FROM ({_OF_EVERY_SHIPMENT_SQL})"
DAYS_BUFFER_SQL = f"SELECT shipment_id, days_buffer FROM ({_OF_EVERY_SHIPMENT_SQL})"


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal encodings of the four categorical features."""
    return encoding.encode_categories(read_freight_tables(spark, data_dir))


CATEGORY_CODES_SQL = f"""
    SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)::INT AS code,
        count(*) AS shipments
    FROM ({_DISTINCT_SQL}), LATERAL (VALUES ('transport_enc', transport_mode), ('tier_enc', tier),
        ('country_enc', country), ('category_enc', product_category)) coded(feature, value)
    GROUP BY feature, value"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 19 numeric model features and the label for each valid shipment."""
    tables = read_freight_tables(spark, data_dir)
    return features.feature_matrix(tables, encoding.Codebook.learn(tables))


def _build_features_sql(enriched_sql: str, extra_columns: str = "") -> str:
    encoded_cols = ", ".join(
        f"""(SELECT coalesce(min(code) FILTER (value = e.{source_col}), count(value)) FROM codes
            WHERE feature = '{feature}') AS {feature}"""
        for feature, source_col in encoding.CODED_FEATURES.items()
    )
    feature_cols = ", ".join(
        f"coalesce({name}::DOUBLE, 0) AS {name}" for name in features.FEATURES
    )
    return f"""
    WITH codes AS ({CATEGORY_CODES_SQL})
    SELECT shipment_id, {feature_cols} {extra_columns} FROM (SELECT *, {_DERIVED_COLUMNS_SQL}, {encoded_cols} FROM ({enriched_sql}) e)"""


FEATURE_MATRIX_SQL = _build_features_sql(
    f"{_DISTINCT_SQL} WHERE is_delayed IN (0, 1)", ", is_delayed"
)


def _read_shipment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.shipment_labels(
        enrichment.enrich_labelled(read_freight_tables(spark, data_dir))
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic, stratified 80/20 train/test split with five stratified folds of the training set."""
    return splitting.stratified_split(
        checkpoint(_read_shipment_labels(spark, data_dir))
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so that delayed and on-time training rows have equal total weight."""
    return splitting.class_weights(_read_shipment_labels(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
    WITH labels AS (
        SELECT is_delayed, count(*) AS size, sum(count(*)) OVER () AS total
        FROM ({_DISTINCT_SQL}) WHERE is_delayed IN (0, 1) GROUP BY is_delayed),
    shares AS (
        SELECT *, (total + 4) // 5 AS held, held * size // total AS share, held * size % total AS remainder
        FROM labels),
    training AS (
        SELECT is_delayed, (size - share
            - (row_number() OVER (ORDER BY remainder DESC, is_delayed) <= held - sum(share) OVER ())::INT) AS kept
        FROM shares)
    SELECT is_delayed, kept::BIGINT AS train_rows, sum(kept) OVER () / (2 * kept) AS weight
    FROM training WHERE kept > 0"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize historical features to zero mean and unit variance, and apply the same scaling to bookings."""
    return scaling.standardize(
        read_freight_tables(spark, data_dir), enrich_bookings(spark, data_dir)
    )


_SCALED_SQL = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM past))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM past) AS {name}"""
    for name in features.FEATURES
)
STANDARDIZED_FEATURES_SQL = f"""
    WITH past AS ({FEATURE_MATRIX_SQL}),
    booked AS ({_build_features_sql(f"SELECT DISTINCT * FROM ({ENRICHED_BOOKINGS_SQL})")})
    SELECT source, shipment_id, {_SCALED_SQL}
    FROM (SELECT 'train' AS source, * FROM past UNION ALL BY NAME SELECT 'planned' AS source, * FROM booked)
    WHERE EXISTS (FROM past)"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between training data and bookings using the population stability index (PSI)."""
    return drift.feature_drift(
        read_freight_tables(spark, data_dir), enrich_bookings(spark, data_dir)
    )


FEATURE_DRIFT_SQL = f"""
    WITH past AS ({FEATURE_MATRIX_SQL}),
    booked AS ({_build_features_sql(f"SELECT DISTINCT * FROM ({ENRICHED_BOOKINGS_SQL})")}),
    cells AS (
        FROM (SELECT *, true AS is_past FROM past UNION ALL BY NAME SELECT *, false AS is_past FROM booked)
        UNPIVOT (value FOR feature IN ({", ".join(features.FEATURES)}))),
    sorted AS (SELECT feature, list(value ORDER BY value) AS known FROM cells WHERE is_past GROUP BY feature),
    cut AS (SELECT feature, list_distinct([known[(j * len(known) + 9) // 10] FOR j IN range(1, 10)]) AS cuts
            FROM sorted),
    binned AS (
        SELECT feature, len(cuts) + 1 AS parts,
            if(ends_with(feature, '_enc'), value, len([c FOR c IN cuts IF c < value])) AS bin,
            count(*) FILTER (is_past) AS train, count(*) FILTER (NOT is_past) AS planned,
            greatest(train / (SELECT count(*) FROM past), 0.0001) AS t,
            greatest(planned / (SELECT count(*) FROM booked), 0.0001) AS p
        FROM cells JOIN cut USING (feature) WHERE EXISTS (FROM booked) GROUP BY 1, 2, 3)
    SELECT feature, sum(train)::BIGINT AS train_rows, sum(planned)::BIGINT AS planned_rows,
        if(ends_with(feature, '_enc'), count(*), max(parts))::INT AS bins, sum((p - t) * ln(p / t)) AS psi
    FROM binned GROUP BY feature"""
