"""Explicit schemas and constraints for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Binary (0/1) risk indicators that are known before a shipment is dispatched.
RISK_FACTORS = ("weather_risk", "port_congestion", "supplier_issue", "demand_spike")

# The columns that are known only after a shipment has arrived.
OUTCOME_COLUMNS = ("actual_days", "delay_days", "is_delayed")

# The shipment attributes shown to planners alongside the risk score.
SHIPMENT_DETAIL_COLUMNS = (
    "shipment_id",
    "supplier_id",
    "transport_mode",
    "order_value",
    "expected_days",
)

# The data type for sums of order values.
MONEY_TOTAL_TYPE = DecimalType(22, 2)

SHIPMENTS_SCHEMA = build_schema(
    shipment_id=LongType(),
    order_date=DateType(),
    supplier_id=LongType(),
    route_id=LongType(),
    product_category=StringType(),
    order_value=DecimalType(12, 2),
    weight_kg=DecimalType(10, 1),
    expected_days=IntegerType(),
    actual_days=IntegerType(),
    delay_days=IntegerType(),
    is_delayed=IntegerType(),
    weather_risk=IntegerType(),
    port_congestion=IntegerType(),
    supplier_issue=IntegerType(),
    demand_spike=IntegerType(),
    transport_mode=StringType(),
)

SUPPLIERS_SCHEMA = build_schema(
    supplier_id=LongType(),
    supplier_name=StringType(),
    country=StringType(),
    reliability_score=DecimalType(4, 2),
    avg_lead_days=IntegerType(),
    category=StringType(),
    tier=StringType(),
)

SUPPLIER_RATINGS_SCHEMA = build_schema(
    rating_id=LongType(),
    supplier_id=LongType(),
    valid_from=DateType(),
    reliability_score=DecimalType(4, 2),
)

ROUTES_SCHEMA = build_schema(
    route_id=LongType(),
    origin_city=StringType(),
    dest_city=StringType(),
    distance_km=IntegerType(),
    transport_mode=StringType(),
    avg_days=IntegerType(),
    toll_cost=IntegerType(),
)

PLANNED_SHIPMENTS_SCHEMA = StructType(
    [field for field in SHIPMENTS_SCHEMA if field.name not in OUTCOME_COLUMNS]
)

_CDC_METADATA_SCHEMA = build_schema(
    update_id=LongType(),
    change_type=StringType(),
    changed_at=TimestampType(),
    received_at=TimestampType(),
)
SHIPMENT_UPDATES_SCHEMA = StructType([*_CDC_METADATA_SCHEMA, *SHIPMENTS_SCHEMA])

PAST_FORECASTS_SCHEMA = build_schema(
    shipment_id=LongType(),
    model=StringType(),
    score=DoubleType(),
    order_date=DateType(),
    supplier_id=LongType(),
    transport_mode=StringType(),
    order_value=DecimalType(12, 2),
    expected_days=IntegerType(),
    delay_days=IntegerType(),
    is_delayed=IntegerType(),
)

CSV_LINES_SCHEMA = build_schema(
    line_id=LongType(), file_name=StringType(), line_no=IntegerType(), line=StringType()
)

TABLE_SCHEMAS = {
    "shipments": SHIPMENTS_SCHEMA,
    "suppliers": SUPPLIERS_SCHEMA,
    "supplier_ratings": SUPPLIER_RATINGS_SCHEMA,
    "routes": ROUTES_SCHEMA,
    "planned_shipments": PLANNED_SHIPMENTS_SCHEMA,
    "shipment_updates": SHIPMENT_UPDATES_SCHEMA,
    "past_forecasts": PAST_FORECASTS_SCHEMA,
    "shipment_csv": CSV_LINES_SCHEMA,
    "supplier_csv": CSV_LINES_SCHEMA,
    "route_csv": CSV_LINES_SCHEMA,
}

PRIMARY_KEYS = {
    "shipments": "shipment_id",
    "suppliers": "supplier_id",
    "routes": "route_id",
}

# The declared maximum length of each string column, in Unicode code points.
MAX_STRING_LENGTHS = {
    "shipments": {"product_category": 30, "transport_mode": 10},
    "suppliers": {"supplier_name": 30, "country": 20, "category": 30, "tier": 10},
    "routes": {"origin_city": 30, "dest_city": 30, "transport_mode": 10},
}
