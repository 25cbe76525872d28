"""Cargo and schedule metrics for shipments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower weights, including zero and negative values, are clamped to this minimum.
MIN_WEIGHT_KG = 0.1


def value_per_kg(
    order_value: Column, weight_kg: Column, min_weight: float = MIN_WEIGHT_KG
) -> Column:
    """Return order value per kg, or null for a null weight (which ``greatest`` would silently clamp to the minimum)."""
    weight = weight_kg.cast("double")
    return order_value.cast("double") / F.when(
        weight < min_weight, min_weight
    ).otherwise(weight)


def days_buffer(expected_days: Column, route_days: Column) -> Column:
    """Return schedule slack: expected days minus the route's typical days. Negative means an optimistic estimate."""
    return expected_days.cast("bigint") - route_days
