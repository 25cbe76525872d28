"""Predicates and aggregates for shipment delays and their cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holding cost per shipment per day of delay.
COST_PER_DAY = 50

# A shipment is predicted late when its score is strictly above this probability.
DECISION_THRESHOLD = 0.5

# Display names for labels 0 and 1.
ON_TIME, DELAYED = "On-Time", "Delayed"


def is_late() -> Column:
    """Return whether the shipment is labelled late."""
    return F.col("is_delayed") == 1


def is_labelled() -> Column:
    """Return whether the shipment has a valid label: 0 (on time) or 1 (late)."""
    return F.col("is_delayed").isin(0, 1)


def is_predicted_late(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return whether the score is strictly above the decision threshold."""
    return score > threshold


def late_count() -> Column:
    """Count the late rows in a group."""
    return F.count_if(is_late())


def late_sum(column: str) -> Column:
    """Sum ``column`` over the late rows in a group, returning null if there are no non-null values."""
    return F.sum(F.when(is_late(), F.col(column)))


def late_percent_where(condition: Column) -> Column:
    """Return the unrounded late percentage of a group's rows matching ``condition``, ignoring null labels."""
    return F.avg(F.when(condition, F.col("is_delayed"))) * 100


def holding_cost(cost_per_day: int = COST_PER_DAY) -> Column:
    """Sum the holding cost of the late rows in a group, returning null if none has a ``delay_days`` value."""
    return late_sum("delay_days") * cost_per_day


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, for sums over empty or all-null input."""
    return F.coalesce(value, F.lit(0))
