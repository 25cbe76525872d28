"""Helpers for forecast logs, which pair each shipment's predicted score with its actual outcome.

Every evaluation operator expects the columns ``model``, ``score`` and ``is_delayed``, whether the scores come from
this library's classifiers or from an external model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.functions.outcomes import is_labelled, is_late, late_count


def filter_evaluable(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts with a known outcome and a score in [0, 1]."""
    return forecasts.filter(is_labelled() & F.col("score").between(0, 1))


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count ``delayed`` and ``on_time`` rows among evaluable forecasts."""
    return [late_count().alias("delayed"), F.count_if(~is_late()).alias("on_time")]
