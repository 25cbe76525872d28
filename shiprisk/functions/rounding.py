"""Half-up and half-even rounding for reports.

Warehouse reports round exact ratios half-up (ties away from zero), as SQL databases do. Analyst reports round doubles
half-even, as dataframe libraries do. Results can differ: 5 of 16 is 31.3% with half-up and 31.2% with half-even.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, count: Column, digits: int) -> Column:
    """Return ``numerator / count`` as a double rounded half-up to ``digits`` decimals, or null if ``count`` is 0.

    The numerator must be an integer or a monetary amount. Integer division keeps the result exact, whereas rounding a
    quotient would round twice.
    """
    scaled = numerator.cast("decimal(28,2)") * (2 * 10**digits)
    rounding_offset = F.when(numerator < 0, -count).otherwise(count)
    return (
        F.when(count > 0, F.call_function("div", scaled + rounding_offset, 2 * count))
        / 10**digits
    )


def percent_half_up(numerator: Column, count: Column) -> Column:
    """Return ``numerator`` as a percentage of ``count``, rounded half-up to one decimal."""
    return ratio_half_up(100 * numerator, count, 1)


def mean_half_up(value: Column | str, digits: int = 1) -> Column:
    """Return the mean of the non-null values in a group, rounded half-up to ``digits`` decimals."""
    return ratio_half_up(F.sum(value), F.count(value), digits)


def round_half_even(value: Column, digits: int) -> Column:
    """Scale a double by ``10 ** digits``, round half-even to an integer and scale back."""
    return F.rint(value * 10**digits) / 10**digits
