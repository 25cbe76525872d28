"""Calendar expressions.

Monthly reports group by the :func:`month_start` date and apply :func:`month_label` after aggregation to avoid
formatting a string for every shipment.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Peak season: October to December.
PEAK_MONTHS = (10, 11, 12)


def month_start(date: Column | str = "order_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def month_number(date: Column | str) -> Column:
    """Return an integer month index that is consecutive across years."""
    return F.year(date) * 12 + F.month(date)


def calendar_features(date: Column | str = "order_date") -> dict[str, Column]:
    """Return ``month`` (1 to 12), ``quarter`` (1 to 4) and ``day_of_week`` (Monday is 0) for ``withColumns``."""
    return {
        "month": F.month(date),
        "quarter": F.quarter(date),
        "day_of_week": F.weekday(date),
    }


def is_peak_season(
    date: Column | str = "order_date", months: Sequence[int] = PEAK_MONTHS
) -> Column:
    """Return 1 for a date in the peak season, otherwise 0 (including null dates)."""
    return F.when(F.month(date).isin(*months), 1).otherwise(0)
