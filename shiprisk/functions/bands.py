"""Low, medium and high risk bands for delay rates and delay probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay percentage thresholds (exclusive) for the medium and high bands, and the band labels.
MEDIUM_RATE_PCT, HIGH_RATE_PCT = 25, 40
RISK_FLAGS = ("🟢 LOW RISK", "🟡 MEDIUM RISK", "🔴 HIGH RISK")
SEVERITIES = ("low", "medium", "high")

# Delay probability thresholds (exclusive) for the medium and high risk levels, and the level labels.
MEDIUM_RISK_PROBABILITY = 0.3
HIGH_RISK_PROBABILITY = 0.6
RISK_EDGES = (0.0, MEDIUM_RISK_PROBABILITY, HIGH_RISK_PROBABILITY, 1.0)
RISK_LEVELS = ("Low", "Medium", "High")


def rate_band(
    rate_pct: Column, medium: float = MEDIUM_RATE_PCT, high: float = HIGH_RATE_PCT
) -> Column:
    """Return the band index: 2 above ``high``, 1 above ``medium``, otherwise 0 (including null)."""
    return F.when(rate_pct > high, 2).when(rate_pct > medium, 1).otherwise(0)


def supplier_risk_flag(
    rate_pct: Column, medium: float = MEDIUM_RATE_PCT, high: float = HIGH_RATE_PCT
) -> Column:
    """Map a supplier's delay percentage to the risk flag shown in reports."""
    return F.get(F.lit(list(RISK_FLAGS)), rate_band(rate_pct, medium, high))


def severity(
    rate_pct: Column, medium: float = MEDIUM_RATE_PCT, high: float = HIGH_RATE_PCT
) -> Column:
    """Map a delay percentage to the severity label used for dashboard colours."""
    return F.get(F.lit(list(SEVERITIES)), rate_band(rate_pct, medium, high))


def risk_level(probability: Column, edges: Sequence[float] = RISK_EDGES) -> Column:
    """Bin a probability into Low, Medium or High. Bins are right-closed, so 0 and out-of-range values return null."""
    bins = zip(RISK_LEVELS, edges[:-1], edges[1:], strict=True)
    return F.coalesce(
        *(
            F.when((probability > low) & (probability <= high), name)
            for name, low, high in bins
        )
    )
