"""Business rule parameters, configured once per run."""

from dataclasses import dataclass

from shiprisk.functions.bands import (
    HIGH_RATE_PCT,
    HIGH_RISK_PROBABILITY,
    MEDIUM_RATE_PCT,
    MEDIUM_RISK_PROBABILITY,
)
from shiprisk.functions.outcomes import COST_PER_DAY


@dataclass(frozen=True)
class BusinessRules:
    """The cost per day of delay, and the probability and delay rate thresholds above which risk is medium or high."""

    cost_per_day: int = COST_PER_DAY
    medium_risk: float = MEDIUM_RISK_PROBABILITY
    high_risk: float = HIGH_RISK_PROBABILITY
    medium_rate_pct: float = MEDIUM_RATE_PCT
    high_rate_pct: float = HIGH_RATE_PCT

    def __post_init__(self) -> None:
        if not 0 < self.medium_risk < self.high_risk < 1:
            raise ValueError(
                f"Risk edges must ascend between 0 and 1, unlike {self.medium_risk} and {self.high_risk}."
            )
        if not self.medium_rate_pct < self.high_rate_pct:
            raise ValueError(
                f"Flag limits must ascend, unlike {self.medium_rate_pct} and {self.high_rate_pct}."
            )

    @property
    def risk_edges(self) -> tuple[float, ...]:
        """The probability bin edges of the three risk levels."""
        return 0.0, self.medium_risk, self.high_risk, 1.0

    @property
    def flag_limits(self) -> tuple[float, float]:
        """The percentages that part the three supplier flags, and the three severities."""
        return self.medium_rate_pct, self.high_rate_pct


DEFAULT_RULES = BusinessRules()
