from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor

import numpy as np
from pyspark.sql import functions as F

from shiprisk.functions.bands import risk_level, severity, supplier_risk_flag
from shiprisk.functions.cargo import days_buffer, value_per_kg
from shiprisk.functions.dates import calendar_features, is_peak_season
from shiprisk.functions.rounding import percent_half_up, ratio_half_up, round_half_even
from shiprisk.sources.tables import create_local_df
from tests.support import rows


def evaluate_expression(spark, schema, inputs, expression):
    return [
        value for (value,) in rows(create_local_df(spark, inputs, schema), expression)
    ]


def exact_percent(numerator, denominator):
    tenths = floor(Fraction(1000 * abs(numerator), denominator) + Fraction(1, 2))
    return (tenths if numerator >= 0 else -tenths) / 10


def test_half_up_and_half_even_rounding_on_small_ratios(spark):
    pairs = [
        (numerator, denominator)
        for denominator in range(1, 90)
        for numerator in range(-denominator, denominator + 1)
    ]
    numerator = F.col("part")
    denominator = F.col("count")
    half_up = evaluate_expression(
        spark,
        "part bigint, count bigint",
        pairs,
        percent_half_up(numerator, denominator),
    )
    half_even = evaluate_expression(
        spark,
        "part bigint, count bigint",
        pairs,
        round_half_even(numerator / denominator * 100, 1),
    )
    assert half_up == [exact_percent(*pair) for pair in pairs]
    assert half_even == [np.round(a / b * 100, 1) for a, b in pairs]
    assert (half_up[pairs.index((5, 16))], half_even[pairs.index((5, 16))]) == (
        31.3,
        31.2,
    )
    assert (half_up[pairs.index((23, 80))], half_even[pairs.index((23, 80))]) == (
        28.8,
        28.7,
    )


def test_half_up_is_exact_beyond_double_precision(spark):
    count = 4 * 10**15
    sums = [
        (Decimal(count) * Decimal("1000.5") - Decimal("0.01"), count),
        (Decimal(count) * Decimal("1000.5"), count),
    ]
    mean = ratio_half_up(F.col("total"), F.col("count"), 0)
    assert evaluate_expression(
        spark, "total decimal(22,2), count bigint", [*sums, (Decimal(1), 0)], mean
    ) == [1000, 1001, None]


def test_rate_bands_exclude_lower_bound(spark):
    rates = [(25.0,), (25.01,), (40.0,), (40.04,), (None,)]
    assert evaluate_expression(
        spark, "rate double", rates, severity(F.col("rate"))
    ) == ["low", "medium", "medium", "high", "low"]
    flags = evaluate_expression(
        spark, "rate double", rates[2:], supplier_risk_flag(F.col("rate"))
    )
    assert flags == ["🟡 MEDIUM RISK", "🔴 HIGH RISK", "🟢 LOW RISK"]


def test_risk_levels_include_upper_bound(spark):
    scores = [(0.0,), (0.3,), (0.6,), (1.0,), (1.1,), (float("nan"),), (None,)]
    assert evaluate_expression(spark, "p double", scores, risk_level(F.col("p"))) == [
        None,
        "Low",
        "Medium",
        "High",
        *[None] * 3,
    ]


def test_value_per_kg_clamps_low_weights_and_propagates_nulls(spark):
    weights = [(0.0,), (-5.0,), (2.0,), (None,)]
    assert evaluate_expression(
        spark, "kg double", weights, value_per_kg(F.lit(100), F.col("kg"))
    ) == [1000, 1000, 50, None]


def test_days_buffer_does_not_overflow(spark):
    days = [(2**31 - 1, -5), (3, 5), (None, 5)]
    assert evaluate_expression(
        spark, "a int, b int", days, days_buffer(F.col("a"), F.col("b"))
    ) == [2**31 + 4, -2, None]


def test_week_starts_on_monday_and_peak_season_starts_in_october(spark):
    dates = create_local_df(
        spark, [(date(2023, 1, 2),), (date(2023, 10, 1),), (None,)], "order_date date"
    )
    features = rows(dates, *calendar_features().values(), is_peak_season())
    assert features == [(1, 1, 0, 0), (10, 4, 6, 1), (None, None, None, 0)]
