"""Delay analysis by risk factor combination, transport mode and season, plus a drill-down cube."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.dates import (
    PEAK_MONTHS,
    is_peak_season,
    month_label,
    month_start,
)
from shiprisk.functions.outcomes import (
    COST_PER_DAY,
    holding_cost,
    is_labelled,
    late_count,
    late_percent_where,
    late_sum,
    coalesce_zero,
)
from shiprisk.operators.joins import aggregate_lookup_join
from shiprisk.operators.reshape import explode_records
from shiprisk.schemas import MONEY_TOTAL_TYPE, RISK_FACTORS


def factor_combinations(
    shipments: DataFrame, cost_per_day: int = COST_PER_DAY
) -> DataFrame:
    """Return the delay rate, holding cost and relative risk (against no factors) per risk factor combination.

    Only rows whose label and four factors are all 0 or 1 are included, so there are at most 16 combinations.
    """
    valid_shipments = shipments.filter(is_labelled())
    for factor in RISK_FACTORS:
        valid_shipments = valid_shipments.filter(F.col(factor).isin(0, 1))
    baseline_rate = F.max(
        F.when(F.greatest(*RISK_FACTORS) == 0, F.col("delay_rate"))
    ).over(Window.partitionBy())
    return (
        valid_shipments.groupBy(*RISK_FACTORS)
        .agg(
            F.count("*").alias("shipments"),
            late_count().alias("delayed"),
            (late_count() / F.count("*")).alias("delay_rate"),
            coalesce_zero(holding_cost(cost_per_day)).alias("holding_cost"),
        )
        .withColumn("relative_risk", F.try_divide("delay_rate", baseline_rate))
    )


def mode_factor_lift(shipments: DataFrame) -> DataFrame:
    """Compare shipment counts and delay percentages with and without each risk factor, per transport mode."""
    measures = {
        factor: {
            "with_shipments": F.count_if(F.col(factor) == 1),
            "without_shipments": F.count_if(F.col(factor) == 0),
            "with_pct": late_percent_where(F.col(factor) == 1),
            "without_pct": late_percent_where(F.col(factor) == 0),
        }
        for factor in RISK_FACTORS
    }
    aggregates = [
        expr.alias(f"{factor}_{name}")
        for factor in measures
        for name, expr in measures[factor].items()
    ]
    per_factor = explode_records(
        {
            "factor": factor,
            **{name: F.col(f"{factor}_{name}") for name in measures[factor]},
        }
        for factor in measures
    )
    return (
        shipments.filter(is_labelled() & F.col("transport_mode").isNotNull())
        .groupBy("transport_mode")
        .agg(*aggregates)
        .select("transport_mode", per_factor)
        .withColumn("delta_pp", F.col("with_pct") - F.col("without_pct"))
    )


def peak_season_effect(
    shipments: DataFrame, peak_months: Sequence[int] = PEAK_MONTHS
) -> DataFrame:
    """Compare peak and off-peak delay percentages per year and product category."""
    is_peak = is_peak_season(months=peak_months) == 1
    return (
        shipments.filter(is_labelled() & F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), "product_category")
        .agg(
            F.count_if(is_peak).alias("peak_shipments"),
            F.count_if(~is_peak).alias("other_shipments"),
            late_percent_where(is_peak).alias("peak_pct"),
            late_percent_where(~is_peak).alias("other_pct"),
        )
        .withColumn("delta_pp", F.col("peak_pct") - F.col("other_pct"))
    )


def delay_cube(
    shipments: DataFrame, suppliers: DataFrame, cost_per_day: int = COST_PER_DAY
) -> DataFrame:
    """Build a cube of delay and cost totals over month, transport mode, supplier country and tier.

    ``rolled_up`` is the grouping id bitmask that distinguishes a rolled-up dimension from a null value: 8 for month,
    4 for mode, 2 for country and 1 for tier. Shipments are pre-aggregated to the finest grain, so the cube's 16x row
    expansion applies only to the aggregates.
    """
    dimensions = ("month", "transport_mode", "country", "tier")
    totals = {
        "total_shipments": F.count("*"),
        "delayed": late_count(),
        "value_at_risk": late_sum("order_value"),
        "holding_cost": holding_cost(cost_per_day),
    }
    cube = (
        aggregate_lookup_join(
            shipments.withColumn("month", month_start()),
            suppliers,
            "supplier_id",
            dimensions,
            totals,
        )
        .withColumn("month", month_label("month"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in totals),
        )
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "total_shipments",
        "delayed",
        (100 * F.col("delayed") / F.col("total_shipments")).alias("delay_rate_pct"),
        F.col("value_at_risk").cast(MONEY_TOTAL_TYPE),
        "holding_cost",
    )
