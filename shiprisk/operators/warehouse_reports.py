"""Standard warehouse delay reports.

These reports follow SQL semantics: duplicate and unlabelled rows are counted, null keys form their own group, an empty
sum is null, descending sorts put nulls first, and halves round away from zero. Supplier and route reports aggregate
before joining to avoid shuffling individual shipment rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.bands import supplier_risk_flag
from shiprisk.functions.dates import month_label, month_start
from shiprisk.functions.outcomes import (
    COST_PER_DAY,
    holding_cost,
    is_late,
    late_count,
    late_sum,
    coalesce_zero,
)
from shiprisk.functions.rounding import mean_half_up, percent_half_up, ratio_half_up
from shiprisk.operators.reshape import explode_records
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.schemas import RISK_FACTORS


def _delay_rate_pct() -> Column:
    return percent_half_up(F.sum("is_delayed"), F.count("*")).alias("delay_rate_pct")


def delay_summary(shipments: DataFrame) -> DataFrame:
    """Return a single-row summary of shipment counts, delay rate, average delay and order value at risk."""
    return shipments.agg(
        F.count("*").alias("total_shipments"),
        F.sum("is_delayed").alias("delayed_shipments"),
        _delay_rate_pct(),
        mean_half_up("delay_days").alias("avg_delay_days"),
        mean_half_up(F.when(is_late(), F.col("delay_days"))).alias(
            "avg_delay_when_late"
        ),
        late_sum("order_value").alias("value_at_risk"),
    )


def delay_by_mode(shipments: DataFrame) -> DataFrame:
    """Return the delay rate, mean delay and mean order value per transport mode, highest rate first."""
    return (
        shipments.groupBy("transport_mode")
        .agg(
            F.count("*").alias("total"),
            F.sum("is_delayed").alias("delayed"),
            _delay_rate_pct(),
            mean_half_up("delay_days").alias("avg_delay_days"),
            mean_half_up("order_value", digits=0).alias("avg_order_value"),
        )
        .orderBy(
            F.desc_nulls_first("delay_rate_pct"), F.asc_nulls_last("transport_mode")
        )
    )


def flagged_suppliers(
    shipments: DataFrame, suppliers: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the delay rate and risk flag of each supplier with shipments. The flag uses the unrounded rate."""
    supplier_stats = shipments.groupBy("supplier_id").agg(
        F.count("*").alias("total_shipments"),
        F.sum("is_delayed").alias("delayed"),
        _delay_rate_pct(),
        mean_half_up("delay_days").alias("avg_delay_days"),
        supplier_risk_flag(
            100 * F.sum("is_delayed") / F.count("*"), *rules.flag_limits
        ).alias("risk_flag"),
    )
    supplier_attributes = suppliers.select(
        "supplier_id", "supplier_name", "country", "tier", "reliability_score"
    )
    return supplier_attributes.join(supplier_stats, "supplier_id")


def worst_suppliers(
    shipments: DataFrame,
    suppliers: DataFrame,
    k: int = 15,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top ``k`` suppliers by rounded delay rate, breaking ties by lowest supplier ID."""
    flagged = flagged_suppliers(shipments, suppliers, rules)
    return flagged.orderBy(F.desc_nulls_first("delay_rate_pct"), "supplier_id").limit(k)


def root_causes(shipments: DataFrame) -> DataFrame:
    """Compute the delay rate per risk factor in a single scan. A shipment counts towards every factor it has."""
    agg_exprs = []
    for factor in RISK_FACTORS:
        has_factor = F.col(factor) == 1
        agg_exprs += [
            coalesce_zero(F.sum(F.when(has_factor, F.col("is_delayed")))).alias(
                f"{factor}_delayed"
            ),
            F.count_if(has_factor).alias(f"{factor}_shipments"),
        ]
    unpivot_expr = explode_records(
        {
            "risk_factor": factor.replace("_", " ").title(),
            "delayed_with_factor": F.col(f"{factor}_delayed"),
            "shipments_with_factor": F.col(f"{factor}_shipments"),
        }
        for factor in RISK_FACTORS
    )
    return (
        shipments.agg(*agg_exprs)
        .select(unpivot_expr)
        .withColumn(
            "delay_rate_pct",
            percent_half_up(
                F.col("delayed_with_factor"), F.col("shipments_with_factor")
            ),
        )
        .orderBy(F.desc_nulls_first("delay_rate_pct"), "risk_factor")
    )


def route_performance(shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """Compare actual and expected transit times for each route with shipments, highest delay rate first."""
    route_stats = shipments.groupBy("route_id").agg(
        F.count("*").alias("shipments"),
        F.sum("actual_days").alias("days_taken"),
        F.count("actual_days").alias("arrivals"),
        _delay_rate_pct(),
    )
    total_transit_days = F.col("days_taken")
    arrival_count = F.col("arrivals")
    return (
        routes.join(route_stats, "route_id")
        .select(
            "route_id",
            "origin_city",
            "dest_city",
            "transport_mode",
            "distance_km",
            F.col("avg_days").alias("expected_days"),
            "shipments",
            ratio_half_up(total_transit_days, arrival_count, 1).alias(
                "actual_avg_days"
            ),
            ratio_half_up(
                total_transit_days - arrival_count * F.col("avg_days"), arrival_count, 1
            ).alias("avg_overrun_days"),
            "delay_rate_pct",
        )
        .orderBy(F.desc_nulls_first("delay_rate_pct"), "route_id")
    )


def monthly_rolling_delay(shipments: DataFrame) -> DataFrame:
    """Return the monthly delay rate and its unweighted rolling mean over the current and two preceding rows.

    Months without shipments are not gap-filled, and shipments with a null date are grouped into the last row. The
    window runs over one row per month, so its single partition stays small.
    """
    month_order = F.asc_nulls_last("month")
    rolling_window = Window.orderBy(month_order).rowsBetween(-2, Window.currentRow)
    # Rates have scale 22. Round their mean to 20 places so error from repeating decimals cannot shift an exact half.
    precise_pct = (100 * F.col("delayed")).cast("decimal(38,22)") / F.col(
        "total_shipments"
    )
    rolling_pct = F.round(
        F.avg(precise_pct.cast("decimal(34,22)")).over(rolling_window), 20
    )
    return (
        shipments.groupBy(month_start().alias("month"))
        .agg(
            F.count("*").alias("total_shipments"),
            F.sum("is_delayed").alias("delayed"),
            _delay_rate_pct(),
            mean_half_up("delay_days").alias("avg_delay"),
        )
        .withColumn("month", month_label("month"))
        .withColumn("rolling_3m_delay_rate", F.round(rolling_pct, 1).cast("double"))
        .orderBy(month_order)
    )


def category_financial_impact(
    shipments: DataFrame, cost_per_day: int = COST_PER_DAY
) -> DataFrame:
    """Return the delayed order value and holding cost per product category, highest value first."""
    return (
        shipments.groupBy("product_category")
        .agg(
            F.count("*").alias("total_shipments"),
            late_count().alias("delayed_count"),
            _delay_rate_pct(),
            F.round(late_sum("order_value"))
            .cast("decimal(22,0)")
            .alias("delayed_order_value"),
            holding_cost(cost_per_day).alias("est_holding_cost"),
        )
        .orderBy(
            F.desc_nulls_first("delayed_order_value"),
            F.asc_nulls_last("product_category"),
        )
    )
