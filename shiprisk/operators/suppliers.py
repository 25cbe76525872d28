"""Supplier performance reports: scorecards, watch lists, rankings and track records.

Shipments may be heavily skewed towards one supplier, so everything here aggregates before it joins or sorts. Windows
partitioned by supplier only process one row per day or month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiprisk.functions.bands import rate_band, supplier_risk_flag
from shiprisk.functions.dates import month_label, month_number, month_start
from shiprisk.functions.outcomes import (
    COST_PER_DAY,
    holding_cost,
    is_labelled,
    is_late,
    late_count,
    late_sum,
    coalesce_zero,
)
from shiprisk.operators.joins import lookup_join
from shiprisk.operators.ordering import running_totals
from shiprisk.rules import DEFAULT_RULES, BusinessRules
from shiprisk.schemas import MONEY_TOTAL_TYPE, RISK_FACTORS
from shiprisk.sources.scratch import checkpoint, stage

# Suppliers rated below this are considered unreliable.
LOW_RELIABILITY = 0.65

# Minimum number of labelled shipments for a delay rate to be considered reliable.
MIN_SHIPMENTS = 20


def supplier_scorecard(
    shipments: DataFrame, suppliers: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return one scorecard row per supplier, including suppliers without shipments.

    The value at risk, the exact median delay and the most common risk factor cover late shipments only. The median is
    computed from a frequency table of delay days rather than from individual shipments.
    """
    delay_stats = shipments.groupBy(
        "supplier_id", F.when(is_late(), F.col("delay_days")).alias("days")
    ).agg(
        F.count("*").alias("total_shipments"),
        late_count().alias("delayed"),
        late_sum("order_value").alias("value_at_risk"),
        *(
            F.count_if(is_late() & (F.col(factor) == 1)).alias(factor)
            for factor in RISK_FACTORS
        ),
    )
    supplier_stats = delay_stats.groupBy("supplier_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_shipments", "delayed", "value_at_risk", *RISK_FACTORS)
        ),
        F.percentile("days", 0.5, frequency=F.col("total_shipments")).alias(
            "median_delay_days"
        ),
    )
    rate_pct = 100 * F.col("delayed") / F.col("total_shipments")
    max_factor_count = F.nullif(F.greatest(*RISK_FACTORS), F.lit(0))
    return suppliers.join(supplier_stats, "supplier_id", "left").select(
        "supplier_id",
        coalesce_zero("total_shipments").alias("total_shipments"),
        coalesce_zero("delayed").alias("delayed"),
        rate_pct.alias("delay_rate_pct"),
        supplier_risk_flag(rate_pct, *rules.flag_limits).alias("risk_flag"),
        F.col("value_at_risk").cast(MONEY_TOTAL_TYPE),
        "median_delay_days",
        F.coalesce(
            *(
                F.when(F.col(factor) == max_factor_count, factor)
                for factor in RISK_FACTORS
            )
        ).alias("top_factor"),
    )


def supplier_monthly_watch(
    shipments: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each supplier's rolling delay rate over three calendar months, and whether its risk flag worsened."""
    supplier_window = Window.partitionBy("supplier_id").orderBy("month_number")
    rolling_window = supplier_window.rangeBetween(-2, Window.currentRow)
    rolling_rate_pct = (
        100
        * F.sum("delayed").over(rolling_window)
        / F.sum("total_shipments").over(rolling_window)
    )
    rate_pct = F.col("pooled_3m_rate_pct")
    band = rate_band(rate_pct, *rules.flag_limits)
    return (
        shipments.filter(
            F.col("supplier_id").isNotNull() & F.col("order_date").isNotNull()
        )
        .groupBy("supplier_id", month_start().alias("month"))
        .agg(F.count("*").alias("total_shipments"), late_count().alias("delayed"))
        .withColumn("month_number", month_number("month"))
        .withColumn("pooled_3m_rate_pct", rolling_rate_pct)
        .select(
            "supplier_id",
            month_label("month").alias("month"),
            "total_shipments",
            "delayed",
            rate_pct,
            supplier_risk_flag(rate_pct, *rules.flag_limits).alias("risk_flag"),
            F.coalesce(band > F.lag(band).over(supplier_window), F.lit(False)).alias(
                "worsened"
            ),
        )
    )


def worst_suppliers_per_category(
    shipments: DataFrame,
    suppliers: DataFrame,
    k: int = 5,
    min_shipments: int = MIN_SHIPMENTS,
) -> DataFrame:
    """Return the ``k`` suppliers with the highest delay rate per product category, along with the category's rate.

    Only suppliers with at least ``min_shipments`` labelled shipments in the category are ranked. Spark applies the rank
    limit in every task before the shuffle, so a large category is never sorted in a single task.
    """
    supplier_stats = (
        shipments.filter(is_labelled() & F.col("product_category").isNotNull())
        .groupBy("product_category", "supplier_id")
        .agg(F.count("*").alias("shipments"), late_count().alias("delayed"))
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .withColumn("delay_rate", F.col("delayed") / F.col("shipments"))
    )
    category_rates = supplier_stats.groupBy("product_category").agg(
        (F.sum("delayed") / F.sum("shipments")).alias("category_delay_rate")
    )
    rank_window = Window.partitionBy("product_category").orderBy(
        F.desc("delay_rate"), "supplier_id"
    )
    return (
        supplier_stats.filter(F.col("shipments") >= min_shipments)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select(
            "product_category",
            "rank",
            "supplier_id",
            "supplier_name",
            "shipments",
            "delayed",
            "delay_rate",
        )
        .join(category_rates, "product_category")
    )


def supplier_track_record(
    planned: DataFrame, shipments: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """For each booking, compute its supplier's delay statistics over arrivals 1 to ``lookback_days`` days earlier.

    To avoid a range join between bookings and past shipments, arrivals are counted per supplier and day, summed over a
    range window for each day on which the supplier has a booking, and joined back to the bookings.
    """
    count_columns = ("prior_shipments", "prior_delayed")
    bookings = planned.select("shipment_id", "supplier_id", "order_date").withColumn(
        "day", F.unix_date("order_date").cast("bigint")
    )
    first_day, last_day = (
        bookings.agg(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    daily_arrivals = (
        shipments.filter(
            is_labelled()
            & (F.col("actual_days") >= 0)
            & F.col("supplier_id").isNotNull()
        )
        .withColumn(
            "day", F.unix_date("order_date").cast("bigint") + F.col("actual_days")
        )
        .filter(F.col("day").between(first_day - lookback_days, last_day - 1))
        .select("shipment_id", "supplier_id", "day", "is_delayed")
        .distinct()
        .groupBy("supplier_id", "day")
        .agg(F.count("*").alias("prior_shipments"), late_count().alias("prior_delayed"))
    )
    order_days = (
        bookings.select("supplier_id", "day")
        .dropna()
        .distinct()
        .withColumn("is_order_day", F.lit(True))
    )
    lookback_window = (
        Window.partitionBy("supplier_id")
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    prior_counts = (
        daily_arrivals.unionByName(order_days, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(lookback_window) for name in count_columns}
        )
        .filter("is_order_day")
    )
    return lookup_join(
        bookings.distinct(),
        stage(prior_counts, "track-records"),
        ["supplier_id", "day"],
        "left",
    ).select(
        "shipment_id",
        "supplier_id",
        "order_date",
        *(coalesce_zero(name).alias(name) for name in count_columns),
        (F.col("prior_delayed") / F.col("prior_shipments")).alias("prior_delay_rate"),
    )


def holding_cost_pareto(
    shipments: DataFrame, cost_per_day: int = COST_PER_DAY
) -> DataFrame:
    """Rank all suppliers with a positive holding cost, highest first, with their cumulative share of the total."""
    costs = (
        shipments.filter(is_late() & F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(
            holding_cost(cost_per_day).alias("holding_cost"),
            F.lit(1).alias("suppliers"),
        )
        .filter(F.col("holding_cost") > 0)
    )
    ranked = running_totals(
        costs, [-F.col("holding_cost"), "supplier_id"], ["suppliers", "holding_cost"]
    )
    cumulative_cost = F.col("holding_cost_before") + F.col("holding_cost")
    return ranked.select(
        "supplier_id",
        "holding_cost",
        (F.col("suppliers_before") + 1).alias("rank"),
        cumulative_cost.alias("cumulative_cost"),
        (cumulative_cost / F.col("holding_cost_total")).alias("cumulative_share"),
    )


def tier_reliability_share(
    shipments: DataFrame, suppliers: DataFrame, low_reliability: float = LOW_RELIABILITY
) -> DataFrame:
    """Compute the share of all delays by supplier tier and reliability band (low, normal or unknown)."""
    rating = F.col("reliability_score")
    band = (
        F.when(rating.isNull(), "unknown")
        .when(rating < low_reliability, "low")
        .otherwise("normal")
    )
    tier_stats = checkpoint(
        shipments.filter(is_labelled())
        .groupBy("supplier_id")
        .agg(F.count("*").alias("shipments"), late_count().alias("delayed"))
        .join(suppliers, "supplier_id")
        .groupBy("tier", band.alias("reliability_band"))
        .agg(
            F.count("*").alias("suppliers"),
            F.sum("shipments").alias("shipments"),
            F.sum("delayed").alias("delayed"),
        )
    )
    return tier_stats.withColumns(
        {
            "delay_rate": F.col("delayed") / F.col("shipments"),
            "share_of_delays": F.try_divide(
                "delayed", tier_stats.agg(F.sum("delayed")).scalar()
            ),
        }
    )
